"""Scoring toxicity with a weighted lexicon.

A text is folded, so that disguised spellings meet their plain ones, and one Aho-Corasick pass finds all terms and
exception phrases in it. The weights of the terms outside exceptions are summed and divided by the text's length, and
a logistic curve turns that density into a chance. Labelled documents supply the curve and most of the lexicon.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import slice_batches, decode_utf8
from footfall.llm.fitting import fit_logistic
from footfall.llm.staging import passes, text_bytes
from footfall.llm.toxic_terms import (
    LEET_DIGITS,
    ALLOWED_PHRASES,
    HOMOGLYPHS,
    SEED_TERMS,
    LEET_SYMBOLS,
)
from footfall.runtime import ScratchSpace

_STEM_WILDCARD = "*"
_STEM_LENGTHS = (4, 5, 6, 7)
_SMOOTHING_WORDS = 50
_MIN_TOXIC_DOCUMENTS = 3
_MIN_EVIDENCE = 7.0
_MIN_RATE_RATIO = 15.0
_REDUNDANT_STEM_RATIO = 0.9
# Signs that stand for letters, unlike those of "@name" or "word!".
_SYMBOL_IN_WORD = re.compile(r"\${1,2}(?=\w)|@(?=[sS$]{2})|[@!](?<=\w.)(?=[\w$])")


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, and the curve over the root of their density.

    A term is a word or a phrase. One that ends in ``*`` matches every word that starts so. Of terms that start at
    the same word, the heaviest counts.
    """

    weights: Mapping[str, float] = field(default_factory=lambda: SEED_TERMS)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    intercept: float = -4.0
    slope: float = 60.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """``doc_id``, the ``density`` of toxic terms and a ``score`` from 0 to 1, which depend on the text alone.

    A null or empty text has density zero, and so the lowest score. Nothing is shuffled.
    """
    margin = lexicon.intercept + lexicon.slope * F.sqrt("density")
    measured = text_bytes(docs).select(
        "doc_id", _toxic_term_density(lexicon).alias("density")
    )
    return measured.withColumn("score", 1 / (1 + F.exp(-margin)))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    per_class: int = 10_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend ``seed`` with the words and stems that mark the documents whose label ``toxic`` is 1, and fit its curve.

    It learns from at most ``per_class`` toxic and as many harmless documents, chosen by a hash of their ids, and keeps
    the ``max_terms`` best-attested terms. A stem that is a harmless word by itself gets that word as an exception.
    Labels with a null id or verdict are ignored, a document that is ever labelled toxic counts as toxic, and equal
    texts count once. Without both classes, ``seed`` is returned as it is.
    """
    verdicts = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    verdicts = verdicts.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, harmless = (
        verdicts.where(F.col("toxic") == side)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for side in (True, False)
    )
    with passes(docs.sparkSession, "lexicon") as scratch:
        labelled = text_bytes(docs).join(F.broadcast(toxic.union(harmless)), "doc_id")
        sample = scratch.materialize(
            labelled.select("text", "toxic").distinct(), "sample"
        )
        totals = scratch.materialize(_aggregate_term_counts(sample), "terms")
        weights = {**seed.weights, **_select_discriminative_terms(totals, max_terms)}
        lexicon = replace(
            seed,
            weights=weights,
            exceptions=(*seed.exceptions, *_find_harmless_stems(totals, weights, seed)),
        )
        measured = sample.select(
            _toxic_term_density(lexicon).alias("density"),
            "toxic",
            F.xxhash64("text").alias("draw"),
        )
        rows = measured.orderBy("draw", "toxic").limit(2 * per_class).collect()
    densities = np.array([row.density for row in rows])
    is_toxic = np.array([row.toxic for row in rows], bool)
    if is_toxic.all() or not is_toxic.any():
        return seed
    intercept, slope = fit_logistic(np.sqrt(densities), is_toxic)
    return replace(lexicon, intercept=intercept, slope=slope) if slope > 0 else lexicon


def _aggregate_term_counts(sample: DataFrame) -> DataFrame:
    """For each word and stem, the toxic ``documents`` that hold it, and its uses in ``toxic`` and ``harmless`` text.

    A document adds the root of its uses, so that one which repeats a word over and over proves little. A stem is
    counted in longer words only, since the bare word may mean something else.
    """
    counts = sample.mapInArrow(
        _count_terms, "term string, toxic boolean, documents long, uses double"
    )
    return counts.groupBy("term").agg(
        F.sum(F.when(F.col("toxic"), F.col("documents"))).alias("documents"),
        F.sum(F.when(F.col("toxic"), F.col("uses")).otherwise(0)).alias("toxic"),
        F.sum(F.when(~F.col("toxic"), F.col("uses")).otherwise(0)).alias("harmless"),
    )


def _select_discriminative_terms(totals: DataFrame, max_terms: int) -> dict[str, float]:
    """Terms that toxic text uses many times as often as harmless text, weighted by the log of that ratio."""
    all_toxic, all_harmless = totals.agg(F.sum("toxic"), F.sum("harmless")).first()
    if not all_toxic or not all_harmless:
        return {}
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    share = all_toxic / (all_toxic + all_harmless)
    ratio = (toxic / share + 1) / (harmless / (1 - share) + 1)
    evidence = sum(
        F.coalesce(seen * F.log(seen / ((toxic + harmless) * expected)), F.lit(0))
        for seen, expected in ((toxic, share), (harmless, 1 - share))
    )
    telling = totals.where(
        (F.col("documents") >= _MIN_TOXIC_DOCUMENTS)
        & (evidence >= _MIN_EVIDENCE)
        & (ratio >= _MIN_RATE_RATIO)
    )
    best = telling.orderBy(F.round(evidence, 6).desc(), "term").limit(max_terms)
    rows = best.select(
        "term", "toxic", F.round(F.least(F.log10(ratio) - 1, F.lit(1.0)), 4)
    ).collect()
    needless = _find_redundant_stems({term: uses for term, uses, _ in rows})
    return {term: weight for term, _, weight in rows if term not in needless}


def _find_redundant_stems(uses: Mapping[str, float]) -> set[str]:
    """Stems that owe nearly all their uses to one longer term. Beside "pathetic", ``path*`` only adds false alarms."""
    stems = (
        (term[:size] + _STEM_WILDCARD, term)
        for term in uses
        for size in _STEM_LENGTHS
        if size < len(term.rstrip(_STEM_WILDCARD))
    )
    return {
        stem
        for stem, term in stems
        if stem in uses and uses[term] >= _REDUNDANT_STEM_RATIO * uses[stem]
    }


def _find_harmless_stems(
    totals: DataFrame, weights: Mapping[str, float], seed: Lexicon
) -> list[str]:
    """The learned stems that harmless text uses as whole words, and that are no terms as such."""
    bare = {
        term.removesuffix(_STEM_WILDCARD)
        for term in weights.keys() - seed.weights.keys()
    } - weights.keys()
    used = totals.where((F.col("harmless") > 0) & F.col("term").isin(sorted(bare)))
    return sorted(row.term for row in used.select("term").collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding = _CharNormalizer()
    for batch in slice_batches(batches, size=1 << 21):
        lists = pc.ascii_split_whitespace(
            pa.array([folding.fold(text) for text in decode_utf8(batch["text"])])
        )
        words = pa.table(
            {"row": pc.list_parent_indices(lists), "term": lists.flatten()}
        )
        words = words.group_by(["row", "term"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        found = [words.filter(pc.not_equal(words["term"], ""))]
        lengths = pc.utf8_length(words["term"])
        for length in _STEM_LENGTHS:
            longer = words.filter(pc.greater(lengths, length))
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer["term"], 0, length), _STEM_WILDCARD, ""
            )
            found.append(longer.set_column(1, "term", stems))
        for terms in found:
            uses = terms.group_by(["row", "term"], use_threads=False).aggregate(
                [("count_all", "sum")]
            )
            uses = pa.table(
                {
                    "term": uses["term"],
                    "toxic": batch["toxic"].take(uses["row"]),
                    "uses": pc.sqrt(uses[2]),
                }
            )
            summed = uses.group_by(["term", "toxic"], use_threads=False).aggregate(
                [([], "count_all"), ("uses", "sum")]
            )
            yield from summed.rename_columns(
                ["term", "toxic", "documents", "uses"]
            ).to_batches()


def _toxic_term_density(lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [
                    matcher.density(text.as_py().decode(errors="replace"))
                    for text in texts
                ],
                pa.float64(),
            )

    return density("text")


class _CharNormalizer(dict):
    """What each code point is folded to, worked out when it is first met."""

    def __init__(self):
        look_alikes = {
            ord(twin): letter for letter, twins in HOMOGLYPHS.items() for twin in twins
        }
        self._disguises = look_alikes | str.maketrans(LEET_DIGITS)

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if category[0] in "LMN":
            self[code] = (
                character.translate(self._disguises)
                .casefold()
                .translate(self._disguises)
            )
        else:
            self[code] = "" if category == "Cf" else " "
        return self[code]

    def fold(self, text: str) -> str:
        """The text's words in plain lower case, without invisible characters and joined by single spaces."""
        text = unicodedata.normalize("NFKC", text)
        if any(sign in text for sign in LEET_SYMBOLS):
            text = _SYMBOL_IN_WORD.sub(
                lambda signs: "".join(map(LEET_SYMBOLS.get, signs[0])), text
            )
        return " ".join(text.translate(self).split())


class LexiconMatcher:
    """Finds a lexicon's terms inside a task. Spaces around the patterns keep them from matching within words."""

    def __init__(self, lexicon: Lexicon):
        self._fold = _CharNormalizer().fold
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if folded := self._fold(term):
                pattern = (
                    f" {folded}" if term.endswith(_STEM_WILDCARD) else f" {folded} "
                )
                if (with_ones := pattern.replace("l", "i")) not in self._automaton:
                    self._automaton.add_word(with_ones, (len(pattern), weight))
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """The weight per word. Every length is padded a little, so that one slip does not damn a short text."""
        folded = f" {self._fold(text)} "
        matches = self._automaton.iter(folded) if len(self._automaton) else ()
        heaviest: dict[int, float] = {}
        excused: set[int] = set()
        for last, (length, weight) in matches:
            start = last + 1 - length
            if weight is None:
                excused.update(range(start, last))
            else:
                heaviest[start] = max(heaviest.get(start, 0.0), weight)
        words = folded.count(" ") - 1
        return sum(
            weight for start, weight in heaviest.items() if start not in excused
        ) / (words + _SMOOTHING_WORDS)
