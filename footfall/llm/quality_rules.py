"""Flag low-quality documents with a rule cascade, using native Spark expressions and no shuffle.

Evaluation short-circuits at the first rule that rejects a document. Rules are profiled on a sample and ordered by
rejections per unit cost. The order affects run time, but never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.expressions import index_range, let, text_or_empty, with_struct_fields

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 5
_MIN_COST_SECONDS = 0.001


def _count_chars_not_in(text: Column, char_class: str) -> Column:
    """Count the characters in ``text`` that are outside the given regex character class."""
    return F.length(F.regexp_replace(text, f"[{char_class}]+", ""))


def _lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_NGRAM_SIZE))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(_NGRAM_SIZE), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
            )
        )
        return F.when(
            _count_duplicates(ngrams) > 0,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(
        F.transform(index_range(0, F.size(words) - (_NGRAM_SIZE - 1)), build_ngram),
        count_repeated_words,
    )


# Quality metrics, as functions of a text and its words. Line counts exclude blank lines.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: _count_chars_not_in(text, "^#*$%&|<>"),
    "n_capitals": lambda text, words: _count_chars_not_in(text, r"\P{Lu}"),
    "n_non_letters": lambda text, words: _count_chars_not_in(
        text, rf"\p{{L}}\p{{M}}{_WHITESPACE_CHARS}"
    ),
    "n_lines": lambda text, words: F.size(_lines(text)),
    "n_dup_lines": lambda text, words: let(_lines(text), _count_duplicates),
    "n_stutters": lambda text, words: F.size(
        F.filter(words, lambda word, i: word == F.get(words, i - 1))
    ),
    "n_repeat_words": lambda text, words: _count_words_in_repeated_ngrams(words),
}


@dataclass(frozen=True)
class Rule:
    """A named quality rule. The ``rejects`` predicate takes a function that looks up any of ``MEASURES`` by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """Profiling result for a rule: the fraction of the sample it is the first to reject, and its run time."""

    rule: Rule
    rejected_share: float
    seconds: float


BASE_RULES = (
    Rule("too_few_words", lambda metric: metric("n_words") < 10),
    Rule(
        "repeated_phrases",
        lambda metric: 100 * metric("n_repeat_words") > 20 * metric("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda metric: 5 * metric("n_symbols") > metric("n_words")),
    Rule(
        "repeated_lines", lambda metric: 2 * metric("n_dup_lines") > metric("n_lines")
    ),
    Rule("stuttering", lambda metric: 3 * metric("n_stutters") > metric("n_words")),
    Rule("shouting", lambda metric: 2 * metric("n_capitals") > metric("word_chars")),
    Rule(
        "few_letters",
        lambda metric: 3 * metric("n_non_letters") > 2 * metric("word_chars"),
    ),
    Rule(
        "word_length",
        lambda metric: let(
            metric("word_chars"),
            lambda num_chars: _has_abnormal_mean_word_length(
                num_chars, metric("n_words")
            ),
        ),
    ),
)


def _has_abnormal_mean_word_length(num_chars: Column, num_words: Column) -> Column:
    return (num_chars < 2 * num_words) | (num_chars > 15 * num_words)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_bytes: int = 1_000_000,
) -> DataFrame:
    """Add the metrics in ``report``, ``kept`` and ``rejected_by`` to ``docs``, replacing columns of the same name.

    Words are split on ASCII whitespace, so null or empty text has too few words. Each row is evaluated independently,
    including duplicates. Reported metrics are computed for every document and reused by the rules; other metrics are
    computed only if the document reaches a rule that needs them. ``rejected_by`` is the first failing rule in the
    cascade. Rule order depends on timings, so this value may differ between runs when a document fails several rules.
    """
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_bytes)
    ]

    def evaluate_rules(precomputed: Column) -> Column:
        reasons = (
            F.when(rule.rejects(_make_measure_getter(precomputed, report)), rule.name)
            for rule in ordered_rules
        )
        metric_cols = [precomputed[name].alias(name) for name in report]
        return let(
            F.coalesce(*reasons, F.lit(None).cast("string")),
            lambda reason: F.struct(
                *metric_cols, reason.isNull().alias("kept"), reason.alias("rejected_by")
            ),
        )

    return with_struct_fields(docs, let(_known(report), evaluate_rules))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_bytes: int = 1_000_000,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_bytes`` of sampled text and order the rules by rejections per unit cost."""
    text_df = docs.select(text_or_empty().alias("text"))
    total_bytes = text_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sampled_text_df = text_df.sample(
        min(1.0, sample_bytes / total_bytes), seed=0
    ).repartition(1)
    sample_df = sampled_text_df.select(_known(report).alias("known")).persist()
    predicates = [
        rule.rejects(_make_measure_getter(F.col("known"), report)) for rule in rules
    ]

    def time_predicate(predicate: Column) -> float:
        writer = (
            sample_df.select(F.size("known.words"), predicate)
            .write.format("noop")
            .mode("append")
        )
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    try:
        outcome_counts = sample_df.groupBy(F.array(*predicates)).count().collect()
        overhead = min(time_predicate(F.lit(False)) for _ in range(2))
        seconds = [
            max(time_predicate(predicate) - overhead, _MIN_COST_SECONDS)
            for predicate in predicates
        ]
    finally:
        sample_df.unpersist()
    return order_rules(rules, seconds, outcome_counts)


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[RuleEstimate]:
    """Greedily order rules by remaining documents rejected per second, breaking ties by lowest cost.

    ``outcome_counts`` holds the document count for each combination of rule outcomes, so documents rejected by
    several rules are not double-counted.
    """
    total_docs = sum(count for _, count in outcome_counts) or 1
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejection_counts = {
            i: sum(count for outcomes, count in outcome_counts if outcomes[i])
            for i in remaining
        }
        best_index = max(
            remaining, key=lambda i: (rejection_counts[i] / seconds[i], -seconds[i])
        )
        cascade.append(
            RuleEstimate(
                rules[best_index],
                rejection_counts[best_index] / total_docs,
                seconds[best_index],
            )
        )
        outcome_counts = [
            (outcomes, count)
            for outcomes, count in outcome_counts
            if not outcomes[best_index]
        ]
        remaining.remove(best_index)
    return cascade


def _known(report: Sequence[str]) -> Column:
    """Build a struct of the values precomputed for the cascade: the text, its words and the reported metrics."""
    text = text_or_empty()

    def build_struct(words: Column) -> Column:
        metric_cols = (
            MEASURES[name](text, words).cast("long").alias(name) for name in report
        )
        return F.struct(text.alias("text"), words.alias("words"), *metric_cols)

    return let(
        F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0), build_struct
    )


def _make_measure_getter(
    precomputed: Column, report: Sequence[str]
) -> Callable[[str], Column]:
    return lambda name: (
        precomputed[name]
        if name in report
        else MEASURES[name](precomputed["text"], precomputed["words"]).cast("long")
    )
