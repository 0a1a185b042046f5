"""Queries that run each operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables as ``<name>.parquet``. Where an
operator returns full texts, its query reports their SHA-256 digests.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import read_vocabulary, round_trip
from footfall.llm.decontamination import detect_contamination
from footfall.llm.html_extraction import extract_main_text
from footfall.llm.importance import fit_log_ratios, resample
from footfall.llm.pii import detect_pii, fit_span_model
from footfall.llm.pii_candidates import STRICT_GENERATORS
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality_rules import BASE_RULES, apply_rules
from footfall.llm.simhash import find_near_duplicate_groups
from footfall.llm.substring_dedup import remove_repeated_words
from footfall.llm.suffix_dedup import remove_repeated_bytes
from footfall.llm.toxicity import learn_lexicon, score_toxicity

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7

_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out from training for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    ).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and return counts and a digest per document."""
    deduplicated_df = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails either base rule, and whether it passes all rules."""
    evaluated_df = apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report=_REPORTED_MEASURES,
    )
    base_failed = reduce(or_, (rule.rejects(F.col) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *_REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and report the matching items and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = detect_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict-format PII spans, along with all detected spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = detect_pii(docs, fit_span_model(generate_synthetic_examples(spark)))
    strict_spans = F.filter("pii_spans", lambda span: span["certain"])

    def count_strict_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
            ),
            ",",
        )

    counts = (count_strict_spans(generator.kind) for generator in STRICT_GENERATORS)
    digest = F.sha2(serialize_spans(strict_spans), 256)
    return pii_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a lexicon learned from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, learn_lexicon(docs, _read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    encoded_df = round_trip(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(spark, VOCABULARY_FILE),
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def importance_sample(
    spark: SparkSession, data_dir: str, max_targets: int = 200_000
) -> DataFrame:
    """Resample the corpus towards high-quality documents, using their share of the labels as the sampling fraction.

    The target set is capped at ``max_targets`` documents, sampled by hash, so their IDs can be broadcast for the join.
    """
    docs = read_table(spark, data_dir, "documents")
    labels_df = _read_training_labels(spark, data_dir)
    target_ids_df = (
        labels_df.where("quality = 1")
        .select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_targets)
    )
    target_df = docs.select("doc_id", "text").join(
        F.broadcast(target_ids_df), "doc_id", "left_semi"
    )
    sample_fraction = labels_df.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    resampled_df = resample(
        docs, fit_log_ratios(target_df, docs), k=round(sample_fraction * docs.count())
    )
    log_weight_per_ngram = F.coalesce(F.try_divide("log_weight", "n_grams"), F.lit(0.0))
    return resampled_df.select(
        "doc_id",
        "selected",
        log_weight_per_ngram.alias("score"),
        "log_weight",
        "n_grams",
        "rank",
        _is_held_out(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the first document in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of 4.
    """
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=4, distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur elsewhere in the corpus and return counts and a digest per document."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), window=400
    )
    num_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )
