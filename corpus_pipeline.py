"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, PII redaction and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
their input columns. Empty input yields empty output, and the first stage drops rows with null or empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode, read_vocabulary
from footfall.llm.decontamination import detect_contamination
from footfall.llm.pii import fit_span_model, redact
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality_rules import apply_rules
from footfall.llm.queries import VOCABULARY_FILE, read_table
from footfall.llm.simhash import drop_near_duplicates
from footfall.runtime import ScratchSpace, materialize


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the full row into a struct to avoid name collisions with columns added by operators."""
    return docs.select("text", F.struct("*").alias("document"))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass every quality rule. Duplicate rows are kept or dropped together."""
    return apply_rules(_pack_row_with_text(docs)).where("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per group of near duplicates: the one with the lowest id, even if that row is repeated."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table in ``sf_dir``. Rows without text are kept."""
    flagged_docs = detect_contamination(
        _pack_row_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.where("NOT contaminated").select("document.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row and recompute ``n_chars`` if present. Null text stays null."""
    redacted = redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. Null text produces no tokens."""
    return encode(docs, read_vocabulary(spark, VOCABULARY_FILE))


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_leaks),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
