"""Tests for each pipeline stage on edge-case rows, and end to end on a corpus with one case per stage.

The texts and the email address are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from footfall.llm.bpe import decode, read_vocabulary
from footfall.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import assert_same_rows, frame, edge_case_documents, prose

BENCHMARK_ITEM = prose(50, 30)


@pytest.fixture
def data_dir(make, tmp_path):
    make.frame([(1, BENCHMARK_ITEM)], item_id="bigint", text="string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [8, 8, 12, 12, 12])),
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, stage, rows
):
    docs = frame(spark, edge_case_documents())
    result = stage(spark, docs, data_dir)
    assert len(result.collect()) == rows
    assert stage is corpus_pipeline.tokenise or result.dtypes == docs.dtypes
    assert stage(spark, frame(spark, []), data_dir).isEmpty()


def test_redaction_recomputes_n_chars(spark, data_dir):
    docs = frame(spark, [(1, "to ann@example.com")]).withColumn(
        "n_chars", F.lit(18).cast("long")
    )
    redacted = corpus_pipeline.redact_personal_data(spark, docs, data_dir)
    assert_same_rows(redacted.select("text", "n_chars"), [("to [EMAIL]", 10)])


def test_output_tokens_reflect_all_stages(spark, data_dir):
    documents = [
        (1, prose(1, 80)),
        (2, " ### ".join(prose(2, 80).split())),
        (3, prose(3, 3_000)),
        (4, prose(3, 2_999)),
        (5, f"{prose(5, 80)} {BENCHMARK_ITEM}"),
        (6, f"{prose(6, 80)} ann@example.com"),
        (7, None),
    ]
    frame(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    decoded = decode(
        corpus_pipeline.run(spark, data_dir), read_vocabulary(spark, VOCABULARY_FILE)
    )
    expected = [documents[0], documents[2], (6, f"{prose(6, 80)} [EMAIL]")]
    assert_same_rows(
        decoded.select("doc_id", F.col("decoded").cast("string")), expected
    )
