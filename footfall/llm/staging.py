"""Text preparation for Arrow UDFs and scratch space for multi-pass corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.expressions import text_or_empty
from footfall.runtime import ScratchSpace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_for_arrow(spark: SparkSession, column_name: str = "text") -> Column:
    """Cast a text column to binary so that Arrow UDFs can read it even if it contains malformed UTF-8.

    By default Spark sends 10,000 rows per batch regardless of their size, so this also sets a byte limit for Arrow
    batches on the session unless one is already configured.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return text_or_empty(column_name).cast("binary")


def text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as binary, using ``prepare_text_for_arrow``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        prepare_text_for_arrow(docs.sparkSession).alias("text"),
    )


@contextmanager
def passes(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace`` with shuffle file cleanup temporarily enabled.

    Spark deletes each pass's shuffle files as soon as its table is written. The next pass reads from that table, so
    shuffle files do not accumulate on disk across passes.
    """
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark, label) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
