"""Read Parquet file streams from a landing directory and replay stored tables as streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime import run_concurrently
from footfall.schema import Table
from footfall.sources.dataset import Dataset


def read_feed(
    spark: SparkSession, table: Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files in ``path`` with the table's schema, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(table.ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def split_by_id(rows: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split ``rows`` into roughly equal DataFrames by ascending ranges of the first column, which must be non-null."""
    row_id = F.col(rows.columns[0])
    fractions = [i / num_splits for i in range(num_splits + 1)]
    quantiles = rows.agg(F.percentile_approx(row_id, fractions, accuracy=100)).first()[
        0
    ] or [0] * (num_splits + 1)
    bounds = [None, *quantiles[1:-1], None]
    return [
        rows.where(
            (F.lit(True) if low is None else row_id > low)
            & (F.lit(True) if high is None else row_id <= high)
        )
        for low, high in pairwise(bounds)
    ]


def replay(
    dataset: Dataset,
    tables: Sequence[Table],
    start_query: Callable[..., StreamingQuery],
    landing_dir: str,
    num_batches: int = 3,
    unread: Sequence[str] = (),
) -> None:
    """Replay whole tables through a streaming job in id order, as in a backfill or test run.

    ``start_query`` receives one stream per table. The query is restarted for each batch and runs until it has
    caught up, so every batch after the first resumes from saved progress. Unused columns listed in ``unread``
    are not copied to ``landing_dir``, which must be a new directory so that no row is replayed twice.
    """
    spark = dataset.spark
    paths = [f"{landing_dir}/{table.name}" for table in tables]
    splits = run_concurrently(
        spark,
        (
            partial(split_by_id, dataset.read(table).drop(*unread), num_batches)
            for table in tables
        ),
    )
    for batch_index, batch in enumerate(zip(*splits, strict=True)):
        mode = "append" if batch_index else "errorifexists"
        writes = zip(batch, paths, strict=True)
        run_concurrently(
            spark, (partial(df.write.parquet, path, mode=mode) for df, path in writes)
        )
        start_query(*map(partial(read_feed, spark), tables, paths)).awaitTermination()
