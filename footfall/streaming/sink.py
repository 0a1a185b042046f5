"""Streaming sink that applies micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.frames import union_by_name
from footfall.plans.compaction import compact
from footfall.sources.store import Store


@dataclass(frozen=True)
class Sink:
    """The store for a streaming job's tables and checkpoints, along with its trigger settings.

    With an ``interval``, such as ``"5 minutes"``, the job runs until it is stopped. Without one it processes the
    available data and exits. Each micro-batch adds small directories, compacted every ``compact_every`` batches.
    """

    store: Store
    interval: str | None = None
    compact_every: int = 100

    def start(
        self, name: str, update_fn: Callable[..., None], *streams: DataFrame
    ) -> StreamingQuery:
        """Start a query that calls ``update_fn(change, *batch_dfs)`` per micro-batch, with one DataFrame per stream.

        The streams are unioned into one query so that a single writer sees them in a consistent order. The batch id
        is committed together with the batch's changes, so a committed batch replayed after a crash is skipped.
        """
        progress_key = f"stream {name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = self.store.snapshot().progress.get(progress_key, -1)
            if batch_id == last_batch_id:
                return
            if batch_id != last_batch_id + 1:
                raise RuntimeError(
                    f"The checkpoint of {name} is at increment {batch_id}, but its tables at {last_batch_id}."
                )
            with self.store.change() as change:
                update_fn(change, *_split_by_stream(batch_df, streams))
                change.progress[progress_key] = batch_id
            if (batch_id + 1) % self.compact_every == 0:
                compact(self.store)

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            _tag_and_union_streams(streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.store.location}/_streams/{name}")
            .trigger(**trigger_options)
            .start()
        )


def _tag_and_union_streams(streams: tuple[DataFrame, ...]) -> DataFrame:
    tagged = (
        stream.withColumn("_stream", F.lit(index))
        for index, stream in enumerate(streams)
    )
    return union_by_name(tagged, fill_missing=True)


def _split_by_stream(
    batch_df: DataFrame, streams: tuple[DataFrame, ...]
) -> list[DataFrame]:
    return [
        batch_df.where(F.col("_stream") == index).select(stream.columns)
        for index, stream in enumerate(streams)
    ]
