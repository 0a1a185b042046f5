"""Helpers for Spark sessions, scratch space and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.filesystem import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_JOB_FOLDER_SETTING = "footfall.jobFolder"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads, streams and iterative jobs repeat the same stages, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results do not depend on these settings or the time zone."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config and catalog, but its own temporary views and current database."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def current_time(spark: SparkSession) -> datetime:
    """Return the wall-clock time in the session time zone, so all steps of a job can share one timestamp."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and therefore share its disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``), which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    sc = spark.sparkContext
    parent_dir = (
        sc.getLocalProperty(_JOB_FOLDER_SETTING)
        or f"{shared_folder(spark)}/{sc.applicationId}"
    )
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates lineage and gives Spark accurate size statistics. A later join broadcasts the result only
    if it is small. Otherwise it shuffles two plain scans, the plan shape that AQE skew join handling supports.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, label))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """A checkpoint subdirectory for intermediate tables, deleted when the ``with`` block exits.

    Data needed after the block must first be written elsewhere, for example with the module-level ``materialize``.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = scratch_folder(spark, label)
        self._files = FileSystem(spark, self._folder)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self._files.remove(self._folder)

    def folder(self, label: str) -> str:
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def materialize(self, rows: DataFrame, label: str) -> DataFrame:
        """Like the module-level ``materialize``, but the result is only readable until the block exits."""
        return _materialize(rows, self.folder(label))


@contextmanager
def tidy_job(spark: SparkSession) -> Iterator[None]:
    """Delete all of the block's scratch directories on exit. Results must be written or shown before then."""
    sc = spark.sparkContext
    previous_job_dir = sc.getLocalProperty(_JOB_FOLDER_SETTING)
    with ScratchSpace(spark, "job") as scratch:
        sc.setLocalProperty(_JOB_FOLDER_SETTING, scratch.folder("work"))
        try:
            yield
        finally:
            sc.setLocalProperty(_JOB_FOLDER_SETTING, previous_job_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an iterative job's state to the shared directory to truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Waits for all actions before returning or raising. Results keep the order of ``actions``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
