"""Parquet storage with atomic multi-table commits.

Files in a plain Parquet directory are visible as soon as they are written, so a job that fails between two
tables exposes partial results. Here every write goes to a new directory, and reads scan only the directories
listed in the latest commit. Each commit is a small JSON manifest::

    <location>/_commits/000000000007.json
    <location>/<table>/part=<unique name>/[slice=<partition>/]*.parquet

Files are never overwritten or deleted, so existing DataFrames are unaffected by later commits. Each location
supports one writer at a time.
"""

from __future__ import annotations

import json
import operator
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.operators.frames import create_literal_df, union_by_name
from footfall.schema import Table
from footfall.sources.filesystem import FileSystem


class Folder(NamedTuple):
    """A table's data directory, holding rows added by commits ``first_commit`` through ``last_commit``.

    ``path`` is relative to the store location, unless the files are external (``adopted``).
    """

    table: str
    path: str
    first_commit: int
    last_commit: int
    partition: str | None = None
    adopted: bool = False


class TimeSpan(NamedTuple):
    """A time range from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this transaction's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit, along with the progress metadata committed by writers."""

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    folders: tuple[Folder, ...] = ()
    progress: dict[str, Any] = field(default_factory=dict)

    def read(
        self, table: Table, time_spans: Sequence[TimeSpan] | None = None
    ) -> DataFrame:
        """Read a table, which is empty if never written. ``time_spans`` filters rows and prunes date partitions."""
        if time_spans is not None:
            days = {folder.partition for folder in self.folders_of(table)} - {None}
            selected = {
                day
                for day in days
                for start, end in time_spans
                if str(start.date()) <= day <= str(end.date())
            }
            filters = (
                F.col(table.time).between(at(start), at(end))
                for start, end in time_spans
            )
            return self.read_partitions(table, {None, *selected}).where(
                reduce(operator.or_, filters, F.lit(False))
            )
        reader = self.spark.read.schema(table.ddl)
        scans = [
            reader.parquet(*paths).select(*table.columns) for paths in self.scans(table)
        ]
        return (
            union_by_name(scans)
            if scans
            else create_literal_df(self.spark, table.columns, []).limit(0)
        )

    def read_partitions(
        self, table: Table, partitions: Collection[str | None]
    ) -> DataFrame:
        return self.only(
            folder for folder in self.folders if folder.partition in partitions
        ).read(table)

    def scans(self, table: Table) -> list[list[str]]:
        """Group the table's paths by scan. External paths are scanned separately, as their layouts may differ."""
        managed = [
            self.path_of(folder)
            for folder in self.folders_of(table)
            if not folder.adopted
        ]
        return [
            [folder.path] for folder in self.folders_of(table) if folder.adopted
        ] + ([managed] if managed else [])

    def folders_of(self, table: Table) -> list[Folder]:
        return [folder for folder in self.folders if folder.table == table.name]

    def only(self, folders: Iterable[Folder]) -> Snapshot:
        return replace(self, folders=tuple(folders))

    def since(self, version: int) -> Snapshot:
        """Return a snapshot with only the rows added after commit ``version``."""
        if any(
            folder.first_commit <= version < folder.last_commit
            for folder in self.folders
        ):
            raise ValueError(
                f"Rows from before and after commit {version} have been compacted into one folder."
            )
        return self.only(
            folder for folder in self.folders if folder.first_commit > version
        )

    def path_of(self, folder: Folder) -> str:
        return folder.path if folder.adopted else f"{self.location}/{folder.path}"


class Transaction:
    """Stages writes on top of the snapshot ``before``. They are invisible to readers until committed."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.version = before.version + 1
        self.progress = dict(before.progress)
        self._tables = dict(before.tables)
        self._written: list[Folder] = []
        self._superseded: set[Folder] = set()

    def declare(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table must have the same schema."""
        existing = self._tables.setdefault(table.name, table)
        if existing.columns != table.columns:
            raise ValueError(
                f"Table {table.name} is stored with columns ({existing.ddl}), not ({table.ddl})."
            )

    def adopt(self, table: Table, path: str) -> None:
        """Add external Parquet files to the table without copying them. They must not change afterwards."""
        self.declare(table)
        path = FileSystem(self.before.spark, path).absolute(path)
        self._written.append(
            Folder(table.name, path, self.version, self.version, adopted=True)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and read the written rows back. Files are sorted by time to enable data skipping."""
        return self.before.only(
            [self._write(table, df, False, self.version, self.version)]
        ).read(table)

    def append_partitioned(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` with one subdirectory per partition, sorted by user."""
        self._write(table, df, True, self.version, self.version)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Like ``append``, but overwrite the table's existing rows and schema."""
        self._tables[table.name] = table
        self._superseded.update(self.before.folders_of(table))
        return self.append(table, df)

    def swap(
        self, table: Table, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``partitions``, leaving the rest unchanged."""
        self.append_partitioned(table, df)
        overwritten = {
            *partitions,
            *(
                folder.partition
                for folder in self._written
                if folder.table == table.name
            ),
        }
        self._superseded.update(
            folder
            for folder in self.before.folders_of(table)
            if folder.partition in overwritten
        )

    def merge(self, table: Table, folders: Sequence[Folder]) -> None:
        """Compact ``folders`` into one directory per partition."""
        first = min(folder.first_commit for folder in folders)
        last = max(folder.last_commit for folder in folders)
        self._write(table, self.before.only(folders).read(table), True, first, last)
        self._superseded.update(folders)

    def result(self) -> Snapshot:
        """Return the snapshot that committing this transaction would produce."""
        folders = (
            *(
                folder
                for folder in self.before.folders
                if folder not in self._superseded
            ),
            *self._written,
        )
        return replace(
            self.before,
            version=self.version,
            tables=dict(self._tables),
            folders=folders,
            progress=dict(self.progress),
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partitioned: bool,
        first_commit: int,
        last_commit: int,
    ) -> Folder:
        self.declare(table)
        df = df.select(
            *(F.col(name).cast(sql_type) for name, sql_type in table.columns.items())
        )
        folder = Folder(
            table.name,
            f"{table.name}/part=v{self.version}-{uuid.uuid4().hex}",
            first_commit,
            last_commit,
        )
        path = self.before.path_of(folder)
        if partitioned and table.partition_by:
            # Rebalance to split skewed partitions across tasks and coalesce small ones.
            rebalanced = df.withColumn("slice", F.expr(table.partition_by)).hint(
                "rebalance", "slice"
            )
            sort_columns = (
                name for name in ("user_id", table.time) if name in table.columns
            )
            rebalanced.sortWithinPartitions("slice", *sort_columns).write.partitionBy(
                "slice"
            ).parquet(path)
            names = FileSystem(self.before.spark, path).names(path, "slice=")
            self._written.extend(
                folder._replace(path=f"{folder.path}/slice={name}", partition=name)
                for name in names
            )
        else:
            (df.sortWithinPartitions(table.time) if table.time else df).write.parquet(
                path
            )
            self._written.append(folder)
        return folder


class Store:
    """A set of versioned tables at one location, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if none. Versions are contiguous, so binary search avoids a file listing."""

        def is_unused(version: int) -> bool:
            return not self.files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, defaulting to the latest."""
        version = self.version if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.location)
        manifest = json.loads(self.files.read_text(self._commit_path(version)))
        tables = {
            entry["name"]: Table(
                **entry
                | {"key": tuple(entry["key"]), "required": tuple(entry["required"])}
            )
            for entry in manifest["tables"]
        }
        folders = tuple(Folder(**entry) for entry in manifest["folders"])
        return Snapshot(
            self.spark, self.location, version, tables, folders, manifest["progress"]
        )

    def appended_since(self, version: int) -> Snapshot:
        return self.snapshot().since(version)

    def read(
        self, table: Table | str, time_spans: Sequence[TimeSpan] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot, by definition or by name."""
        snapshot = self.snapshot()
        return snapshot.read(
            snapshot.tables[table] if isinstance(table, str) else table, time_spans
        )

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    def commit(self, txn: Transaction) -> None:
        snapshot = txn.result()
        manifest = {
            "tables": [asdict(table) for table in snapshot.tables.values()],
            "folders": [folder._asdict() for folder in snapshot.folders],
            "progress": snapshot.progress,
        }
        try:
            self.files.publish_text(
                json.dumps(manifest), self._commit_path(snapshot.version)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"Commit {snapshot.version} of {self.location} already exists."
            ) from exc

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        self.commit(txn)

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"
