"""Expose a warehouse's current snapshot to all sessions that share the Spark catalog.

Each commit's files are registered as immutable external tables. A single view unions all three core tables,
so updating that view atomically switches every reader to the next commit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from footfall.schema import CORE_TABLES, Table
from footfall.sources.store import Snapshot

_DATABASE = "footfall_files"
_ALL_COLUMNS = {
    name: sql_type for table in CORE_TABLES for name, sql_type in table.columns.items()
}


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def current_table_sql(location: str, table: Table) -> str:
    """Return SQL that reads ``table`` from the warehouse's most recently registered snapshot."""
    return f"SELECT {', '.join(table.columns)} FROM {_DATABASE}.w{_digest(location)} WHERE table_name = '{table.name}'"


def register_snapshot(snapshot: Snapshot) -> None:
    """Point the catalog at a snapshot, retaining the previous one's tables for queries still being planned."""
    spark = snapshot.spark
    view_name = f"w{_digest(snapshot.location)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_DATABASE}")
    registered = {
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES IN {_DATABASE} LIKE '{view_name}_*'"
        ).collect()
    }
    selects = [f"({_select_sql('', {})} LIMIT 0)"]
    for table in CORE_TABLES:
        for paths in snapshot.scans(table):
            pattern = _build_glob_pattern(snapshot.location, paths)
            external_table = f"{view_name}_{snapshot.version}_{_digest(pattern)}"
            if external_table not in registered:
                escaped_pattern = re.sub(r"['\\]", r"\\\g<0>", pattern)
                source = f"USING parquet LOCATION '{escaped_pattern}'"
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {_DATABASE}.{external_table} ({table.ddl}) {source}"
                )
            selects.append(
                f"{_select_sql(table.name, table.columns)} FROM {_DATABASE}.{external_table}"
            )

    # Use ALTER VIEW because CREATE OR REPLACE VIEW briefly drops the view.
    command = (
        "ALTER" if spark.catalog.tableExists(f"{_DATABASE}.{view_name}") else "CREATE"
    )
    spark.sql(
        f"{command} VIEW {_DATABASE}.{view_name} AS {' UNION ALL '.join(selects)}"
    )

    versions = {
        external_table: int(external_table.split("_")[1])
        for external_table in registered
    }
    previous_version = max(
        (version for version in versions.values() if version < snapshot.version),
        default=0,
    )
    for external_table, version in versions.items():
        if version < previous_version:
            spark.sql(f"DROP TABLE IF EXISTS {_DATABASE}.{external_table}")


def _select_sql(table_name: str, columns: dict[str, str]) -> str:
    exprs = (
        name if name in columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _ALL_COLUMNS.items()
    )
    return f"SELECT '{table_name}' AS table_name, {', '.join(exprs)}"


def _build_glob_pattern(location: str, paths: Sequence[str]) -> str:
    """Combine ``paths`` into one glob pattern, since a catalog table can have only one location."""
    alternatives = ",".join(path.removeprefix(f"{location}/") for path in paths)
    return paths[0] if len(paths) == 1 else f"{location}/{{{alternatives}}}"
