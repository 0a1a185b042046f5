"""Tests for store commits, file layout and scratch space."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from footfall import runtime
from footfall.incremental.state import read_new_rows
from footfall.plans.compaction import compact, find_unreferenced_folders
from footfall.schema import EVENTS, USERS, Table, Tables
from footfall.sources.store import ConcurrentCommitError, Store, TimeSpan
from tests.helpers import (
    MICROSECOND,
    VIEW,
    day,
    collect_sorted,
    make_timestamp,
    get_executed_plan,
)

NOTES = Table("notes", {"topic": "string", "text": "string"}, key=("topic",))


def test_failed_transaction_leaves_store_unchanged(make, store):
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.append(NOTES, make.table(NOTES, [("a", "written but never committed")]))
        txn.progress["step"] = 1
        raise KeyboardInterrupt
    assert (
        store.version,
        store.snapshot().progress,
        collect_sorted(store.read(NOTES)),
    ) == (0, {}, [])


def test_reader_keeps_snapshot_when_table_is_replaced(make, store):
    with store.change() as txn:
        txn.append(NOTES, make.table(NOTES, [("a", "old")]))
    snapshot_df = store.read(NOTES)
    with store.change() as txn:
        txn.replace(NOTES, make.table(NOTES, [("b", "new")]))
    assert (collect_sorted(snapshot_df), collect_sorted(store.read("notes"))) == (
        [("a", "old")],
        [("b", "new")],
    )


def test_rejects_second_concurrent_commit(make, store):
    slow_txn = store.begin()
    slow_txn.append(NOTES, make.table(NOTES, [("a", "slow")]))
    with Store(store.spark, store.location).change() as fast_txn:
        fast_txn.append(NOTES, make.table(NOTES, [("a", "fast")]))
    with pytest.raises(ConcurrentCommitError):
        store.commit(slow_txn)
    assert collect_sorted(store.read(NOTES)) == [("a", "fast")]


def test_swap_overwrites_and_clears_partitions_and_preserves_single_scan_read(
    make, store
):
    partitioned_table = replace(NOTES, partition="topic")
    versions = [
        ([("kept", "1"), ("group", "1"), ("group", "2"), ("gone", "1")], ["never"]),
        ([("group", "3"), ("group", "4")], ["gone"]),
        ([("group", "5"), ("back", "1")], []),
    ]
    for rows, partitions_to_clear in versions:
        with store.change() as txn:
            txn.swap(
                partitioned_table,
                make.table(partitioned_table, rows),
                partitions_to_clear,
            )
    assert collect_sorted(store.read(partitioned_table)) == [
        ("back", "1"),
        ("group", "5"),
        ("kept", "1"),
    ]
    assert get_executed_plan(store.read(partitioned_table)).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_executed_plan(store.read(partitioned_table))
    folders = store.snapshot().folders
    compact(store)
    assert (
        store.snapshot().folders,
        len(find_unreferenced_folders(store)),
        store.version,
    ) == (folders, 3, 4)


def test_compaction_skips_unconsumed_appends(make, store):
    def append_and_compact(texts: str) -> None:
        for text in texts:
            with store.change() as txn:
                txn.append(NOTES, make.table(NOTES, [("a", text)]))
            compact(store)

    append_and_compact("01")
    with store.change() as txn:
        assert collect_sorted(read_new_rows(txn, USERS, NOTES).read(NOTES), "text") == [
            ("0",),
            ("1",),
        ]
    append_and_compact("23")
    with store.change() as txn:
        increment = read_new_rows(txn, USERS, NOTES)
    assert collect_sorted(increment.read(NOTES), "text") == [("2",), ("3",)]
    assert set(map(increment.path_of, increment.folders)).isdisjoint(
        find_unreferenced_folders(store)
    )

    compact(store)
    assert (len(store.snapshot().folders), store.read(NOTES).count()) == (1, 4)
    assert not read_new_rows(store.begin(), USERS, NOTES).folders
    with pytest.raises(ValueError, match="compacted"):
        store.appended_since(1)


def test_external_partitioned_files_can_be_registered_and_appended_to(
    make, store, tmp_path
):
    make.table(NOTES, [("a", "adopted")]).write.partitionBy("topic").parquet(
        str(tmp_path / "elsewhere")
    )
    with store.change() as txn:
        txn.adopt(NOTES, str(tmp_path / "elsewhere"))
        txn.append(NOTES, make.table(NOTES, [("b", "appended")]))
    assert collect_sorted(store.read(NOTES)) == [("a", "adopted"), ("b", "appended")]


def test_create_is_idempotent_and_schema_mismatch_is_rejected(warehouse):
    warehouse.create()
    warehouse.create()
    assert warehouse.version == 1
    with pytest.raises(ValueError, match="stored with columns"):
        warehouse.begin().declare(replace(USERS, columns={"user_id": "string"}))


def test_range_read_prunes_date_partitions(make, warehouse):
    timestamps = (
        make_timestamp(on_day=-1),
        make_timestamp() - MICROSECOND,
        make_timestamp(),
        make_timestamp("23:59", 1),
        make_timestamp("00:00", 2),
    )
    tables = Tables(
        make.users(), make.events(*((1, ts, VIEW) for ts in timestamps)), make.orders()
    )
    for _ in range(2):
        warehouse.fill(tables)
    # Corrupt the out-of-range partitions so the read fails unless they are pruned.
    for excluded_day in (day(-1), day(2)):
        (file,) = Path(urlparse(warehouse.location).path).glob(
            f"events/*/slice={excluded_day}/*.parquet"
        )
        file.write_text("not parquet")
    assert collect_sorted(
        warehouse.between(EVENTS, make_timestamp(), make_timestamp("00:00", 2)),
        "event_id",
    ) == [(3,), (4,)]


def test_time_span_filters_are_pushed_down_for_date_column(spark, store):
    daily_table = Table("days", {"day": "date"}, time="day")
    with store.change() as txn:
        txn.append(
            daily_table,
            spark.range(30).selectExpr(f"date_add('{day(0)}', int(id)) AS day"),
        )
    result_df = store.read(
        daily_table,
        [
            TimeSpan(make_timestamp("00:00", n), make_timestamp("23:59", n))
            for n in (3, 20)
        ],
    )
    assert collect_sorted(result_df) == [(day(3),), (day(20),)]
    assert f"GreaterThanOrEqual(day,{day(20)})" in get_executed_plan(result_df)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(runtime.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path, second_path = (runtime.scratch_folder(spark, "work") for _ in range(2))
    assert first_path.startswith(checkpoint_dir) and first_path != second_path


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with runtime.ScratchSpace(spark, "work") as scratch:
        files = [
            Path(urlparse(path).path)
            for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_job_cleanup_deletes_only_its_own_scratch_tables(spark):
    existing_df = runtime.materialize(spark.range(3), "numbers")
    with runtime.tidy_job(spark):
        (job_files,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(existing_df, "copy").inputFiles()]
        )
    assert job_files and not any(
        Path(urlparse(path).path).exists() for path in job_files
    )
    assert runtime.materialize(existing_df, "copy").count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
