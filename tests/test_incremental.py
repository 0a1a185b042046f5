"""Tests for incremental refreshes and streaming jobs: partition rewrites and exactly-once processing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from footfall.incremental.carts import ABANDONED_CARTS
from footfall.incremental.cohorts import RETENTION
from footfall.incremental.daily import (
    CHANNEL_REVENUE,
    DAILY_KPIS,
    add_to_channel_revenue,
)
from footfall.incremental.monitors import DUPLICATE_EVENTS, FEED_QUALITY
from footfall.incremental.sessions import LIVE_SESSIONS, NUMBERED_SESSIONS
from footfall.incremental.state import AffectedDays, get_partitions
from footfall.plans import refresh
from footfall.plans.compaction import compact
from footfall.schema import EVENT_LINES, EVENTS, INCOMING_EVENTS, ORDERS, USERS, Table
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.streaming import jobs
from footfall.streaming.feeds import read_feed, replay
from footfall.streaming.sink import Sink
from tests.helpers import BUY, CART, VIEW, Rows, day, collect_sorted, make_timestamp


@contextmanager
def untouched(store: Store, table: Table, partition: object) -> Iterator[None]:
    """Assert that the block neither reads nor rewrites a partition. Temporarily corrupts its files to detect reads."""
    snapshot = store.snapshot()
    (folder,) = (
        folder
        for folder in snapshot.folders_of(table)
        if folder.partition == str(partition)
    )
    backups = {
        file: file.read_bytes()
        for file in Path(urlparse(snapshot.path_of(folder)).path).glob("*.parquet")
    }
    for file in backups:
        file.write_text("not parquet")
    yield
    assert backups and folder in store.snapshot().folders
    for file, content in backups.items():
        file.write_bytes(content)


def test_refreshes_rewrite_only_affected_partitions(make, warehouse):
    def refresh_all() -> None:
        refresh.refresh_daily_kpis(warehouse)
        refresh.refresh_sessions(warehouse)
        refresh.refresh_retention(warehouse)

    with warehouse.change() as txn:
        txn.append(
            USERS,
            make.users((1, make_timestamp(on_day=-2)), (2, make_timestamp(on_day=49))),
        )
        events = make.events(
            (1, make_timestamp("10:00"), VIEW),
            (1, make_timestamp("11:00"), BUY),
            (2, make_timestamp(on_day=50), VIEW),
        )
        txn.append(EVENTS, events)
    refresh_all()

    late_events = make.offer(
        events=[
            (1, 10, 1, make_timestamp("10:30"), "bridge"),
            (1, 11, 1, make_timestamp(on_day=-1), VIEW),
        ]
    ).events
    refresh.append_valid_rows(warehouse, {EVENTS: late_events})
    compact(warehouse)
    (other_user_partition,) = get_partitions(NUMBERED_SESSIONS, make.users((2,)))
    with (
        untouched(warehouse, DAILY_KPIS, "2024-05-01"),
        untouched(warehouse, RETENTION, "2024-05-01"),
        untouched(warehouse, NUMBERED_SESSIONS, other_user_partition),
    ):
        refresh_all()

    version = warehouse.version
    refresh_all()
    assert warehouse.version == version

    refresh.append_valid_rows(warehouse, {EVENTS: late_events})
    refresh_all()
    assert collect_sorted(warehouse.read(DAILY_KPIS), "day", "dau") == [
        (day(-1), 1),
        (day(0), 1),
        (day(50), 1),
    ]
    assert collect_sorted(warehouse.read(RETENTION), "cohort_size", "retained_d1") == [
        (1, 1),
        (1, 1),
    ]
    sessions = collect_sorted(
        warehouse.read(NUMBERED_SESSIONS), "user_id", "session_id", "events_in_session"
    )
    assert sessions == [(1, 1, 1), (1, 2, 3), (2, 1, 1)]


def test_outlier_date_does_not_widen_incremental_scan_ranges():
    def get_date_ranges(day_offsets: list[int], margin_days: int) -> list[tuple]:
        return [
            (span.first.date(), span.last.date())
            for span in AffectedDays([*map(day, day_offsets)]).spans(margin_days)
        ]

    assert get_date_ranges([], 1) == []
    assert get_date_ranges([3, 0, -9000, 7], 1) == [
        (day(-9001), day(-8999)),
        (day(-1), day(4)),
        (day(6), day(8)),
    ]
    sparse_offsets = [n * n for n in range(100)]
    ranges = get_date_ranges(sparse_offsets, 0)
    assert len(ranges) == 16 and all(
        any(start <= day(n) <= end for start, end in ranges) for n in sparse_offsets
    )
    assert AffectedDays([date.min, date.max]).spans(10**7) == [
        (datetime.min, datetime.max)
    ]


class FileStreamSource:
    """A landing directory that tests append Parquet files to and jobs read as a stream."""

    def __init__(self, make: Rows, table: Table, parent: Path):
        self.make = make
        self.table = table
        self.folder = parent / table.name
        self.folder.mkdir()
        self.stream = read_feed(make.spark, table, str(self.folder), max_files=1)

    def deliver(self, *rows: tuple) -> None:
        self.make.table(self.table, rows).coalesce(1).write.parquet(
            str(self.folder), mode="append"
        )


@pytest.fixture
def feed(make, tmp_path):
    return lambda table: FileStreamSource(make, table, tmp_path)


def test_micro_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    make, feed, store
):
    orders = feed(ORDERS)
    users = make.users((1, make_timestamp(), "XA", "ads"))
    sink = Sink(store)
    orders.deliver((1, 1, make_timestamp(), 5))

    def crash_after_writing(txn, batch_df):
        add_to_channel_revenue(txn, batch_df, users)
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        sink.start(
            "channel_revenue", crash_after_writing, orders.stream
        ).awaitTermination()
    assert store.read(CHANNEL_REVENUE).isEmpty()
    jobs.stream_channel_revenue(sink, orders.stream, users).awaitTermination()

    # Simulate a crash after the sink commits but before Spark records the micro-batch in its checkpoint.
    for commit_file in Path(urlparse(store.location).path).glob("_streams/*/commits/*"):
        commit_file.unlink()
    orders.deliver((2, 1, make_timestamp(), 2))
    jobs.stream_channel_revenue(sink, orders.stream, users).awaitTermination()
    assert collect_sorted(store.read(CHANNEL_REVENUE)) == [
        (day(0), "ads", 2, "7.00", "3.50")
    ]


def test_running_stream_merges_only_affected_sessions(feed, store):
    events = feed(EVENTS)
    query = jobs.stream_sessions(
        Sink(store, interval="100 milliseconds"), events.stream
    )
    try:
        events.deliver(
            *(
                (n, 1, make_timestamp(time), VIEW)
                for n, time in enumerate(("06:00", "10:00", "11:00", "20:00"))
            )
        )
        query.processAllAvailable()
        assert store.read(LIVE_SESSIONS).count() == 4
        events.deliver(
            (8, 1, make_timestamp("10:30"), BUY),
            (9, 1, make_timestamp("09:45"), "scroll"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.read(LIVE_SESSIONS)) == [
        (1, make_timestamp("06:00"), make_timestamp("06:00"), 1, 1, 0),
        (1, make_timestamp("09:45"), make_timestamp("11:00"), 4, 1, 1),
        (1, make_timestamp("20:00"), make_timestamp("20:00"), 1, 1, 0),
    ]


def test_micro_batch_extends_earlier_sessions_and_skips_unaffected_partitions(
    feed, store
):
    events = feed(EVENTS)
    multi_day_session = [
        (n, 1, make_timestamp() + n * timedelta(minutes=30), VIEW)
        for n in range(9 * 48 + 1)
    ]
    other_user_events = [
        (-1, 2, make_timestamp("23:00", 8), VIEW),
        (-2, 2, make_timestamp("23:30", 8), VIEW),
        (-3, 2, make_timestamp(), VIEW),
    ]
    events.deliver(*multi_day_session, *other_user_events)
    jobs.stream_sessions(Sink(store), events.stream).awaitTermination()
    events.deliver(
        (-4, 1, make_timestamp("12:10", 9), BUY),
        (-5, 2, make_timestamp("00:00", 9), VIEW),
    )
    with untouched(store, LIVE_SESSIONS, day(0)):
        jobs.stream_sessions(Sink(store), events.stream).awaitTermination()
    assert collect_sorted(store.read(LIVE_SESSIONS)) == [
        (1, make_timestamp(), make_timestamp("12:10", 9), 9 * 48 + 2, 1, 1),
        (2, make_timestamp(), make_timestamp(), 1, 1, 0),
        (2, make_timestamp("23:00", 8), make_timestamp("00:00", 9), 3, 1, 0),
    ]


def test_late_order_retracts_abandoned_cart(feed, store):
    events, orders = feed(EVENTS), feed(ORDERS)
    previous_day_cart = (9, 1, make_timestamp(on_day=-1), CART)
    events.deliver(
        (1, 1, make_timestamp("23:44:59.999999"), CART),
        (2, 1, make_timestamp("23:45"), CART),
        previous_day_cart,
    )
    jobs.stream_abandoned_carts(
        Sink(store), events.stream, orders.stream
    ).awaitTermination()
    assert collect_sorted(store.read(ABANDONED_CARTS), "event_id") == [(1,), (2,), (9,)]

    orders.deliver((1, 1, make_timestamp("00:15", on_day=1), 5))
    events.deliver((3, 1, make_timestamp("00:15:00.000001", on_day=1), CART))
    events.deliver((4, 1, make_timestamp("23:50"), CART))
    with untouched(store, ABANDONED_CARTS, day(-1)):
        jobs.stream_abandoned_carts(
            Sink(store), events.stream, orders.stream
        ).awaitTermination()
    assert collect_sorted(store.read(ABANDONED_CARTS), "event_id") == [(1,), (3,), (9,)]

    orders.deliver((2, 1, make_timestamp(on_day=-1), 5))
    jobs.stream_abandoned_carts(
        Sink(store), events.stream, orders.stream
    ).awaitTermination()
    assert collect_sorted(store.read(ABANDONED_CARTS), "event_id") == [(1,), (3,)]


def test_retention_counts_events_of_late_arriving_user(feed, store):
    users, events = feed(USERS), feed(EVENTS)
    events.deliver(
        (1, 1, make_timestamp(on_day=30), VIEW), (2, 2, make_timestamp(on_day=30), VIEW)
    )
    jobs.stream_retention(Sink(store), users.stream, events.stream).awaitTermination()
    assert store.read(RETENTION).isEmpty()
    users.deliver((1, make_timestamp()))
    jobs.stream_retention(Sink(store), users.stream, events.stream).awaitTermination()
    assert collect_sorted(
        store.read(RETENTION), "signup_day", "cohort_size", "retained_d30"
    ) == [(day(0), 1, 1)]


def test_detects_duplicates_across_micro_batches_and_compactions(feed, store):
    events = feed(EVENTS)
    for event_ids in ((5,), (7, 8), (2,)):
        events.deliver(
            *((event_id, 1, make_timestamp(), VIEW) for event_id in event_ids)
        )
    jobs.stream_duplicate_events(
        Sink(store, compact_every=2), events.stream
    ).awaitTermination()
    assert collect_sorted(store.read(DUPLICATE_EVENTS)) == [
        (1, make_timestamp(), VIEW, 4, 2, 8)
    ]


def test_duplicate_detection_skips_unaffected_partitions(feed, store):
    events = feed(EVENTS)
    events.deliver(
        *((n, 1, make_timestamp(on_day=n % 2), VIEW) for n in range(4)),
        (4, 2, make_timestamp(), VIEW),
    )
    jobs.stream_duplicate_events(Sink(store), events.stream).awaitTermination()
    events.deliver((5, 2, make_timestamp(), VIEW))
    with untouched(store, DUPLICATE_EVENTS, day(1)):
        jobs.stream_duplicate_events(Sink(store), events.stream).awaitTermination()
    assert collect_sorted(
        store.read(DUPLICATE_EVENTS), "first_event_id", "last_event_id"
    ) == [(0, 2), (1, 3), (4, 5)]


def test_feed_quality_deduplicates_lines_across_micro_batches(feed, store):
    lines = feed(EVENT_LINES)
    lines.deliver((1, make_timestamp("12:10"), None))
    lines.deliver((1, make_timestamp("12:10"), None), (2, make_timestamp("12:59"), ""))
    jobs.stream_feed_quality(Sink(store), lines.stream).awaitTermination()
    assert collect_sorted(store.read(FEED_QUALITY)) == [(make_timestamp(), 2, 2, 0, 0)]


def test_ingest_quarantines_invalid_rows_and_ignores_late_duplicates(
    make, feed, warehouse
):
    incoming = feed(INCOMING_EVENTS)
    incoming.deliver(
        (1, 1, 7, 99, make_timestamp(), VIEW),
        (2, 1, 7, 1, None, VIEW),
        (3, 1, 8, 1, make_timestamp(), "first"),
    )
    incoming.deliver(
        (4, 1, 7, 1, make_timestamp(), "sound"),
        (5, 1, 8, 1, make_timestamp(), "repeat"),
        (1, 1, 7, 99, make_timestamp(), VIEW),
    )
    jobs.stream_event_ingest(
        Sink(warehouse), incoming.stream, make.users((1, make_timestamp()))
    ).awaitTermination()
    assert collect_sorted(warehouse.tables().events, "event_id", "event_name") == [
        (7, "sound"),
        (8, "first"),
    ]
    quarantined = collect_sorted(
        warehouse.read("quarantined_events"), "arrival_id", "reason"
    )
    assert quarantined == [(1, "unknown_user"), (2, "missing_value")]


def test_replay_rejects_previously_used_landing_directory(
    spark, small_dir, feed, store, tmp_path
):
    feed(EVENTS).deliver((1, 1, make_timestamp(), VIEW))
    with pytest.raises(AnalysisException, match="already exists"):
        replay(
            Dataset(spark, small_dir),
            [EVENTS],
            partial(jobs.stream_sessions, Sink(store)),
            str(tmp_path),
        )
