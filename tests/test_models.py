"""Tests for published models, reports, exports and samples."""

from __future__ import annotations

import math
from urllib.parse import urlparse

import pyarrow.parquet as pq

from footfall.operators.activity import daily_kpis
from footfall.operators.funnels import daily_funnel
from footfall.operators.retention import retention
from footfall.operators.sessions import session_conversion, sessions
from footfall.plans import copies, models, reports
from footfall.queries.loading import sample_warehouse
from footfall.schema import EVENTS, USERS, Tables
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse
from tests.helpers import (
    BUY,
    VIEW,
    day,
    connect_duckdb,
    collect_rows,
    collect_sorted,
    make_timestamp,
    get_executed_plan,
)


def test_published_models_reflect_source_table_changes(spark, make, warehouse, store):
    spark.range(1).createOrReplaceTempView("events")
    models.publish_models(warehouse)
    assert spark.sql("SELECT * FROM v_sessions").isEmpty()

    events = make.events(
        (1, make_timestamp(on_day=1), BUY), (1, make_timestamp(), VIEW)
    )
    warehouse.fill(
        Tables(make.users((1, make_timestamp(), "XA", "ads")), events, make.orders())
    )
    assert collect_rows(models.read_model(spark, "v_daily_kpis"), "day", "dau") == [
        (day(0), 1),
        (day(1), 1),
    ]

    model_reports = models.write_model_reports(store)
    assert collect_sorted(model_reports["channel_conversion"]) == [
        ("ads", 2, 1, "0.5000", "1.0000")
    ]
    assert collect_sorted(model_reports["retention_range"]) == [
        ("1.0000", "1.0000", "0.0000", "0.0000")
    ]
    assert collect_sorted(model_reports["rolling_extremes"]) == [
        (day(0), "0.0000"),
        (day(1), "0.5000"),
    ]


def test_commits_are_visible_across_spark_sessions_without_republishing(
    spark, make, warehouse
):
    models.publish_models(warehouse)
    models.query_models(warehouse, "SELECT 1", ["v_daily_kpis"])
    reader = spark.newSession()
    writer = Warehouse(spark.newSession(), warehouse.location)
    for load_number in (1, 2, 3):
        with writer.change() as txn:
            txn.append(
                USERS, make.users((load_number, make_timestamp(on_day=load_number)))
            )
            append = txn.append_partitioned if load_number == 2 else txn.append
            append(
                EVENTS,
                make.events((load_number, make_timestamp(on_day=load_number), BUY)),
            )
            assert reader.table("users").count() == load_number - 1
    assert collect_sorted(models.inspect_models(reader), "row_count") == [(3,)] * 7


def test_views_match_operator_output(spark, awkward_dir, tmp_path):
    users, events, orders = Dataset(spark, awkward_dir).stored
    expected = {
        "v_daily_kpis": daily_kpis(events, orders),
        "v_daily_funnel": daily_funnel(events),
        "v_retention_d1": retention(users, events, [1]),
        "v_retention_d7": retention(users, events, [7]),
        "v_retention_summary": retention(users, events),
        "v_sessions": sessions(events),
        "v_session_conversion": session_conversion(events),
    }
    models.publish_models(Warehouse.over(Dataset(spark, awkward_dir), str(tmp_path)))
    for name in models.MODELS:
        assert (spark.table(name).dtypes, collect_sorted(spark.table(name))) == (
            expected[name].dtypes,
            collect_sorted(expected[name]),
        )
    plan = get_executed_plan(spark.table("v_sessions"))
    assert [
        plan.count(token) for token in ("FileScan", "Exchange", "Sort [", "event_name")
    ] == [1, 2, 1, 0]


def test_rerun_overwrites_reports(make, store):
    for day_offset in (0, 1):
        tables = Tables(
            make.users(),
            make.events((1, make_timestamp(on_day=day_offset), VIEW)),
            make.orders(),
        )
        reports.write_standard_reports(tables, store)
    assert collect_sorted(store.read("dau")) == [(day(1), 1)]


def test_all_quality_checks_run_and_write_failing_rows(make, store):
    tables = Tables(
        make.users((1, None), (1, make_timestamp())),
        make.events(
            (1, make_timestamp(), VIEW),
            (1, make_timestamp(), VIEW),
            (None, make_timestamp("13:00"), VIEW),
        ),
        make.orders((1, make_timestamp(), "-1.00")),
    )
    check_results_df = reports.run_quality_checks(tables, store, make_timestamp())
    assert [
        name
        for name, violation_count, passed in collect_sorted(check_results_df)
        if passed or violation_count != 1
    ] == ["future_orders"]
    assert collect_sorted(store.read("orphan_events"), "event_id") == [(3,)]
    assert collect_sorted(store.read("duplicate_events")) == [
        (1, make_timestamp(), VIEW, 2)
    ]


def test_export_is_sorted_by_key_across_files(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    models.publish_models(
        Warehouse.over(Dataset(session, small_dir), str(tmp_path / "warehouse")),
        ["v_sessions"],
    )
    export_store = Store(session, str(tmp_path / "exports"))
    for _ in range(2):
        models.export_model(export_store, "v_sessions")

    files = [
        pq.ParquetFile(urlparse(path).path)
        for path in sorted(export_store.read("v_sessions").inputFiles())
    ]
    keys = [
        (row["user_id"], row["session_id"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert len(files) > 8 and keys == sorted(set(keys))
    positions = collect_sorted(
        models.read_export(export_store, "v_sessions"),
        "row_position",
        "user_id",
        "session_id",
    )
    assert positions == [(position, *key) for position, key in enumerate(keys, start=1)]


def test_sample_keeps_ten_percent_of_users_per_channel_with_all_related_rows(
    spark, medium_dir
):
    population = connect_duckdb(medium_dir).sql("""
        SELECT user_id, acquisition_channel,
            (SELECT count(*) FROM app_events WHERE user_id = u.user_id),
            (SELECT count(*) FROM app_orders WHERE user_id = u.user_id),
            (SELECT coalesce(sum(amount), 0)::VARCHAR FROM app_orders WHERE user_id = u.user_id)
        FROM app_users u
    """).fetchall()
    sampled = collect_sorted(sample_warehouse(spark, medium_dir))
    assert set(sampled) <= set(population)
    channels = {row[1] for row in population}
    for group in (channels, *({channel} for channel in channels)):
        population_size, sample_size = (
            sum(row[1] in group for row in rows) for rows in (population, sampled)
        )
        assert abs(sample_size - population_size / 10) <= 3 + 1.5 * math.sqrt(
            population_size
        )


def test_sample_preserves_referential_integrity_and_is_deterministic_per_user(
    spark, awkward_dir, store
):
    tables = Dataset(spark, awkward_dir).stored
    sample = copies.write_sample(tables, store, fraction=0.8)
    user_ids, *referenced_user_ids = (
        set(collect_sorted(df, "user_id")) for df in sample
    )
    assert all(ids and ids <= user_ids for ids in referenced_user_ids)
    assert [df.dtypes for df in sample] == [df.dtypes for df in tables]

    filtered_tables = tables._replace(
        users=tables.users.where("user_id > 70").repartition(3)
    )
    assert set(
        collect_sorted(copies.sample_users(filtered_tables, 0.8).users, "user_id")
    ) == {user for user in user_ids if user > (70,)}
