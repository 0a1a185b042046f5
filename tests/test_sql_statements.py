"""Every query that SQL can state returns exactly what its statement does."""

from __future__ import annotations

from functools import partial

import pytest

from footfall.queries import (
    activity,
    cohorts,
    growth,
    loading,
    models,
    pages,
    quality,
    refresh,
    sessions,
    streams,
)
from footfall.runtime import run_concurrently
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    activity.daily_active_users: activity.DAILY_ACTIVE_USERS_SQL,
    activity.rolling_active_users: activity.ROLLING_ACTIVE_USERS_SQL,
    activity.daily_kpis: activity.DAILY_KPIS_SQL,
    activity.user_funnel: activity.USER_FUNNEL_SQL,
    activity.daily_funnel: activity.DAILY_FUNNEL_SQL,
    activity.funnel_by_segment: activity.FUNNEL_BY_SEGMENT_SQL,
    activity.ordered_funnel: activity.ORDERED_FUNNEL_SQL,
    activity.revenue_by_channel: activity.REVENUE_BY_CHANNEL_SQL,
    activity.cohort_revenue_curve: activity.COHORT_REVENUE_CURVE_SQL,
    activity.purchase_order_reconciliation: activity.PURCHASE_ORDER_RECONCILIATION_SQL,
    activity.user_activity_profile: activity.USER_ACTIVITY_PROFILE_SQL,
    cohorts.retention_d1: cohorts.RETENTION_D1_SQL,
    cohorts.retention_d7: cohorts.RETENTION_D7_SQL,
    cohorts.retention_summary: cohorts.RETENTION_SUMMARY_SQL,
    cohorts.retention_range: cohorts.RETENTION_RANGE_SQL,
    cohorts.mature_cohorts: cohorts.MATURE_COHORTS_SQL,
    cohorts.retention_matrix: cohorts.RETENTION_MATRIX_SQL,
    cohorts.cohort_sanity: cohorts.COHORT_SANITY_SQL,
    growth.growth_accounting: growth.GROWTH_ACCOUNTING_SQL,
    sessions.sessionized_events: sessions.SESSIONIZED_EVENTS_SQL,
    sessions.user_sessions: sessions.USER_SESSIONS_SQL,
    sessions.session_conversion: sessions.SESSION_CONVERSION_SQL,
    sessions.user_session_stats: sessions.USER_SESSION_STATS_SQL,
    sessions.session_gap_sensitivity: sessions.SESSION_GAP_SENSITIVITY_SQL,
    sessions.channel_conversion: sessions.CHANNEL_CONVERSION_SQL,
    sessions.daily_conversion: sessions.DAILY_CONVERSION_SQL,
    sessions.rolling_conversion: sessions.ROLLING_CONVERSION_SQL,
    sessions.rolling_extremes: sessions.ROLLING_EXTREMES_SQL,
    sessions.order_session_attribution: sessions.ORDER_SESSION_ATTRIBUTION_SQL,
    pages.page_transitions: pages.PAGE_TRANSITIONS_SQL,
    quality.null_signups: quality.NULL_SIGNUPS_SQL,
    quality.orphan_events: quality.ORPHAN_EVENTS_SQL,
    quality.negative_orders: quality.NEGATIVE_ORDERS_SQL,
    quality.duplicate_events: quality.DUPLICATE_EVENTS_SQL,
    quality.future_events: quality.FUTURE_EVENTS_SQL,
    quality.future_orders: quality.FUTURE_ORDERS_SQL,
    quality.run_quality_checks: quality.QUALITY_VERDICTS_SQL,
    quality.table_profile: quality.TABLE_PROFILE_SQL,
    quality.dedup_events: quality.DEDUP_EVENTS_SQL,
    quality.not_null_violations: quality.NOT_NULL_VIOLATIONS_SQL,
    quality.primary_key_violations: quality.PRIMARY_KEY_VIOLATIONS_SQL,
    quality.foreign_key_violations: quality.FOREIGN_KEY_VIOLATIONS_SQL,
    quality.amount_violations: quality.AMOUNT_VIOLATIONS_SQL,
    loading.create_warehouse: loading.WAREHOUSE_COLUMNS_SQL,
    loading.scan_events_range: loading.EVENTS_IN_RANGE_SQL,
    loading.conform_orders: loading.CONFORM_ORDERS_SQL,
    loading.next_ids: loading.NEXT_IDS_SQL,
    loading.assign_event_ids: loading.ASSIGN_EVENT_IDS_SQL,
    loading.insert_new_events: loading.INSERT_NEW_EVENTS_SQL,
    loading.load_batches: loading.LOAD_REPORT_SQL,
    loading.load_restart: loading.LOADED_ROWS_SQL,
    loading.load_with_quarantine: loading.ARRIVAL_OUTCOMES_SQL,
    loading.warehouse_end_to_end: loading.LOADED_CHANNEL_CONVERSION_SQL,
    loading.ingest_event_lines: loading.PARSED_LINES_SQL,
    loading.database_round_trip: loading.TABLE_FINGERPRINTS_SQL,
    loading.database_guarded_load: loading.DATABASE_TOTALS_SQL,
    models.publish_models: models.MODEL_INSPECTION_SQL,
    models.share_live_models: models.LIVE_MODEL_INSPECTION_SQL,
    models.sql_over_models: models.SESSION_YIELD_SQL,
    models.export_sessions_ordered: models.ORDERED_SESSIONS_SQL,
    models.run_analytics_reports: models.REPORT_CELLS_SQL,
    refresh.refresh_daily_kpis: refresh.REFRESHED_DAILY_KPIS_SQL,
    refresh.refresh_sessions: refresh.REFRESHED_SESSIONS_SQL,
    refresh.refresh_retention: refresh.REFRESHED_RETENTION_SQL,
    streams.stream_daily_kpis: activity.DAILY_KPIS_SQL,
    streams.stream_daily_funnel: activity.DAILY_FUNNEL_SQL,
    streams.stream_retention: cohorts.RETENTION_SUMMARY_SQL,
    streams.stream_revenue_by_channel: streams.DAILY_CHANNEL_REVENUE_SQL,
    streams.stream_sessions: streams.LIVE_SESSIONS_SQL,
    streams.stream_abandoned_carts: streams.ABANDONED_CARTS_SQL,
    streams.stream_duplicate_events: streams.RESENT_ACTIONS_SQL,
    streams.stream_feed_quality: streams.FEED_QUALITY_SQL,
    streams.stream_event_ingest: streams.INGESTED_EVENTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_its_statement(
    spark, query, small_dir, awkward_dir, empty_dir, monkeypatch
):
    monkeypatch.delenv("PGHOST", raising=False)

    def compare(data_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
        )

    run_concurrently(
        spark,
        (
            partial(compare, data_dir)
            for data_dir in (small_dir, awkward_dir, empty_dir)
        ),
    )
