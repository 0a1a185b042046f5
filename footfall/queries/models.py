"""Published models, reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import loading, models, reports
from footfall.queries.activity import (
    DAILY_ACTIVE_USERS_SQL,
    DAILY_FUNNEL_SQL,
    DAILY_KPIS_SQL,
    REVENUE_BY_CHANNEL_SQL,
    USER_FUNNEL_SQL,
)
from footfall.queries.cohorts import (
    RETENTION_D1_SQL,
    RETENTION_D7_SQL,
    RETENTION_SUMMARY_SQL,
)
from footfall.queries.common import (
    rate_sql,
    scratch_database,
    scratch_store,
    scratch_warehouse,
)
from footfall.queries.loading import LOADED_TABLES_SQL
from footfall.queries.sessions import (
    DAILY_CONVERSION_SQL,
    SESSION_CONVERSION_SQL,
    USER_SESSIONS_SQL,
)
from footfall.runtime import materialize, create_isolated_session
from footfall.schema import EVENTS, ORDERS
from footfall.sources.dataset import Dataset
from footfall.sources.warehouse import Warehouse


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven models twice, write their downstream reports, and inspect each model by name."""
    warehouse = scratch_warehouse(Dataset(spark, data_dir))
    with models.using(spark, scratch_database()):
        for _ in range(2):
            models.publish_models(warehouse)
        models.write_model_reports(scratch_store(spark, "model-reports"))
        return models.inspect_models(spark)


MODEL_INSPECTION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model_name, count(*) AS row_count, min({date_col})::DATE AS first_day, max({date_col})::DATE AS last_day,
        coalesce(sum({sum_col}), 0)::BIGINT AS total
    FROM ({model_sql})
    """
    for name, model_sql, date_col, sum_col in (
        ("v_daily_kpis", DAILY_KPIS_SQL, "day", "dau"),
        ("v_daily_funnel", DAILY_FUNNEL_SQL, "day", "users_viewed"),
        ("v_retention_d1", RETENTION_D1_SQL, "signup_day", "retained_d1"),
        ("v_retention_d7", RETENTION_D7_SQL, "signup_day", "retained_d7"),
        ("v_retention_summary", RETENTION_SUMMARY_SQL, "signup_day", "retained_d30"),
        ("v_sessions", USER_SESSIONS_SQL, "session_start", "events_in_session"),
        (
            "v_session_conversion",
            SESSION_CONVERSION_SQL,
            "session_start",
            "converted_in_session",
        ),
    )
)


def share_live_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect published models from a reader session before and after a writer session loads the incoming batches."""
    warehouse = scratch_warehouse(Dataset(spark, data_dir))
    database = scratch_database()
    reader = create_isolated_session(spark)
    writer = create_isolated_session(spark)

    def inspect_stage(stage: str) -> DataFrame:
        return models.inspect_models(reader).select(F.lit(stage).alias("stage"), "*")

    with models.using(spark, database), models.using(reader, database):
        models.publish_models(warehouse)
        before_df = materialize(inspect_stage("before"), "inspection")
        models.publish_models(warehouse, ["v_daily_kpis"])
        loading.load_batches(
            Warehouse(writer, warehouse.location), Dataset(writer, data_dir).offered
        )
        return before_df.union(inspect_stage("after"))


LIVE_MODEL_INSPECTION_SQL = f"""
    WITH {LOADED_TABLES_SQL}
    SELECT 'before' AS stage, * FROM ({MODEL_INSPECTION_SQL})
    UNION ALL SELECT 'after', * FROM ({MODEL_INSPECTION_SQL.replace("app_", "loaded_")})
"""

# Ad hoc Spark SQL query: sessions per active user and revenue per session, by day.
SESSION_YIELD_MODEL_QUERY = """
    WITH started AS (
        SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, sum(converted_in_session) AS converted
        FROM v_session_conversion
        GROUP BY CAST(session_start AS DATE)
    )
    SELECT day, dau, revenue, coalesce(sessions, 0) AS sessions, coalesce(converted, 0) AS converted_sessions,
        CAST(try_divide(CAST(coalesce(sessions, 0) AS DECIMAL(20, 0)), dau) AS DECIMAL(18, 4)) AS sessions_per_user,
        CAST(try_divide(revenue, sessions) AS DECIMAL(18, 4)) AS revenue_per_session
    FROM v_daily_kpis LEFT JOIN started USING (day)
"""


def sql_over_models(
    spark: SparkSession, data_dir: str, question: str = SESSION_YIELD_MODEL_QUERY
) -> DataFrame:
    """Run a SQL query against the published daily KPI and session conversion models."""
    warehouse = scratch_warehouse(Dataset(spark, data_dir), [EVENTS, ORDERS])
    with models.using(spark, scratch_database()):
        return models.query_models(
            warehouse, question, ["v_daily_kpis", "v_session_conversion"]
        )


SESSION_YIELD_SQL = f"""
    SELECT day, dau, revenue, coalesce(c.sessions, 0) AS sessions,
        coalesce(converted_sessions, 0) AS converted_sessions,
        {rate_sql("coalesce(c.sessions, 0)", "dau")} AS sessions_per_user,
        {rate_sql("revenue", "c.sessions")} AS revenue_per_session
    FROM ({DAILY_KPIS_SQL}) LEFT JOIN ({DAILY_CONVERSION_SQL}) c USING (day)
"""


def export_sessions_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published session model to files in key order, and read it back with each row's position."""
    export_store = scratch_store(spark, "exports")
    with models.using(spark, scratch_database()):
        models.publish_models(
            scratch_warehouse(Dataset(spark, data_dir), [EVENTS]), ["v_sessions"]
        )
        models.export_model(export_store, "v_sessions")
    return models.read_export(export_store, "v_sessions")


ORDERED_SESSIONS_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY user_id, session_id) AS row_position FROM ({USER_SESSIONS_SQL})
"""


def run_analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three standard reports, read them back and unpivot them to long format."""
    report_dfs = reports.write_standard_reports(
        Dataset(spark, data_dir).stored, scratch_store(spark, "reports")
    )
    return reports.unpivot_reports(report_dfs)


REPORT_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, {label_expr}::VARCHAR AS label, unnest({metrics}) AS metric,
        unnest([{", ".join(f"{metric}::DECIMAL(24, 4)" for metric in metrics)}]) AS metric_value
    FROM ({report_sql})
    """
    for report, report_sql, label_expr, metrics in (
        ("dau", DAILY_ACTIVE_USERS_SQL, "day", ["dau"]),
        (
            "funnel",
            USER_FUNNEL_SQL,
            "NULL",
            [
                "users_viewed",
                "users_added",
                "users_purchased",
                "view_to_cart",
                "cart_to_purchase",
            ],
        ),
        (
            "revenue",
            REVENUE_BY_CHANNEL_SQL,
            "acquisition_channel",
            ["orders", "revenue", "aov"],
        ),
    )
)
