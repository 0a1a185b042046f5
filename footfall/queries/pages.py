"""Page transition queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import pages
from footfall.queries.common import rate_sql, sessions_sql
from footfall.sources.dataset import Dataset


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits within sessions."""
    return pages.page_transitions(Dataset(spark, data_dir).events)


PAGE_TRANSITIONS_SQL = f"""
    WITH {sessions_sql()},
    steps AS (
        SELECT user_id, split_part(page, '?', 1) AS from_path,
            lead(from_path) OVER (PARTITION BY user_id, session_id ORDER BY ts, event_id) AS to_path
        FROM labelled WHERE page IS NOT NULL
    ),
    pairs AS (SELECT from_path, to_path, count(*) AS moves, count(DISTINCT user_id) AS users FROM steps GROUP BY ALL)
    SELECT *, {rate_sql("moves", "sum(moves) OVER (PARTITION BY from_path)")} AS share FROM pairs
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page in the transition graph."""
    return pages.page_importance(Dataset(spark, data_dir).events)


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit to each page leads to a purchase after any number of transitions."""
    return pages.purchase_probability(Dataset(spark, data_dir).events)
