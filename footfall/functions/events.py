"""Funnel step definitions and column expressions for event names and page URLs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class FunnelSteps(NamedTuple):
    """The event names that make up the shopping funnel. Any other event counts only as general activity."""

    view: str = "view_product"
    cart: str = "add_to_cart"
    purchase: str = "purchase"


DEFAULT_FUNNEL_STEPS = FunnelSteps()


def named(event_name: str) -> Column:
    """Return a predicate that matches ``event_name`` exactly, including case and whitespace."""
    return F.col("event_name") == event_name


def has_event(event_name: str) -> Column:
    """Return an aggregate that is 1 if any event in the group matches ``event_name``, else 0."""
    return F.max(named(event_name).cast("int"))


def path_of(url: Column | str) -> Column:
    """Strip the query string from a page URL."""
    return F.substring_index(url, "?", 1)
