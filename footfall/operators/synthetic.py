"""Generate synthetic users, visits, events and orders on the executors, at any scale.

Each step expands the previous step's rows, and every random value is a hash of the seed and the row's key.
The output is therefore deterministic for a given seed, regardless of partitioning or task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom
from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.numbers import round_to_cents
from footfall.functions.times import at
from footfall.operators.frames import add_row_number
from footfall.runtime import materialize

# Categorical values for generated rows.
COUNTRIES = ("SG", "MY", "ID", "PH", "TH")
DEVICES = ("ios", "android", "web")
BROWSING_EVENTS = ("page_view", "search", "scroll")
PRODUCT_PAGES = ("/product/111", "/product/222", "/product/333")
CART_PAGE = "/cart"
CHECKOUT_PAGE = "/checkout"
PAGES = ("/home", "/search", *PRODUCT_PAGES, CART_PAGE, CHECKOUT_PAGE)

# Default channel_profiles rows: channel, signup weight, and the per-visit probabilities
# P(view), P(add to cart | view) and P(purchase | add to cart).
DEFAULT_CHANNELS = (
    ("tiktok", 35, 0.85, 0.28, 0.18),
    ("instagram", 25, 0.80, 0.32, 0.20),
    ("google", 25, 0.75, 0.35, 0.25),
    ("referral", 15, 0.70, 0.40, 0.30),
)

_USERS_PER_TASK = 2_000_000
_DAY_MINUTES = 24 * 60


@dataclass(frozen=True)
class BehaviourConfig:
    """Behaviour settings for synthetic users. Each tuple is the (min, max) of a uniform distribution."""

    history_days: int = 45
    max_visits: int = 6
    next_day_chance: float = 0.25
    within_week_chance: float = 0.12
    first_visit_minutes: tuple[int, int] = (5, 360)
    next_day_minutes: tuple[int, int] = (_DAY_MINUTES, _DAY_MINUTES + 4 * 60 - 1)
    browsing_events: tuple[int, int] = (2, 8)
    browsing_seconds: tuple[int, int] = (0, 1559)
    view_seconds: tuple[int, int] = (0, 539)
    cart_seconds: tuple[int, int] = (300, 959)
    purchase_seconds: tuple[int, int] = (600, 1559)
    order_amount: tuple[float, float] = (8.0, 80.0)


DEFAULT_BEHAVIOUR = BehaviourConfig()


def _day_range_to_minutes(first_day: int, last_day: int) -> tuple[int, int]:
    return first_day * _DAY_MINUTES, (last_day + 1) * _DAY_MINUTES - 1


def _minutes_to_interval(minutes: Column) -> Column:
    return minutes * F.lit(timedelta(minutes=1))


def _with_weighted_channel(
    df: DataFrame, channel_profiles: DataFrame, rng: KeyedRandom
) -> DataFrame:
    """Add an ``acquisition_channel``, drawn in proportion to its weight. The windows hold one row per channel.

    Each channel owns a range of tickets. These are cut into as many equal cells as there are channels, so that a row
    finds the owner of its ticket through a join on the cell.
    """
    weight = F.col("signup_weight")
    global_window = Window.partitionBy()
    weight_ranges = channel_profiles.where(weight > 0).select(
        "acquisition_channel",
        (F.sum(weight).over(Window.orderBy("acquisition_channel")) - weight + 1).alias(
            "first_ticket"
        ),
        F.sum(weight).over(Window.orderBy("acquisition_channel")).alias("last_ticket"),
        F.ceil(F.avg(weight).over(global_window)).alias("width"),
    )
    bins = F.explode(F.expr("sequence(first_ticket DIV width, last_ticket DIV width)"))
    channel_lookup = materialize(weight_ranges.withColumn("cell", bins), "tickets")
    total_weight, bin_width = channel_lookup.agg(
        F.max("last_ticket"), F.max("width")
    ).first()
    if not total_weight:
        raise ValueError("At least one channel must have a positive signup weight.")
    draws = df.withColumn("ticket", rng.integer("channel", 1, total_weight))
    draws = draws.withColumn("cell", F.expr(f"ticket DIV {bin_width}"))
    return draws.join(channel_lookup, "cell").where(
        "ticket BETWEEN first_ticket AND last_ticket"
    )


def generate_users(
    channel_profiles: DataFrame,
    user_count: int,
    first_id: int,
    as_of: datetime,
    seed: int,
    behaviour: BehaviourConfig = DEFAULT_BEHAVIOUR,
) -> DataFrame:
    """Generate ``user_count`` users with consecutive IDs and signup times a whole number of minutes before ``as_of``."""
    spark = channel_profiles.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, user_count // _USERS_PER_TASK
    )
    rng = KeyedRandom(seed, "id")
    account_age = _minutes_to_interval(
        rng.integer("signup", *_day_range_to_minutes(0, behaviour.history_days))
    )
    ids = spark.range(first_id, first_id + user_count, numPartitions=num_partitions)
    empty_fallback = ids.withColumn("acquisition_channel", F.lit(""))
    users = (
        _with_weighted_channel(ids, channel_profiles, rng)
        if user_count
        else empty_fallback
    )
    return users.select(
        F.col("id").alias("user_id"),
        (at(as_of) - account_age).alias("created_at"),
        rng.choice("country", COUNTRIES).alias("country"),
        "acquisition_channel",
    )


def generate_visits(
    users: DataFrame,
    as_of: datetime,
    seed: int,
    behaviour: BehaviourConfig = DEFAULT_BEHAVIOUR,
) -> DataFrame:
    """Explode users into one row per visit, adding a chronological ``visit_no``, ``visit_kind`` and ``visit_start``.

    Each user gets a ``first`` visit soon after signup, optional ``next_day`` and ``within_week`` visits, and
    a random number of ``later`` visits up to the maximum. Visits starting after ``as_of`` are dropped.
    """
    rng = KeyedRandom(seed, "user_id")
    returns_next_day = rng.chance("returns next day", behaviour.next_day_chance)
    returns_within_week = rng.chance(
        "returns within week", behaviour.within_week_chance
    )
    max_later_visits = (
        behaviour.max_visits
        - 1
        - returns_next_day.cast("int")
        - returns_within_week.cast("int")
    )
    later_visit_count = rng.integer("later visits", 0, max_later_visits)

    def build_visit(
        kind: str, condition: Column, minute_range: tuple[int, int], index: int = 0
    ) -> Column:
        start = F.col("created_at") + _minutes_to_interval(
            rng.integer(f"{kind} visit {index}", *minute_range)
        )
        return F.when(
            condition,
            F.struct(start.alias("visit_start"), F.lit(kind).alias("visit_kind")),
        )

    later_minutes = _day_range_to_minutes(2, behaviour.history_days)
    candidate_visits = F.array(
        build_visit("first", F.lit(True), behaviour.first_visit_minutes),
        build_visit("next_day", returns_next_day, behaviour.next_day_minutes),
        build_visit("within_week", returns_within_week, _day_range_to_minutes(2, 7)),
        *(
            build_visit("later", later_visit_count >= i, later_minutes, i)
            for i in range(1, behaviour.max_visits)
        ),
    )
    return (
        users.select(
            "*",
            F.posexplode(F.sort_array(F.array_compact(candidate_visits))).alias(
                "position", "visit"
            ),
        )
        .select(
            *users.columns,
            (F.col("position") + 1).alias("visit_no"),
            "visit.visit_kind",
            "visit.visit_start",
        )
        .where(
            (F.col("visit_start") <= at(as_of))
            & (F.col("visit_no") <= behaviour.max_visits)
        )
    )


def generate_events(
    visits: DataFrame,
    channel_profiles: DataFrame,
    first_id: int,
    seed: int,
    behaviour: BehaviourConfig = DEFAULT_BEHAVIOUR,
    first_user_id: int | None = None,
) -> DataFrame:
    """Generate browsing events for each visit, plus funnel events sampled from its channel's probabilities.

    ``visits`` requires ``user_id``, ``visit_no``, ``visit_start`` and ``acquisition_channel``. Channels without
    a profile produce no events. IDs start at ``first_id`` and are reserved in one block per visit, so they have gaps.
    If user IDs are consecutive from ``first_user_id``, the blocks are derived from them, which avoids a sort.
    """
    visits_with_profiles = visits.select(
        "user_id", "visit_no", "visit_start", "acquisition_channel"
    ).join(channel_profiles, "acquisition_channel")
    visit_rng = KeyedRandom(seed, "user_id", "visit_no")
    steps_reached = (
        F.when(~visit_rng.chance("views", F.col("p_view")), 0)
        .when(~visit_rng.chance("adds", F.col("p_cart")), 1)
        .when(~visit_rng.chance("buys", F.col("p_buy")), 2)
        .otherwise(3)
    )
    visits_with_steps = visits_with_profiles.select(
        "user_id", "visit_no", "visit_start", steps_reached.alias("steps_reached")
    )
    if first_user_id is None:
        numbered_visits = add_row_number(
            visits_with_steps, ["user_id", "visit_no"], "block"
        )
    else:
        id_block = (F.col("user_id") - first_user_id) * behaviour.max_visits + F.col(
            "visit_no"
        )
        numbered_visits = visits_with_steps.withColumn("block", id_block)

    # Within a visit, steps 1 to 3 are funnel events and steps <= 0 are browsing events.
    step = F.col("step")
    first_step = 1 - visit_rng.integer(
        "browsing events", *behaviour.browsing_events
    ).cast("int")
    max_browsing_events = behaviour.browsing_events[1]
    event_id = (
        first_id
        + (F.col("block") - 1) * (max_browsing_events + len(DEFAULT_FUNNEL_STEPS))
        + (step + max_browsing_events - 1)
    )

    def select_by_step(
        view: Column | str, cart: Column | str, purchase: Column | str, browsing: Column
    ) -> Column:
        return (
            F.when(step == 1, view)
            .when(step == 2, cart)
            .when(step == 3, purchase)
            .otherwise(browsing)
        )

    event_rng = KeyedRandom(seed, "user_id", "visit_no", "step")
    offset_ranges = (
        behaviour.view_seconds,
        behaviour.cart_seconds,
        behaviour.purchase_seconds,
        behaviour.browsing_seconds,
    )
    offset_seconds = select_by_step(
        *(event_rng.integer("second", *bounds) for bounds in offset_ranges)
    )
    page = select_by_step(
        event_rng.choice("page", PRODUCT_PAGES),
        CART_PAGE,
        CHECKOUT_PAGE,
        event_rng.choice("page", PAGES),
    )
    return numbered_visits.withColumn(
        "step", F.explode(F.sequence(first_step, "steps_reached", F.lit(1)))
    ).select(
        event_id.alias("event_id"),
        "user_id",
        (F.col("visit_start") + offset_seconds * F.lit(timedelta(seconds=1))).alias(
            "ts"
        ),
        select_by_step(
            *DEFAULT_FUNNEL_STEPS, event_rng.choice("name", BROWSING_EVENTS)
        ).alias("event_name"),
        KeyedRandom(seed, "user_id").choice("device", DEVICES).alias("device"),
        page.alias("page"),
    )


def generate_orders(
    events: DataFrame,
    first_id: int,
    seed: int,
    behaviour: BehaviourConfig = DEFAULT_BEHAVIOUR,
) -> DataFrame:
    """Generate one order per purchase event, with its ``event_id``, user and timestamp. IDs start at ``first_id``."""
    purchases = events.where(named(DEFAULT_FUNNEL_STEPS.purchase)).select(
        "event_id", "user_id", "ts"
    )
    min_amount, max_amount = behaviour.order_amount
    amount = min_amount + (max_amount - min_amount) * KeyedRandom(
        seed, "event_id"
    ).uniform("amount")
    orders = add_row_number(purchases, ["event_id"], "order_id", start=first_id)
    return orders.select(
        "event_id", "order_id", "user_id", "ts", round_to_cents(amount).alias("amount")
    )
