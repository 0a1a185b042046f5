"""Classify accounts as people, bots or shared logins, using staff reviews as training labels."""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom
from footfall.functions.events import DEFAULT_FUNNEL_STEPS
from footfall.functions.times import seconds_between
from footfall.learning.automation import account_signals
from footfall.learning.training import deduplicate_with_weights
from footfall.operators.moves import get_session_transitions
from footfall.runtime import ScratchSpace, materialize

ACCOUNT_TYPES = ("person", "robot", "shared")


def get_latest_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return each account's latest valid verdict as ``reviewed_as``, breaking ties by highest ``review_id``.

    A verdict is valid if it exactly matches one of ``ACCOUNT_TYPES``.
    """
    latest_verdict = F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias(
        "reviewed_as"
    )
    return (
        reviews.where(F.col("verdict").isin(*ACCOUNT_TYPES))
        .groupBy("user_id")
        .agg(latest_verdict)
    )


def _build_account_features(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build per-account features for event timing and regularity, active hours, device switching and event mix."""
    step = F.struct(
        "ts",
        "event_name",
        F.xxhash64("device").alias("device"),
        F.xxhash64("page").alias("page"),
    )
    steps = events.select(
        "user_id", "ts", F.col("event_id").alias("turn"), step.alias("value")
    )
    transitions = get_session_transitions(steps, scratch)
    compared_fields = ("event_name", "device", "page")
    gap_seconds = seconds_between("value.ts", "following.ts").cast("double")
    hour_angle = 2 * math.pi * F.hour("value.ts") / 24

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    features = {
        "pace": F.avg(F.log(gap_seconds)),
        "unevenness": F.stddev_pop(F.log(gap_seconds)),
        "hasty_steps": fraction_where((gap_seconds > 0) & (gap_seconds < 2)),
        "last_steps": fraction_where(F.isnull("following")),
        "steps_on_the_minute": fraction_where(F.second("value.ts") < 3),
        "fixed_hours": F.hypot(F.avg(F.sin(hour_angle)), F.avg(F.cos(hour_angle))),
        "devices": F.approx_count_distinct("value.device"),
        **{
            f"same_{name}": fraction_where(F.expr(f"value.{name} = following.{name}"))
            for name in compared_fields
        },
        **{
            f"{name}_steps": fraction_where(F.col("value.event_name") == name)
            for name in DEFAULT_FUNNEL_STEPS
        },
    }
    return transitions.groupBy("user_id").agg(
        *(F.round(feature, 4).alias(name) for name, feature in features.items())
    )


def classify_accounts(
    users: DataFrame,
    events: DataFrame,
    reviews: DataFrame,
    held_out: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Predict each user's ``kind`` and class probabilities with a random forest, alongside ``reviewed_as``.

    A ``held_out`` fraction of users is excluded from training so their reviews can be used for evaluation.
    Reviews of unknown users are ignored. With no training labels, every account is classified as a person.
    """
    with ScratchSpace(users.sparkSession, "accounts") as scratch:
        features_df = account_signals(events).join(
            _build_account_features(events, scratch), "user_id"
        )
        features = F.array(
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
                for name in features_df.columns[1:]
            )
        )
        accounts = users.join(features_df, "user_id", "left").join(
            get_latest_valid_reviews(reviews), "user_id", "left"
        )
        is_held_out = (
            KeyedRandom(seed, "user_id").chance("held out", held_out).alias("held_out")
        )
        accounts = accounts.select(
            "user_id", "reviewed_as", is_held_out, features.alias("habits")
        )
        accounts = materialize(accounts, "accounts")

    account_types = F.lit(list(ACCOUNT_TYPES))
    feature_vector = array_to_vector("habits")
    label = (F.array_position(account_types, F.col("reviewed_as")) - 1).alias("label")
    examples = deduplicate_with_weights(
        accounts.where("reviewed_as IS NOT NULL AND NOT held_out").select(
            "habits", label
        )
    )
    if examples.where("label > 0").isEmpty():
        scored = accounts.withColumn("chances", F.array(F.lit(1.0)))
    else:
        classifier = RandomForestClassifier(
            weightCol="weight",
            numTrees=60,
            maxDepth=8,
            minInstancesPerNode=2,
            seed=seed,
        )
        model = classifier.fit(examples.withColumn("features", feature_vector))
        scored = model.transform(accounts.withColumn("features", feature_vector))
        scored = scored.withColumn("chances", vector_to_array("probability"))
    predicted_type = F.element_at(
        account_types, F.array_position("chances", F.array_max("chances")).cast("int")
    ).alias("kind")
    probabilities = (
        F.round(F.zeroifnull(F.get("chances", i)), 4).alias(f"{name}_chance")
        for i, name in enumerate(ACCOUNT_TYPES)
    )
    return scored.select(
        "user_id", predicted_type, *probabilities, "reviewed_as", "held_out"
    )
