"""Product recommendations from an item-to-item nearest-neighbour model of consecutive views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named, path_of
from footfall.functions.times import at
from footfall.operators.frames import add_row_number, union_by_name, with_group_total
from footfall.operators.moves import get_session_transitions
from footfall.runtime import ScratchSpace, materialize

# Added to a product's total co-occurrence count to shrink scores that have little support.
_LINK_SMOOTHING = 5
_BLOCK_SIZE = 10_000
_VIEWERS_PER_SALT = 100_000


def first_views(events: DataFrame, product_prefix: str) -> DataFrame:
    """Return the first view timestamp for each user and product ``path``."""
    views = events.where(
        named(DEFAULT_FUNNEL_STEPS.view) & F.col("page").startswith(product_prefix)
    )
    return views.groupBy("user_id", path_of("page").alias("path")).agg(
        F.min("ts").alias("ts")
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def compute_related_products(
    user_products: DataFrame, neighbours: int, scratch: ScratchSpace
) -> DataFrame:
    """Score each product's top ``neighbours`` by how often they are first viewed directly before or after it.

    Pairing only consecutive views keeps the cost linear, even for a user who has viewed the whole catalogue.
    ``score`` is normalised over all of the product's co-occurrences, not just the retained neighbours.
    """
    steps = user_products.select(
        "user_id", "ts", F.col("product").alias("turn"), F.col("product").alias("value")
    )
    transitions = get_session_transitions(steps, scratch).dropna()
    symmetric_pairs = transitions.select(
        F.stack(F.lit(2), "value", "following", "following", "value").alias(
            "product", "related"
        )
    )
    pair_counts = with_group_total(
        symmetric_pairs.groupBy("product", "related").count(),
        "product",
        "count",
        "links",
    )
    top_neighbours = _top_n_per_group(
        pair_counts, "product", neighbours, F.desc("count"), "related"
    )
    # Integer scores (millionths) make sums order-independent, so tie-breaking is deterministic.
    score = F.ceil(1e6 * F.col("count") / (F.col("links") + _LINK_SMOOTHING))
    return top_neighbours.select("product", "related", score.alias("score"))


def generate_candidates(user_products: DataFrame, related: DataFrame) -> DataFrame:
    """Pair each user with the neighbours of every product they viewed. Both inputs need a ``viewers`` column.

    The join fans out every view, so the join key is salted in proportion to a product's viewers to avoid skew.
    """
    num_salts = F.ceil(F.col("viewers") / _VIEWERS_PER_SALT)
    salted_views = user_products.select(
        "user_id", "product", F.pmod(F.xxhash64("user_id"), num_salts).alias("salt")
    )
    salted_related = related.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_views.join(salted_related, ["product", "salt"]).select(
        "user_id", F.col("related").alias("product"), "score"
    )


def _get_popular_candidates(user_products: DataFrame, count: int) -> DataFrame:
    """Return just enough of the most popular products per user to include ``count`` they have not viewed.

    Product IDs are generated in blocks to avoid one huge row for a user who has viewed nearly everything.
    """
    max_rank = F.col("count") + count
    blocks = (
        user_products.groupBy("user_id")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_BLOCK_SIZE)))
        )
    )
    product_ids = F.sequence(
        "first", F.least(max_rank, F.col("first") + _BLOCK_SIZE - 1)
    )
    return blocks.repartition("user_id", "first").select(
        "user_id", F.explode(product_ids).alias("product")
    )


def recommend_products(
    events: DataFrame,
    before: datetime | None = None,
    count: int = 10,
    neighbours: int = 20,
    product_prefix: str = "/item/",
) -> DataFrame:
    """Recommend the top ``count`` unviewed products for each user with a product view earlier than ``before``.

    Products are scored by similarity to those the user viewed. Popularity breaks ties and ranks unscored
    products, so a list is short only if the catalogue is exhausted. Until the final step, products are
    identified by popularity rank, which is also much cheaper to shuffle than the URL path.
    """
    with ScratchSpace(events.sparkSession, "recommendations") as scratch:
        materialize_temp = scratch.materialize
        views = materialize_temp(
            first_views(events.where(F.col("ts") < at(before)), product_prefix),
            "first-views",
        )
        viewer_counts = views.groupBy("path").agg(F.count("*").alias("viewers"))
        popularity = materialize_temp(
            add_row_number(
                viewer_counts,
                [F.desc("viewers"), "path"],
                "product",
                keep=materialize_temp,
            ),
            "chart",
        )
        user_products = materialize_temp(
            views.join(popularity, "path").drop("path"), "seen-products"
        )
        related = materialize_temp(
            compute_related_products(user_products, neighbours, scratch).join(
                popularity.drop("path"), "product"
            ),
            "related",
        )
        candidates = (
            union_by_name(
                [
                    generate_candidates(user_products, related),
                    _get_popular_candidates(user_products, count),
                    user_products,
                ],
                fill_missing=True,
            )
            .groupBy("user_id", "product")
            .agg(F.sum("score").alias("score"), F.count("ts").alias("views"))
            .where(F.col("views") == 0)
        )
        top_candidates = _top_n_per_group(
            candidates, "user_id", count, F.desc_nulls_last("score"), "product"
        )
        recommendations = top_candidates.join(popularity, "product").select(
            "user_id", "rank", F.col("path").alias("product")
        )
        return materialize(recommendations, "recommendations")
