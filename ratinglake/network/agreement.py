"""Find items shared between friends and measure their rating agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_distinct, max_by, when

from ratinglake.network.links import FriendNetwork
from ratinglake.operators.reviews import filter_rated
from ratinglake.operators.skew import skew_join, repartition_for_fanout
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

_EDGE_KEYS = ["node", "neighbour"]


def find_shared_items(edges: DataFrame, user_items: DataFrame) -> DataFrame:
    """Return one row per edge and ``item`` shared by both endpoints, with their ``value`` and ``other_value``.

    ``user_items`` must be unique on ``(user_id, item)``. Each edge is joined first to the endpoint with fewer
    items and then to the other, which avoids replicating a very active user's items for every friend. As a
    result, ``value`` may come from either endpoint, with ``other_value`` from the opposite one.
    """
    user_items = materialize(user_items.select("user_id", "item", "value"))
    item_counts = user_items.groupBy("user_id").count()
    with_counts = skew_join(
        edges, item_counts.toDF("node", "size"), ["node"], ["neighbour"], "inner"
    )
    with_counts = skew_join(
        with_counts,
        item_counts.toDF("neighbour", "other_size"),
        ["neighbour"],
        ["node"],
        "inner",
        edges,
    )
    endpoints = when(col("size") <= col("other_size"), array(*_EDGE_KEYS)).otherwise(
        array(*reversed(_EDGE_KEYS))
    )
    oriented_edges = materialize(
        with_counts.select(
            *_EDGE_KEYS, endpoints[0].alias("smaller"), endpoints[1].alias("larger")
        )
    )

    candidates = skew_join(
        repartition_for_fanout(oriented_edges),
        user_items.toDF("smaller", "item", "value"),
        ["smaller"],
        _EDGE_KEYS,
        "inner",
        oriented_edges,
    )
    return skew_join(
        candidates,
        user_items.toDF("larger", "item", "other_value"),
        ["larger", "item"],
        _EDGE_KEYS,
        "inner",
    )


def compute_rating_agreement(reviews: DataFrame, network: FriendNetwork) -> DataFrame:
    """Compare each user's latest ratings with their listed friends' latest ratings of the same businesses."""
    latest_ratings = (
        filter_rated(reviews)
        .dropna(subset=["user_id", "business_id"])
        .groupBy("user_id", col("business_id").alias("item"))
        .agg(max_by("stars", "seq").alias("value"))
    )
    rating_diff = F.abs(col("value") - col("other_value"))
    return (
        find_shared_items(network.listings, latest_ratings)
        .groupBy(col("node").alias("user_id"))
        .agg(
            count("*").alias("comparisons"),
            count_distinct("neighbour").alias("friends_compared"),
            avg(rating_diff).alias("mean_gap"),
            avg((rating_diff == 0).cast("int")).alias("same_share"),
        )
    )


def friend_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each user's ratings agree with their friends' ratings of the same businesses."""
    dataset = Dataset(spark, data_dir)
    return compute_rating_agreement(
        dataset.reviews(), FriendNetwork.of(dataset.users())
    )
