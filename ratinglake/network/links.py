"""Build a graph from friend lists and compute degree and triangle counts per user."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    struct,
)

from ratinglake.functions.text import split_friends
from ratinglake.operators.graphs import symmetrize_edges
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset


@dataclass(frozen=True)
class FriendNetwork:
    """A directed graph: ``members`` has a ``node`` per user; ``listings`` has edges from ``node`` to ``neighbour``."""

    members: DataFrame
    listings: DataFrame

    @classmethod
    def of(cls, users: DataFrame) -> FriendNetwork:
        """Build the network from current users' friend lists, dropping duplicates, unknown ids and self-loops."""
        friend_lists = materialize(
            users.select(col("user_id").alias("node"), "friends")
        )
        edges = friend_lists.select(
            "node", explode(array_distinct(split_friends("friends"))).alias("neighbour")
        )
        non_self_edges = edges.where(col("node") != col("neighbour"))
        valid_edges = skew_join(
            non_self_edges,
            friend_lists.select("node").toDF("neighbour"),
            ["neighbour"],
            ["node"],
            "left_semi",
        )
        return cls(
            friend_lists.select("node"),
            materialize(valid_edges.select("node", "neighbour")),
        )


def compute_network_stats(network: FriendNetwork) -> DataFrame:
    """Compute each user's out-degree, in-degree, reciprocal degree, undirected degree and triangle count."""
    edges = materialize(
        symmetrize_edges(network.listings)
        .groupBy("node", "neighbour")
        .agg(
            bool_or("forward").alias("lists"),
            bool_or(~col("forward")).alias("is_listed"),
        )
    )
    degrees = materialize(
        edges.groupBy("node").agg(
            count_if("lists").alias("listed"),
            count_if("is_listed").alias("listed_by"),
            count_if(col("lists") & col("is_listed")).alias("mutual"),
            count("*").alias("linked"),
        )
    )
    triangle_counts = _count_triangles(
        edges.select("node", "neighbour"), degrees.select("node", "linked")
    )
    stats = network.members.join(degrees, "node", "left").join(
        triangle_counts, "node", "left"
    )
    return stats.fillna(0).withColumnRenamed("node", "user_id")


def _count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per node. ``edges`` must contain every edge in both directions.

    Each edge is oriented towards its higher-degree endpoint. For ``m`` edges, this bounds every out-degree
    by ``sqrt(2 * m)``, even for supernodes (Chiba and Nishizeki, 1985). Each triangle is then found exactly
    once by intersecting two of these short adjacency lists.
    """
    with_degrees = skew_join(
        edges, degrees.toDF("node", "degree"), ["node"], ["neighbour"], "inner"
    )
    with_degrees = skew_join(
        with_degrees,
        degrees.toDF("neighbour", "other_degree"),
        ["neighbour"],
        ["node"],
        "inner",
        edges,
    )
    adjacency = materialize(
        with_degrees.where(
            struct("degree", "node") < struct("other_degree", "neighbour")
        )
        .groupBy("node")
        .agg(collect_list("neighbour").alias("above"))
    )
    oriented_edges = adjacency.withColumn("neighbour", explode("above"))
    triangles = skew_join(
        oriented_edges,
        adjacency.toDF("neighbour", "further"),
        ["neighbour"],
        ["node"],
        "inner",
    ).select(
        "node", "neighbour", explode(array_intersect("above", "further")).alias("third")
    )
    triangle_nodes = triangles.select(
        explode(array("node", "neighbour", "third")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))


def friend_network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's edges, reciprocal edges and triangles in the friend network."""
    return compute_network_stats(FriendNetwork.of(Dataset(spark, data_dir).users()))
