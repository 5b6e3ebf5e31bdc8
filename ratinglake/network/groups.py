"""Connected components and community detection on the friend network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ratinglake.network.links import FriendNetwork
from ratinglake.operators.communities import find_communities
from ratinglake.operators.graphs import connected_components
from ratinglake.sources.dataset import Dataset


def _with_singleton_groups(
    network: FriendNetwork, groups: DataFrame, prefix: str
) -> DataFrame:
    """Return every user's group id and size, assigning isolated users to singleton groups."""
    return network.members.join(groups, "node", "left").select(
        col("node").alias("user_id"),
        coalesce("group_id", "node").alias(f"{prefix}_id"),
        coalesce("group_size", lit(1)).alias(f"{prefix}_size"),
    )


def assign_components(network: FriendNetwork) -> DataFrame:
    return _with_singleton_groups(
        network, connected_components(network.listings), "component"
    )


def assign_communities(network: FriendNetwork) -> DataFrame:
    return _with_singleton_groups(
        network, find_communities(network.listings), "community"
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to connected components of the friend network, each labelled with its minimum user id."""
    return assign_components(FriendNetwork.of(Dataset(spark, data_dir).users()))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to densely connected communities, each labelled with its minimum user id."""
    return assign_communities(FriendNetwork.of(Dataset(spark, data_dir).users()))
