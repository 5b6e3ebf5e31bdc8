"""Score user influence with PageRank on the friend network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, lit

from ratinglake.network.links import FriendNetwork
from ratinglake.operators.linear import solve_fixed_point, sparse_matrix
from ratinglake.sources.dataset import Dataset


def page_rank(
    network: FriendNetwork, damping: float = 0.85, relative_error: float = 0.001
) -> DataFrame:
    """Compute each user's PageRank, scaled to mean 1 and guaranteed to be within ``relative_error``.

    Dangling nodes (no outgoing edges) distribute their rank uniformly. That only rescales the solution, so
    their contribution is omitted and the result is normalised at the end. If no residual exceeds some fraction
    of the constant term, that fraction bounds each value's relative error, and normalising at most doubles it.
    """
    # A user's outgoing edges all come from a single input value, so window partitions stay small.
    edge_weight = damping / count("*").over(Window.partitionBy("node"))
    transitions = network.listings.select("node", "neighbour", edge_weight).toDF(
        "source", "target", "weight"
    )
    system = network.members.withColumns(
        {
            "constant": lit(1 - damping),
            "start": lit(1.0),
            "tolerance": lit((1 - damping) * relative_error / (2 + relative_error)),
        }
    )
    with sparse_matrix(transitions) as propagate:
        ranks = solve_fixed_point(system, propagate)
    mean_rank = ranks.agg(avg("value")).scalar()
    return ranks.select(
        col("node").alias("user_id"), (col("value") / mean_rank).alias("influence")
    )


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence in the friend network."""
    return page_rank(FriendNetwork.of(Dataset(spark, data_dir).users()))
