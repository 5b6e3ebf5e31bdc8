"""Connected components and helpers for undirected graphs stored as ``(node, neighbour)`` edge lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from ratinglake.operators.skew import skew_join
from ratinglake.scratch import Scratch, materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions. ``forward`` is true for the original direction."""
    both_directions = stack(
        lit(2), "node", "neighbour", lit(True), "neighbour", "node", lit(False)
    )
    return edges.select(both_directions.alias("node", "neighbour", "forward"))


def relabel_nodes(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its group from the ``(node, group)`` mapping."""
    relabelled = edges
    for endpoint, other_endpoint in (("node", "neighbour"), ("neighbour", "node")):
        labels = groups.select(
            col("node").alias(endpoint), col("group").alias(f"{endpoint}_group")
        )
        relabelled = skew_join(
            relabelled, labels, [endpoint], [other_endpoint], "inner", count_in=edges
        )
        relabelled = relabelled.withColumn(endpoint, col(f"{endpoint}_group"))
    return relabelled.select(*edges.columns)


def contract_graph(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint with its group from the ``(node, group)`` mapping and drop the resulting self-loops."""
    return relabel_nodes(edges, groups).where(col("node") != col("neighbour"))


def flatten_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level node to its final group, where each level merges some groups of the previous level."""
    flattened = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        joined = skew_join(
            level, flattened.toDF("group", "final_group"), ["group"], ["node"]
        )
        flattened = joined.select(
            "node", coalesce("final_group", "group").alias("group")
        )
    return flattened


def assign_group_ids(members: DataFrame) -> DataFrame:
    """Convert ``(node, group)`` rows to ``(node, group_id, group_size)``. A group's id is its minimum node."""
    members = materialize(members)
    group_stats = members.groupBy("group").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, group_stats, ["group"], ["node"], "inner").drop("group")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for every node that has an edge.

    Each iteration labels every node with the lowest-hash node within two hops, then contracts the groups into
    the nodes of the next iteration. A star graph collapses in one iteration, and even a long path takes only
    logarithmically many, each on a smaller graph (Lacki, Mirrokni and Wlodarczyk, "Connected
    components at scale via local contractions", 2018).
    """
    scratch = Scratch()
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    edges = scratch.save(edges.select(*endpoints).distinct())
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        levels.append(_group_by_two_hop_min(edges, scratch, seed=len(levels)))
        previous_edges = edges
        edges = scratch.save(
            contract_graph(edges, levels[-1]).select(*endpoints).distinct()
        )
        scratch.release(previous_edges)

    components = assign_group_ids(flatten_levels(levels))
    scratch.release(edges, *levels)
    return components


def _group_by_two_hop_min(edges: DataFrame, scratch: Scratch, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("id"))
        for endpoint in ("node", "neighbour")
    )
    symmetric_edges = symmetrize_edges(edges)
    # Once materialized, this side has a known size, so Spark can split the join's skewed partitions automatically.
    one_hop_min = scratch.save(
        symmetric_edges.groupBy("neighbour").agg(
            F.min(least(node_rank, neighbour_rank)).alias("first")
        )
    )
    two_hop_candidates = skew_join(
        symmetric_edges, one_hop_min, ["neighbour"], ["node"], "inner"
    )
    groups = scratch.save(
        two_hop_candidates.groupBy("node").agg(F.min("first")["id"].alias("group"))
    )
    scratch.release(one_hop_min)
    return groups
