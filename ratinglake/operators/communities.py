"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Convergence takes dozens of iterations, so each one shuffles as little as possible. Nodes get integer ids, a level's
edges stay in their partitions, and only a community id is propagated along each edge. Volumes and node names are
joined afterwards, for the few candidate communities that remain after pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratinglake.operators.graphs import (
    symmetrize_edges,
    flatten_levels,
    contract_graph,
    assign_group_ids,
    relabel_nodes,
)
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import JoinSalter, hot_key_rows
from ratinglake.scratch import Scratch, materialize, scratch_scope
from ratinglake.session import cached, shuffle_partitions

# Maximum fraction of nodes that move per iteration. If all moved at once, neighbours would swap communities forever.
MOVE_FRACTION = 0.75

# Minimum number of edges that justifies an extra task once every core has one.
_EDGES_PER_TASK = 20_000


class _CommunityAssignment(NamedTuple):
    """A scored assignment. ``modularity`` omits a constant term; ``prospect`` sums the gains of single-node moves."""

    members: DataFrame
    saved: tuple[DataFrame, ...]
    modularity: float
    prospect: float
    keenest_node: int | None


class _Level(NamedTuple):
    """State shared by all iterations of a level. Each DataFrame is cached in ``tasks`` partitions by its join key."""

    links: DataFrame
    degrees: DataFrame
    names: DataFrame
    salting: JoinSalter
    tasks: int


def find_communities(edges: DataFrame, min_gain: float = 1e-6) -> DataFrame:
    """Return ``(node, group_id, group_size)`` for every node that has an edge.

    Nodes move to the neighbouring community with the highest modularity gain, until an iteration's expected total
    gain is at most ``min_gain``. If any communities merged, they become the nodes of the next level. Weights are
    integers, and sampling and tie-breaking are hash-based, so the result does not depend on input partitioning.
    """
    scratch = Scratch()
    with scratch_scope():
        endpoints = materialize(
            symmetrize_edges(edges).select(col("node").alias("name")).distinct()
        )
        names = scratch.save(
            OrderedGroups.of(endpoints, [], ["name"]).with_position("node").to_frame()
        )
    indexed_edges = relabel_nodes(
        edges, names.select("name", "node").toDF("node", "group")
    )
    links = scratch.save(
        symmetrize_edges(indexed_edges)
        .drop("forward")
        .distinct()
        .withColumn("weight", lit(1).cast("bigint"))
    )
    total_weight = links.count()
    nodes = links.groupBy("node").agg(F.sum("weight").alias("degree"))

    assignments = []
    while True:
        singletons = scratch.save(nodes.withColumn("group", col("node")))
        with _prepare_level(links, singletons, names) as level:
            members, has_merged = _settle(
                level, singletons, total_weight, min_gain, scratch
            )
        scratch.release(singletons)
        assignments.append(members)
        if not has_merged:
            break
        contracted = (
            contract_graph(links, members)
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").alias("weight"))
        )
        previous_links = links
        links = scratch.save(contracted)
        scratch.release(previous_links)
        nodes = members.groupBy(col("group").alias("node")).agg(
            F.sum("degree").alias("degree")
        )

    final_assignment = flatten_levels(assignments).join(names, "node")
    communities = assign_group_ids(
        final_assignment.select(col("name").alias("node"), "group")
    )
    scratch.release(links, names, *assignments)
    return communities


@contextmanager
def _prepare_level(
    links: DataFrame, nodes: DataFrame, names: DataFrame
) -> Iterator[_Level]:
    """Partition and cache a level's data, adding a zero-weight self-loop per node to mark its current community."""
    spark = links.sparkSession
    salter = JoinSalter.of(links, ["neighbour"])
    num_partitions = min(
        max(links.count() // _EDGES_PER_TASK, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )

    def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)

    self_loops = nodes.select(
        "node", col("node").alias("neighbour"), lit(0).alias("weight")
    )
    degrees = salter.repeat(nodes.select(col("node").alias("neighbour"), "degree"))
    with (
        cached(
            repartition_and_sort(
                salter.scatter(links.unionByName(self_loops), ["node"]), *salter.keys
            )
        ) as links,
        cached(repartition_and_sort(degrees, *salter.keys)) as degrees,
        cached(
            repartition_and_sort(names.join(nodes, "node", "left_semi"), "node")
        ) as names,
    ):
        yield _Level(
            links.hint("merge"),
            degrees.hint("merge"),
            names.hint("merge"),
            salter,
            num_partitions,
        )


def _settle(
    level: _Level,
    apart: DataFrame,
    total_weight: int,
    min_gain: float,
    scratch: Scratch,
) -> tuple[DataFrame, bool]:
    """Run one level's local moving phase. Return the best assignment found and whether it merges any nodes.

    Simultaneous moves can cancel out, so an iteration that doesn't improve modularity is rolled back and retried
    with half as many nodes. The node with the highest gain always moves, since that move alone is sure to improve it.
    """
    seed, move_fraction = 0, MOVE_FRACTION
    best = singletons = _evaluate_assignment(level, apart, total_weight, seed, scratch)
    while move_fraction * best.prospect > min_gain:
        seed += 1
        is_sampled = xxhash64("name", lit(seed)) / 2.0**64 + 0.5 < move_fraction
        group = coalesce(
            when(is_sampled | (col("node") == best.keenest_node), col("target")),
            "group",
        )
        candidate = _evaluate_assignment(
            level,
            best.members.select("node", "degree", group.alias("group")),
            total_weight,
            seed,
            scratch,
        )
        if candidate.modularity > best.modularity:
            scratch.release(*best.saved)
            best = candidate
            move_fraction = min(2 * move_fraction, MOVE_FRACTION)
        else:
            scratch.release(*candidate.saved)
            move_fraction /= 2
    members = scratch.save(best.members.select("node", "degree", "group"))
    scratch.release(*best.saved)
    return members, best is not singletons


def _evaluate_assignment(
    level: _Level, members: DataFrame, total_weight: int, seed: int, scratch: Scratch
) -> _CommunityAssignment:
    """Score a ``(node, degree, group)`` assignment. Nodes that gain by moving get a ``target`` and their ``name``."""
    degree = col("degree").cast("double")
    volumes = members.groupBy("group").agg(F.sum("degree").alias("volume"))
    max_volume, sum_squared_volumes = volumes.agg(
        zeroifnull(F.max("volume")), zeroifnull(F.sum(F.pow("volume", 2)))
    ).first()
    # A community's volume bounds the number of non-member nodes that have it as a candidate.
    has_hot_keys = max_volume > hot_key_rows(members.sparkSession)
    salter = (
        JoinSalter.of(members, ["group"], F.sum("degree"))
        if has_hot_keys
        else JoinSalter(["group"], None)
    )

    candidates = scratch.save(
        _find_candidate_groups(level, members, max_volume / max(total_weight, 1))
    )
    moves = scratch.save(
        _find_best_moves(
            level, candidates.where("is_open"), volumes, salter, total_weight, seed
        )
    )
    unchanged = candidates.where("NOT is_open").select(
        "node", "degree", "group", "weight"
    )
    scored = moves.unionByName(unchanged, allowMissingColumns=True)

    raw_modularity = (
        F.sum("weight") - (sum_squared_volumes - F.sum(degree * degree)) / total_weight
    )
    metrics = (
        F.round(zeroifnull(total / total_weight), 9)
        for total in (raw_modularity, F.sum("prospect"))
    )
    max_gain_node = F.max(when(isnotnull("target"), struct("prospect", "node")))["node"]
    return _CommunityAssignment(
        scored, (candidates, moves), *scored.agg(*metrics, max_gain_node).first()
    )


def _find_candidate_groups(
    level: _Level, members: DataFrame, max_volume_fraction: float
) -> DataFrame:
    """Return the total edge ``weight`` from each node to its current community and to each candidate community.

    The volume penalty of a node's current community is at most its degree times ``max_volume_fraction``, so
    communities whose weight is lower by more than that are pruned. ``is_open`` marks nodes with a candidate left.
    """
    salter = level.salting
    neighbours = salter.repeat(members.select(col("node").alias("neighbour"), "group"))
    messages = level.links.join(
        neighbours.repartition(level.tasks, *salter.keys), salter.keys
    )
    # Edges are symmetric, so the nodes with many candidates are the same ones that are salted as neighbours.
    messages = salter.scatter(
        messages.select(col("node").alias("neighbour"), "group", "weight"), ["group"]
    )
    node_window = Window.partitionBy(*salter.keys)
    # A salted node's candidates are spread across tasks, so no single task can rule out a move.
    is_open = lit(True) if salter.hot else count("*").over(node_window) > 1
    return (
        messages.repartition(level.tasks, *salter.keys)
        .groupBy(*salter.keys, "group")
        .agg(F.sum("weight").alias("weight"), (F.min("weight") == 0).alias("is_own"))
        .join(level.degrees, salter.keys)
        .withColumn(
            "inside",
            F.max(when(col("is_own"), col("weight")).otherwise(0)).over(node_window),
        )
        .where(col("weight") >= col("inside") - col("degree") * max_volume_fraction)
        .withColumn("is_open", is_open)
        .select(
            col("neighbour").alias("node"),
            "degree",
            "group",
            "weight",
            "is_own",
            "is_open",
        )
    )


def _find_best_moves(
    level: _Level,
    candidates: DataFrame,
    volumes: DataFrame,
    salter: JoinSalter,
    total_weight: int,
    seed: int,
) -> DataFrame:
    """Return each node in ``candidates`` with its best ``target`` community, or null if it is already in it.

    ``prospect`` is the modularity gain from moving only that node, multiplied by the total weight.
    """
    tiebreakers = level.names.select(
        col("node").alias("group"), xxhash64("name", lit(seed)).alias("lot")
    )
    groups = salter.repeat(
        volumes.repartition(level.tasks, "group").join(tiebreakers, "group")
    )

    degree, is_own = col("degree"), col("is_own")
    volume_without_node = col("volume") - when(is_own, degree).otherwise(0)
    gain = col("weight") - degree * (volume_without_node / total_weight)
    best_group = F.max(
        struct(gain.alias("gain"), is_own, when(~is_own, col("lot")), "group")
    )
    current_group = F.max(
        when(is_own, struct(gain.alias("gain"), "group", "weight", "degree"))
    )
    should_move = ~col("choice.is_own")
    return (
        salter.scatter(candidates, ["node"])
        .repartition(level.tasks, *salter.keys)
        .join(groups.hint("merge"), salter.keys)
        .groupBy("node")
        .agg(best_group.alias("choice"), current_group.alias("own"))
        .repartition(level.tasks, "node")
        .join(level.names, "node")
        .select(
            "node",
            "own.degree",
            "own.group",
            "own.weight",
            when(should_move, col("name")).alias("name"),
            when(should_move, col("choice.group")).alias("target"),
            (2 * (col("choice.gain") - col("own.gain"))).alias("prospect"),
        )
    )
