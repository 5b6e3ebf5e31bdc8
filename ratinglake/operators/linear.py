"""Iterative, join-based solver for large sparse linear systems ``x = constant + T x``.

A vector is a DataFrame of ``(node, value)``. Only a few inner products per iteration are sent to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratinglake.operators.skew import JoinSalter, repartition_for_fanout
from ratinglake.scratch import Scratch
from ratinglake.session import cached

LinearMap = Callable[[DataFrame], DataFrame]

HISTORY_SIZE = 5
ACCELERATED_ITERATIONS = 100
MAX_ITERATIONS = 1_000


@contextmanager
def sparse_matrix(entries: DataFrame) -> Iterator[LinearMap]:
    """Yield a matrix-vector product function: each entry adds ``weight`` times its ``source`` value to ``target``.

    The product has one row per entry; a node's value is the sum of its rows. The entries are partitioned
    and sorted once, so each multiplication shuffles only the vector.
    """
    salter = JoinSalter.of(entries, ["source"])
    partitioned = repartition_for_fanout(
        salter.scatter(entries, ["target"]), *salter.keys
    ).sortWithinPartitions(*salter.keys)

    def multiply(vector: DataFrame) -> DataFrame:
        values = salter.repeat(vector.select(col("node").alias("source"), "value"))
        return partitioned.join(values, salter.keys).selectExpr(
            "target AS node", "weight * value AS value"
        )

    with cached(partitioned):
        yield multiply


def sum_by_node(vector: DataFrame) -> DataFrame:
    """Sum ``value`` for each node."""
    return vector.groupBy("node").agg(F.sum("value").alias("value"))


def solve_fixed_point(system: DataFrame, transform: LinearMap) -> DataFrame:
    """Solve ``x = constant + transform(x)``, where ``transform`` is a contraction mapping.

    ``system`` has a row of ``node``, ``constant``, ``start`` and ``tolerance`` for every unknown. The
    solver stops when another iteration would change no value by more than its tolerance.

    Uses Anderson acceleration (Anderson, 1965): each estimate combines the last few iterates so as to
    minimize their combined residual, which takes far fewer iterations than plain fixed-point iteration.
    If that stalls, the solver falls back to plain iteration, which always converges.
    """
    scratch = Scratch()
    state = scratch.save(system.select("node", "constant", "tolerance", "start"))
    estimate_expr, gram_matrix = "start", np.zeros((0, 0))
    for iteration in range(MAX_ITERATIONS):
        history_len = (
            min(iteration, HISTORY_SIZE - 1)
            if iteration < ACCELERATED_ITERATIONS
            else 0
        )
        observation = Observation()
        next_state = _run_iteration(
            state, transform, estimate_expr, history_len
        ).observe(
            observation,
            expr("count_if(NOT abs(residual_0) <= tolerance) AS unsettled"),
            *(
                expr(f"sum(residual_0 * residual_{lag}) AS product_{lag}")
                for lag in range(history_len + 1)
            ),
        )
        previous_state = state
        state = scratch.save(next_state)
        scratch.release(previous_state)

        metrics = observation.get
        if not metrics.get("unsettled"):
            return state.select("node", col("image_0").alias("value"))
        gram_matrix = np.pad(gram_matrix[:history_len, :history_len], (1, 0))
        gram_matrix[0, :] = gram_matrix[:, 0] = [
            metrics[f"product_{lag}"] for lag in range(history_len + 1)
        ]
        estimate_expr = " + ".join(
            f"{weight:.17e} * image_{lag}"
            for lag, weight in enumerate(_compute_mixing_weights(gram_matrix))
        )
    raise ArithmeticError(f"The solution has not settled after {MAX_ITERATIONS} steps.")


def _run_iteration(
    state: DataFrame, transform: LinearMap, estimate_expr: str, history_len: int
) -> DataFrame:
    """Iterate once from ``estimate_expr``. Store the result at lag 0 and shift ``history_len`` earlier ones by 1."""
    shifted_history = [
        f"{name}_{lag} AS {name}_{lag + 1}"
        for lag in range(history_len)
        for name in ("image", "residual")
    ]
    current = state.selectExpr(
        "node", "constant", "tolerance", f"{estimate_expr} AS guess", *shifted_history
    )
    transformed = sum_by_node(transform(current.selectExpr("node", "guess AS value")))
    image_expr = "constant + coalesce(value, 0)"
    return (
        current.join(transformed, "node", "left")
        .selectExpr(
            "*", f"{image_expr} AS image_0", f"{image_expr} - guess AS residual_0"
        )
        .drop("guess", "value")
    )


def _compute_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights summing to 1 that minimize the combined residual norm, given the residuals' Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
