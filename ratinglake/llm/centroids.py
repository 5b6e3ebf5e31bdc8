"""The in-memory part of the vector index: balanced cluster centroids and a nearest-neighbour graph over them.

Both are fitted on a bounded sample and copied to every executor. All distances are squared Euclidean distances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_BRANCHING_FACTOR = 16
_LLOYD_STEPS = 8
_GRAPH_DEGREE = 24
_ENTRY_POINTS = 32
_BEAM_WIDTH = 32
_SEARCH_BATCH_ROWS = 128
_TRAVERSAL_BATCH_ROWS = 512
_DIFF_CHUNK_SIZE = 32_768


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between the rows of ``left`` and ``right``."""
    distances = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    distances -= 2 * left @ right.T
    return np.maximum(distances, 0, out=distances)


def iter_vector_differences(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``left[left_rows] - right[right_rows]`` in one or more chunks that fit in the CPU cache."""
    step = math.ceil(_DIFF_CHUNK_SIZE / left.shape[1])
    for start in range(0, max(len(left_rows), 1), step):
        diffs = left.take(left_rows[start : start + step], axis=0).astype(
            np.float64, copy=False
        )
        diffs -= right.take(right_rows[start : start + step], axis=0)
        yield diffs


def fit_balanced_centroids(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids of nearly equal-sized clusters using hierarchical, capacity-constrained k-means."""
    if n_clusters <= 1:
        return vectors.mean(axis=0, keepdims=True)
    n_branches = math.ceil(
        n_clusters ** (1 / math.ceil(math.log(n_clusters, _BRANCHING_FACTOR)))
    )
    leaf_counts = np.diff(n_clusters * np.arange(n_branches + 1) // n_branches)
    capacities = np.diff(
        np.append(0, len(vectors) * np.cumsum(leaf_counts) // n_clusters)
    )
    centroids = vectors[rng.choice(len(vectors), n_branches, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _assign_with_capacity(
            capacities, squared_distances(vectors, centroids)
        )
        centroids = np.stack(
            [vectors[labels == branch].mean(axis=0) for branch in range(n_branches)]
        )
    return np.concatenate(
        [
            fit_balanced_centroids(vectors[labels == i], n, rng)
            for i, n in enumerate(leaf_counts)
        ]
    )


def _assign_with_capacity(capacities: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Iteratively assign each row to its nearest cluster with spare capacity, giving priority to closer rows."""
    labels = np.full(len(distances), -1)
    remaining = capacities.copy()
    while len(unassigned := np.flatnonzero(labels < 0)):
        nearest = np.where(remaining > 0, distances[unassigned], np.inf).argmin(axis=1)
        for cluster in np.unique(nearest):
            candidates = unassigned[nearest == cluster]
            assigned = candidates[
                np.argsort(distances[candidates, cluster], kind="stable")[
                    : remaining[cluster]
                ]
            ]
            labels[assigned] = cluster
            remaining[cluster] -= len(assigned)
    return labels


class CentroidGraph:
    """A graph of distinct centroids, each with nearest-neighbour edges, a few random edges and one ring edge."""

    def __init__(self, centroids: np.ndarray, rng: np.random.Generator) -> None:
        self.centroids = np.unique(centroids, axis=0)
        size = len(self.centroids)
        degree = min(_GRAPH_DEGREE, size - 1)
        batches = np.array_split(self.centroids, math.ceil(size / _SEARCH_BATCH_ROWS))
        distances = (squared_distances(batch, self.centroids) for batch in batches)
        nearest = [
            np.argpartition(batch, degree)[:, :degree].copy() for batch in distances
        ]
        ring = (np.arange(size) + 1) % size
        edges = np.sort(
            np.column_stack(
                (np.concatenate(nearest), rng.integers(size, size=(size, 3)), ring)
            )
        )
        # Replace duplicate edges with self-loops, which the search skips as already visited.
        self._links = np.where(
            np.diff(edges, prepend=-1) > 0, edges, np.arange(size)[:, None]
        )
        self._entries = np.sort(rng.permutation(size)[:_ENTRY_POINTS])

    def lists_to_join(
        self, vectors: np.ndarray, max_ratio: float, max_replicas: int
    ) -> np.ndarray:
        """Return each vector's nearest posting list and the lists it is replicated to, padded with -1.

        A list is eligible if its centroid is at most ``max_ratio`` times as far as the nearest, and closer to the
        vector than to any selected centroid. This spreads a boundary vector's replicas in different directions.
        """
        list_ids, distances = self._search(vectors, _BEAM_WIDTH)
        rows = np.arange(len(vectors))
        is_eligible = distances <= max_ratio**2 * distances[:, :1]
        selected = np.full((len(vectors), max_replicas), -1)
        for replica in range(max_replicas):
            best = is_eligible.argmax(axis=1)
            selected[:, replica] = np.where(
                is_eligible[rows, best], list_ids[rows, best], -1
            )
            is_eligible[rows, best] = False
            row, column = np.nonzero(is_eligible)
            centroid_distances = self._distances(
                self.centroids, selected[row, replica], list_ids[row, column]
            )
            is_eligible[row, column] = centroid_distances > distances[row, column]
        return selected

    def lists_to_probe(self, queries: np.ndarray, max_ratio: float) -> list[np.ndarray]:
        """Return, per query, the posting lists whose centroids are at most ``max_ratio`` times as far as the nearest.

        The beam is widened until a result exceeds the ratio or the beam covers all centroids.
        """
        probes = {}
        pending, beam_width = np.arange(len(queries)), _BEAM_WIDTH
        while len(pending):
            list_ids, distances = self._search(queries[pending], beam_width)
            is_eligible = distance_ratios(distances, distances[:, :1]) <= max_ratio
            is_done = ~is_eligible.all(axis=1) | (beam_width >= len(self.centroids))
            probes.update(
                (pending[row], list_ids[row, is_eligible[row]])
                for row in np.flatnonzero(is_done)
            )
            pending, beam_width = pending[~is_done], 4 * beam_width
        return [probes[query] for query in range(len(queries))]

    def _distances(
        self, vectors: np.ndarray, rows: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        chunks = iter_vector_differences(vectors, rows, self.centroids, list_ids)
        return np.concatenate([np.einsum("ij,ij->i", diffs, diffs) for diffs in chunks])

    def _search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``beam_width`` nearest centroids found by beam search, per vector."""
        batches = np.array_split(
            vectors, math.ceil(len(vectors) / _TRAVERSAL_BATCH_ROWS)
        )
        results = [
            self._walk(batch, min(beam_width, len(self.centroids))) for batch in batches
        ]
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(vectors), beam_width), np.int64)
        distances = np.full((len(vectors), beam_width), np.inf)
        unexpanded = np.zeros((len(vectors), beam_width), bool)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        rows = np.arange(len(vectors))
        candidates = np.tile(self._entries, (len(vectors), 1))
        while len(rows):
            flat_indices = rows[:, None] * len(self.centroids) + candidates
            is_new = ~visited.take(flat_indices)
            new = np.flatnonzero(is_new)
            visited.put(flat_indices.take(new), True)
            new_dists = np.full(candidates.shape, np.inf)
            new_dists.put(
                new,
                self._distances(
                    vectors, rows.take(new // candidates.shape[1]), candidates.take(new)
                ),
            )

            # Re-sort only the beams where a candidate is closer than the current worst entry.
            improved = np.flatnonzero((new_dists < distances[rows, -1:]).any(axis=1))
            improved_rows = rows[improved]
            order = np.argsort(
                np.hstack((distances[improved_rows], new_dists[improved])),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            order = order + np.arange(len(improved))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for current, added in (
                (nodes, candidates),
                (distances, new_dists),
                (unexpanded, is_new),
            ):
                current[improved_rows] = np.hstack(
                    (current[improved_rows], added[improved])
                ).take(order)

            rows = rows[unexpanded[rows].any(axis=1)]
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = False
            candidates = self._links[nodes[rows, best]]
        return nodes, distances


def distance_ratios(distances: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Return ``sqrt(distances / nearest)``, with 1 where both are zero and infinity where only ``nearest`` is."""
    fallback = np.where(distances > nearest, np.inf, 1.0)
    return np.sqrt(np.divide(distances, nearest, out=fallback, where=nearest > 0))
