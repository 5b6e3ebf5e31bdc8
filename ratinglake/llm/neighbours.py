"""Approximate nearest neighbour search by Euclidean distance, using balanced posting lists.

The design follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search" (2021).
Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated to nearby lists.
A query looks up centroids in an in-memory graph and probes the lists within a distance ratio of the nearest one.
Spark cogroups queries and posting lists in tiles of bounded size.

Edge cases: a row is skipped if its id is null, or if its vector is null, zero, has a null or non-finite component,
or doesn't have the most common dimension. Duplicate ids are deduplicated, keeping the smallest distance. Ties are
broken by the smaller id. Empty tables produce no rows, and extra columns are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from ratinglake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    distance_ratios,
    iter_vector_differences,
    squared_distances,
)
from ratinglake.llm.ragged import lengths_to_offsets
from ratinglake.llm.workers import prepare_workers
from ratinglake.operators.skew import repartition_for_fanout
from ratinglake.scratch import materialize

_log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_BLOCK_ROWS = 1024
_BLOCK_PAIRS = 65_536
_INITIAL_PROBE_LISTS = 4


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building an index.

    Centroids are fitted on at most ``sample_rows`` vectors. There is one centroid per ``list_rows`` input vectors,
    capped at one per four sampled vectors. A vector is assigned to up to ``replicas`` lists whose centroids are
    within ``replica_ratio`` of its nearest. Each task compares about ``tile_rows`` vectors of a list with
    ``tile_queries`` queries, so large or frequently probed lists are split across tasks to avoid skew.
    """

    sample_rows: int = 65_536
    list_rows: int = 128
    replicas: int = 4
    replica_ratio: float = 1.2
    tile_rows: int = 4096
    tile_queries: int = 1024


@dataclass(frozen=True)
class Calibration:
    """A pruning ``ratio`` and its ``recall``, measured against brute-force search on the sampled queries."""

    ratio: float
    recall: float


@dataclass(frozen=True)
class PostingIndex:
    """An index with ``(vec_id, embedding, lists)`` in ``entries`` for each valid row. ``graph`` is None if empty."""

    entries: DataFrame
    graph: Broadcast | None
    layout: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexConfig = IndexConfig()
    ) -> PostingIndex:
        """Build an index from ``(vec_id, embedding)`` rows."""
        spark = vectors.sparkSession
        prepare_workers(spark)
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        most_common_dim = dim_counts.orderBy(desc("count"), "length").first()
        if most_common_dim is None:
            return cls(
                valid_df.withColumn("lists", array().cast("array<int>")), None, layout
            )
        valid_df = valid_df.where(size("embedding") == most_common_dim["length"])

        sample = _to_matrix(
            _sample_vectors(valid_df, layout.sample_rows, most_common_dim["count"])
        )
        n_lists = min(
            math.ceil(most_common_dim["count"] / layout.list_rows), len(sample) // 4
        )
        graph = _broadcast_centroid_graph(
            spark, fit_balanced_centroids(sample, n_lists, np.random.default_rng(0))
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                list_ids = graph.value.lists_to_join(
                    _to_matrix(block), layout.replica_ratio, layout.replicas
                )
                yield _with_lists(
                    block, (list_ids >= 0).sum(axis=1), list_ids[list_ids >= 0]
                )

        return cls(
            materialize(
                valid_df.mapInArrow(assign_lists, _schema_with_lists(valid_df))
            ),
            graph,
            layout,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostingIndex:
        """Load an index written by ``save``. The graph is rebuilt deterministically from the centroids."""
        prepare_workers(spark)
        layout = IndexConfig(**spark.read.parquet(f"{path}/layout").first().asDict())
        centroids = spark.read.parquet(f"{path}/centroids").toArrow()
        graph = (
            _broadcast_centroid_graph(spark, _to_matrix(centroids))
            if len(centroids)
            else None
        )
        return cls(spark.read.parquet(f"{path}/entries"), graph, layout)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Until saved, it is backed by scratch files that are removed on exit."""
        spark = self.entries.sparkSession
        centroids = pa.array(
            [] if self.graph is None else list(self.graph.value.centroids),
            pa.list_(pa.float64()),
        )
        self.entries.write.parquet(f"{path}/entries")
        spark.createDataFrame(pa.table({"embedding": centroids})).write.parquet(
            f"{path}/centroids"
        )
        # Write the layout last so that a partially saved index can't be loaded.
        spark.createDataFrame(
            pa.Table.from_pylist([asdict(self.layout)])
        ).write.parquet(f"{path}/layout")

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        ratio: float | None = None,
        recall: float = 0.98,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each ``(vec_id, embedding)`` row in ``queries``.

        Returns ``(query_id, rank, vec_id, score)``, where ``score`` is the exact distance. A query never matches its
        own id. Lists are probed up to ``ratio`` times the distance to the nearest centroid. By default the ratio is
        calibrated to reach ``recall``. A query with fewer than ``k`` candidates in its nearest lists probes all lists.
        """
        if self.graph is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        queries = self._fitting(queries)
        if ratio is None:
            # Calibration scans the queries two more times, and they may be a small subset of a large table.
            queries = materialize(queries)
            calibration = self.calibrate(queries, k, recall)
            _log.info(
                "Pruning lists at ratio %.4f, with a recall of %.3f.",
                calibration.ratio,
                calibration.recall,
            )
            ratio = calibration.ratio
        routed = self._routed(queries, ratio)
        initial_probes = routed.withColumns(
            {"lists": F.slice("lists", 1, _INITIAL_PROBE_LISTS), "bound": lit(math.inf)}
        )
        initial_top_k = materialize(_rank_top_k(self._compared(initial_probes, k), k))

        # Use the k-th distance so far as an upper bound to prune candidates from the remaining lists.
        bounds = (
            initial_top_k.where(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "bound")
        )
        remaining_lists = F.slice("lists", _INITIAL_PROBE_LISTS + 1, size("lists"))
        all_lists = sequence(lit(0), lit(len(self.graph.value.centroids) - 1))
        remaining_probes = routed.join(bounds, "vec_id", "left").withColumns(
            {
                "lists": when(isnull("bound"), all_lists).otherwise(remaining_lists),
                "bound": coalesce("bound", lit(math.inf)),
            }
        )
        return _rank_top_k(
            initial_top_k.drop("rank").unionByName(self._compared(remaining_probes, k)),
            k,
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.98,
        sample_size: int = 256,
    ) -> Calibration:
        """Find the smallest pruning ratio whose probed lists contain a ``recall`` fraction of the true neighbours.

        Ground truth comes from one index scan for up to ``sample_size`` queries. If there are fewer, the sample is
        padded with indexed vectors, and the ratio must reach the target both with and without the padding.
        """
        query_sample = _sample_vectors(self._fitting(queries), sample_size)
        if not len(query_sample):
            return Calibration(1.0, 1.0)
        min_ratios = [self._ratios_needed(query_sample, k)]
        if len(query_sample) < sample_size:
            min_ratios.append(
                self._ratios_needed(
                    _sample_vectors(self.entries, sample_size - len(query_sample)), k
                )
            )
        ratio = max(
            (
                np.quantile(ratios, recall, method="higher")
                for ratios in min_ratios
                if len(ratios)
            ),
            default=1.0,
        )
        # Allow for floating-point error when distances are summed in a different order.
        ratio = float(ratio) * (1 + 1e-9)
        return Calibration(
            ratio, float(np.mean(min_ratios[0] <= ratio)) if len(min_ratios[0]) else 1.0
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        dim = 0 if self.graph is None else self.graph.value.centroids.shape[1]
        return _filter_valid_vectors(queries).where(size("embedding") == dim)

    def _ratios_needed(self, queries: pa.Table, k: int) -> np.ndarray:
        """Return, for each true neighbour of each query, the minimum ratio that probes one of its lists."""
        candidates = self.entries.mapInArrow(
            lambda batches: exact_scan(queries, batches, k),
            f"{_CANDIDATE_SCHEMA}, lists array<int>",
        )
        ground_truth = _rank_top_k(candidates, k, "lists").collect()
        centroids = self.graph.value.centroids
        distances = (
            ((centroids - vector) ** 2).sum(axis=1) for vector in _to_matrix(queries)
        )
        ratios = {
            key: distance_ratios(row, row.min())
            for key, row in zip(queries["vec_id"].to_pylist(), distances)
        }
        return np.array([ratios[row.query_id][row.lists].min() for row in ground_truth])

    def _routed(self, queries: DataFrame, ratio: float) -> DataFrame:
        """Add a ``lists`` column with the posting lists each query probes, nearest first."""
        graph = self.graph

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                list_ids = graph.value.lists_to_probe(_to_matrix(block), ratio)
                yield _with_lists(
                    block, [len(ids) for ids in list_ids], np.concatenate(list_ids)
                )

        return materialize(
            queries.mapInArrow(route_queries, _schema_with_lists(queries))
        )

    def _compared(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` candidates within its ``bound`` from every tile of its ``lists``."""

        def search_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
            return _find_nearest(
                tile_queries, tile_entries, k, tile_queries["bound"].to_numpy()
            )

        probes = queries.select(
            "vec_id", "embedding", "bound", explode("lists").alias("list")
        )
        postings = self.entries.select(
            "vec_id", "embedding", explode("lists").alias("list")
        )
        # Small enough to broadcast: one row per list, and the sample size caps the number of lists.
        grid = materialize(
            _pieces(probes, self.layout.tile_queries, "rows").join(
                _pieces(postings, self.layout.tile_rows, "columns"), "list"
            )
        )
        tile_keys = "list", "rows", "columns"
        probes = repartition_for_fanout(
            _replicate_to_tiles(probes, grid, "rows", "columns"), *tile_keys
        ).groupBy(*tile_keys)
        postings = repartition_for_fanout(
            _replicate_to_tiles(postings, grid, "columns", "rows"), *tile_keys
        ).groupBy(*tile_keys)
        return probes.cogroup(postings).applyInArrow(search_tile, _CANDIDATE_SCHEMA)


def exact_scan(
    queries: pa.Table, entries: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's ``k`` nearest entries by brute-force search.

    Each block is pruned using the top ``k`` distances seen so far, so the number of candidates grows
    logarithmically rather than linearly with the number of entries.
    """
    query_ids, bounds, top_k = (
        queries["vec_id"].to_numpy(),
        np.full(len(queries), math.inf),
        None,
    )
    for block in _iter_blocks(entries):
        candidates = _find_nearest(queries, pa.table(block), k, bounds, "lists")
        top_k = candidates if top_k is None else pa.concat_tables([top_k, candidates])
        top_k = top_k.take(
            _top_k_indices(
                *(top_k[name].to_numpy() for name in ("query_id", "vec_id", "score")), k
            )
        )
        starts, ends = (
            top_k["query_id"].to_numpy().searchsorted(query_ids, side)
            for side in ("left", "right")
        )
        has_k_results = ends - starts == k
        bounds[has_k_results] = top_k["score"].to_numpy()[ends[has_k_results] - 1]
        yield from candidates.to_batches()


def _broadcast_centroid_graph(spark: SparkSession, centroids: np.ndarray) -> Broadcast:
    return spark.sparkContext.broadcast(
        CentroidGraph(centroids, np.random.default_rng(0))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # These functions support codegen, unlike forall. With no match, array_contains is null if any element is null.
    min_val = array_min("embedding")
    max_val = array_max("embedding")
    nan = lit(math.nan).cast("float")
    is_finite = (
        ~array_contains("embedding", nan) & (min_val > -math.inf) & (max_val < math.inf)
    )
    is_zero = (min_val == 0) & (max_val == 0)
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_finite & ~is_zero)


def _sample_vectors(
    vectors: DataFrame, max_rows: int, total_rows: int | None = None
) -> pa.Table:
    """Sample up to ``max_rows`` rows by id hash, so the result doesn't depend on partitioning."""
    total_rows = vectors.count() if total_rows is None else total_rows
    sample_key = pmod(xxhash64("vec_id"), lit(1 << 52)) / (1 << 52)
    # Prefilter so that only about 2 * max_rows rows are sorted.
    candidates = vectors.select("vec_id", "embedding").where(
        sample_key * total_rows <= 2 * max_rows
    )
    sample = candidates.orderBy(sample_key, "embedding").limit(max_rows).toArrow()
    return (
        sample
        if len(sample)
        else vectors.select("vec_id", "embedding")
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = pa.chunked_array(rows["embedding"]).combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def _schema_with_lists(vectors: DataFrame) -> str:
    return f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, lists array<int>"


def _with_lists(
    batch: pa.RecordBatch, counts: np.ndarray | list[int], list_ids: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column(
        "lists",
        pa.ListArray.from_arrays(lengths_to_offsets(counts), list_ids.astype(np.int32)),
    )


def _pieces(df: DataFrame, tile_size: int, output_col: str) -> DataFrame:
    return df.groupBy("list").agg(ceil(count("*") / tile_size).alias(output_col))


def _replicate_to_tiles(
    df: DataFrame, grid: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition rows along ``hash_axis`` of their list's tile grid and replicate them along ``replica_axis``."""
    bucketed = df.join(broadcast(grid), "list").withColumn(
        hash_axis, pmod(xxhash64("vec_id"), hash_axis)
    )
    return bucketed.withColumn(
        replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
    )


def _find_nearest(
    queries: pa.Table, entries: pa.Table, k: int, bounds: np.ndarray, *extra_cols: str
) -> pa.Table:
    """Return each query's ``k`` nearest ``entries`` that may be within its bound, along with their ``extra_cols``.

    A matrix product selects candidates, with a tolerance for rounding error. They are then reranked by exact distance.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        query_vecs = _to_matrix(queries)
        entry_vecs = _to_matrix(entries)
        approx_sq_dists = squared_distances(query_vecs, entry_vecs)
        tolerances = 1e-12 * (
            (query_vecs**2).sum(axis=1) + (entry_vecs**2).sum(axis=1).max()
        )
        kth = min(k + len(entry_ids) - len(np.unique(entry_ids)), len(entry_ids) - 1)
        active_queries = np.flatnonzero(
            approx_sq_dists.min(axis=1) <= bounds**2 + tolerances
        )
        # Process queries in blocks, because with identical vectors every pair needs an exact distance.
        block_size = math.ceil(_BLOCK_PAIRS / len(entry_ids))
        for start in range(0, len(active_queries), block_size):
            block = active_queries[start : start + block_size]
            cutoffs = (
                np.minimum(
                    np.partition(approx_sq_dists[block], kth)[:, kth],
                    bounds[block] ** 2,
                )
                + tolerances[block]
            )
            pair_idx = np.flatnonzero(
                (approx_sq_dists[block] <= cutoffs[:, None])
                & (entry_ids != query_ids[block, None])
            )
            query_idx, entry_idx = block[pair_idx // len(entry_ids)], pair_idx % len(
                entry_ids
            )
            sq_dists = [
                (diffs**2).sum(axis=1)
                for diffs in iter_vector_differences(
                    entry_vecs, entry_idx, query_vecs, query_idx
                )
            ]
            scores = np.sqrt(np.concatenate(sq_dists))
            top_k = _top_k_indices(query_idx, entry_ids[entry_idx], scores, k)
            results.append((query_idx[top_k], entry_idx[top_k], scores[top_k]))
    query_idx, entry_idx, scores = map(np.concatenate, zip(*results))
    columns = {
        "query_id": query_ids[query_idx],
        "vec_id": entry_ids[entry_idx],
        "score": scores,
    }
    return pa.table(
        columns | {name: entries[name].take(entry_idx) for name in extra_cols}
    )


def _top_k_indices(
    query_ids: np.ndarray, entry_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` candidates, deduplicated by id and sorted by query, score and id."""
    order = np.lexsort((scores, entry_ids, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(entry_ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    query_ids = query_ids[order]
    return order[np.arange(len(order)) - query_ids.searchsorted(query_ids) < k]


def _rank_top_k(candidates: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    """Return the top ``k`` candidates per query, deduplicating vectors found in multiple lists before ranking."""
    distance_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"),
        *(min_by(name, "score").alias(name) for name in extra_cols),
    )
    ranked = deduplicated.withColumn("rank", row_number().over(distance_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score", *extra_cols)
