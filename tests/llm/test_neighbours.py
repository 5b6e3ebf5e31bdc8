from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, size

from ratinglake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from ratinglake.llm.neighbours import IndexConfig, PostingIndex, exact_scan
from ratinglake.llm.queries import nearest_embeddings, read_table
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns
from tests.metering import metered

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 6 * rng.normal(size=(40, 12))
    return centres[rng.zipf(1.5, count) % 40] + rng.normal(size=(count, 12))


def brute_force_nearest_neighbours(vectors: np.ndarray, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 100):
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return rows


def recall(result_df, ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in result_df.collect()}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_recall_on_sample(spark, large_sample_dir):
    embeddings_pdf = (
        read_table(spark, large_sample_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    ground_truth = brute_force_nearest_neighbours(
        np.stack(embeddings_pdf.embedding).astype(np.float64)
    )
    result_df = nearest_embeddings(spark, large_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        result_df.count() == len(ground_truth)
        and recall(result_df, ground_truth) >= 0.95
    )


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    vectors = generate_clustered_vectors(8000)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = PostingIndex.build(vectors_df, IndexConfig(list_rows=40))
    queries_df = vectors_df.where("vec_id % 100 = 0")
    calibration = index.calibrate(queries_df)
    measured_recall = recall(
        index.search(queries_df, ratio=calibration.ratio),
        brute_force_nearest_neighbours(vectors),
    )
    assert measured_recall >= 0.95 and measured_recall == pytest.approx(
        calibration.recall, abs=0.02
    )
    probes = index.graph.value.lists_to_probe(vectors[::100], calibration.ratio)
    assert np.mean([len(list_ids) for list_ids in probes]) < 0.15 * 200
    assert (
        index.entries.count() == 8000
        and 1 < index.entries.agg(avg(size("lists"))).first()[0] <= 4
    )


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    vectors = generate_clustered_vectors(12_000)
    rng = np.random.default_rng(1)
    graph = CentroidGraph(fit_balanced_centroids(vectors, 600, rng), rng)
    nearest_centroids = squared_distances(vectors, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest_centroids).max() < 4 * 20
    assert (
        graph.lists_to_join(vectors, 1.2, 4)[:, 0] == nearest_centroids
    ).mean() > 0.98


def test_batched_graph_search_matches_per_vector_search_with_ties():
    rng = np.random.default_rng(2)
    points = rng.integers(3, size=(330, 6)).astype(np.float64)
    graph = CentroidGraph(points[:300], rng)
    vectors = points[300:]
    for vector, result_ids in zip(vectors, graph._search(vectors, 8)[0]):
        distances = ((graph.centroids - vector) ** 2).sum(axis=1)
        visited, expanded = sorted(graph._entries), set()
        while frontier := [
            node
            for node in sorted(visited, key=distances.item)[:8]
            if node not in expanded
        ]:
            expanded.add(frontier[0])
            visited += sorted(set(graph._links[frontier[0]]) - set(visited))
        assert result_ids.tolist() == sorted(visited, key=distances.item)[:8]


def test_posting_list_assignment_does_not_copy_vectors_per_candidate():
    rng = np.random.default_rng(3)
    graph = CentroidGraph(rng.normal(size=(200, 256)), rng)
    vectors = rng.normal(size=(500, 256))
    tracemalloc.start()
    try:
        graph.lists_to_join(vectors, 1.2, 4)
        assert tracemalloc.get_traced_memory()[1] < 8 * vectors.nbytes
    finally:
        tracemalloc.stop()


def test_search_scans_queries_once(spark, tmp_path):
    vectors = generate_clustered_vectors(20_000)
    make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/vectors"
    )
    index = PostingIndex.build(
        make_df(spark, enumerate(vectors[:100].tolist()), VECTOR_SCHEMA)
    )
    queries_df = spark.read.parquet(f"{tmp_path}/vectors").where("vec_id % 20000 = 0")
    with metered(spark, tmp_path / "log") as metrics:
        assert_same_rows(
            index.search(queries_df), brute_force_nearest_neighbours(vectors[:100])
        )
    assert len(vectors) <= metrics.rows_read < 2 * len(vectors)


def test_probing_all_lists_is_exact_with_duplicate_vectors_and_small_tiles(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = PostingIndex.build(
        vectors_df, IndexConfig(sample_rows=200, tile_rows=50, tile_queries=4)
    )
    assert_same_rows(
        index.search(vectors_df.where("vec_id % 100 = 0"), ratio=math.inf),
        brute_force_nearest_neighbours(vectors),
    )
    assert (
        recall(
            index.search(vectors_df.where("vec_id % 100 = 0")),
            brute_force_nearest_neighbours(vectors),
        )
        >= 0.9
    )


def test_query_with_too_few_results_falls_back_to_all_lists(spark):
    vectors = generate_clustered_vectors(200)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = PostingIndex.build(vectors_df, IndexConfig(list_rows=4))
    assert_same_rows(
        index.search(vectors_df.where("vec_id % 100 = 0"), k=80, ratio=1.0),
        brute_force_nearest_neighbours(vectors, 80),
    )


def test_exact_scan_returns_all_true_neighbours_with_bounded_candidates():
    vectors = generate_clustered_vectors(10_000)
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors),
            "lists": [[0]] * len(vectors),
        }
    )
    candidates = pa.Table.from_batches(
        exact_scan(table[::100], table.to_batches(100), k=10)
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_nearest_neighbours(vectors)
    }
    assert ground_truth <= set(
        zip(candidates["query_id"].to_pylist(), candidates["vec_id"].to_pylist())
    )
    assert len(candidates) < 7 * len(ground_truth)


@pytest.mark.parametrize("count", [0, 1500])
def test_reloaded_index_returns_same_results(spark, tmp_path, count):
    vectors_df = make_df(
        spark, enumerate(generate_clustered_vectors(count).tolist()), VECTOR_SCHEMA
    )
    index = PostingIndex.build(vectors_df, IndexConfig(list_rows=10))
    queries_df = vectors_df.where("vec_id % 100 = 0")
    index.save(str(tmp_path / "index"))
    loaded_index = PostingIndex.load(spark, str(tmp_path / "index"))
    assert loaded_index.layout == index.layout
    assert_same_rows(
        loaded_index.search(queries_df, ratio=1.1), index.search(queries_df, ratio=1.1)
    )


@pytest.mark.parametrize("component", ["float", "double"])
def test_indexes_only_finite_nonzero_vectors(spark, component):
    finite_values = [0.0, -0.0, 2.0, -2.0]
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = list(
        enumerate(
            [x, y]
            for x in finite_values + invalid_values
            for y in finite_values + invalid_values
        )
    )
    index = PostingIndex.build(
        make_df(spark, rows, f"vec_id bigint, embedding array<{component}>")
    )
    valid_ids = [
        (vec_id,)
        for vec_id, vector in rows
        if set(vector) <= set(finite_values) and any(vector)
    ]
    assert_same_rows(index.entries.select("vec_id"), valid_ids)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [1.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = add_conflicting_columns(
        make_df(
            spark, [*rows, *zip(range(100, 800, 100), invalid_vectors)], VECTOR_SCHEMA
        )
    )
    queries_df = vectors_df.where("vec_id % 100 = 0")
    index = PostingIndex.build(vectors_df)
    assert_same_rows(index.search(queries_df), [(0, 1, 1, 3.0), (0, 2, 2, 3.0)])
    assert index.search(queries_df.limit(0)).isEmpty()
    assert PostingIndex.build(vectors_df.limit(0)).search(queries_df).isEmpty()
    assert (
        PostingIndex.build(vectors_df.where("vec_id = 0")).search(queries_df).isEmpty()
    )
