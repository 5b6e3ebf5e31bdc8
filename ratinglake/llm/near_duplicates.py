"""Cluster near-duplicate documents using LSH banding of SetSketch registers, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sketches that match in a band of registers share a bucket. Buckets with the same smallest member are merged into
   a *candidate group* (the ``crowd`` column), so each text is shuffled once per group rather than once per band.
3. Each group is split into blocks of bounded size. Within a block, pairs that share a band get a likelihood-based
   similarity estimate and are then verified, most similar first. Already connected pairs are skipped, so only a
   spanning forest is emitted and the work for a cluster of near-duplicates is linear in its size.
4. If a split group still has several components, the members outside its largest component are compared with all
   other members, in tiles of two blocks. Splitting therefore loses no candidate pairs.

Edge cases: null text and text without words match nothing. Rows with a null id also match nothing and are kept
with a null component. Duplicate rows get the same result. Different texts with the same id are compared
separately. Other columns are ignored or passed through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from ratinglake.llm.documents import ROW_KEY, join_results, select_keyed_texts
from ratinglake.llm.ragged import texts_to_bytes
from ratinglake.llm.set_sketch import (
    REGISTER_DTYPE,
    JointEstimate,
    build_shingle_sets,
    sketch_sets,
)
from ratinglake.llm.workers import iter_byte_slices, prepare_workers
from ratinglake.operators.graphs import connected_components
from ratinglake.operators.skew import skew_join, repartition_for_fanout
from ratinglake.scratch import materialize, scratch_scope

# Probability that the likelihood test wrongly discards a pair at the similarity threshold before verification.
_ESTIMATE_ERROR_PROBABILITY = 1e-8
# Replicate high-fanout rows in chunks of this size to spread the work across tasks.
_COPIES_PER_RUN = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Each shingle has ``shingle_words`` words. With the defaults, the probability that a pair shares no band is 2e-6
    at exactly 75% similarity and 5e-9 at 80%. A lower ``percent`` needs more or shorter bands. A block holds about
    ``block_documents`` documents or ``block_shingles`` shingles, whichever is reached first; neither limit affects
    the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 5
    block_documents: int = 256
    block_shingles: int = 500_000


def find_near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, kept)`` for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is flagged as ``kept``.
    """
    prepare_workers(docs_df.sparkSession)
    texts_df = select_keyed_texts(docs_df)
    with scratch_scope() as scope:
        sketches_df = materialize(_build_sketches(texts_df, similarity))
        comparable_df = sketches_df.where(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        representative = F.min(struct(*ROW_KEY, "n_shingles", "registers")).alias(
            "first"
        )
        distinct_sets_df = materialize(
            comparable_df.groupBy("set_digest")
            .agg(representative)
            .select("set_digest", "first.*")
        )

        components_df = _find_components(distinct_sets_df, texts_df, similarity)
        set_components_df = distinct_sets_df.join(
            components_df, "doc_id", "left"
        ).select("set_digest", _component_or_doc_id().alias("component"))
        labelled_df = skew_join(
            sketches_df.drop("registers"), set_components_df, ["set_digest"], ["doc_id"]
        )
        component_id = when(col("doc_id").isNotNull(), _component_or_doc_id())
        is_kept = col("doc_id").eqNullSafe(component_id).alias("kept")
        return scope.export(
            labelled_df.select(
                *ROW_KEY, "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per near-duplicate cluster, with all columns. Rows with the same id and text are deduplicated."""
    kept_keys_df = (
        find_near_duplicate_groups(docs_df, similarity)
        .where("kept")
        .select(*ROW_KEY, "kept")
        .distinct()
    )
    return join_results(docs_df, kept_keys_df, once=True).where("kept").select("doc.*")


def _build_sketches(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_byte_slices(batch["text"])
        ):
            shingle_sets = build_shingle_sets(rows["text"], similarity.shingle_words)
            registers = sketch_sets(
                shingle_sets, similarity.bands * similarity.band_registers
            )
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in ROW_KEY},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": [row.tobytes() for row in registers],
                }
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, registers binary"
    return texts_df.mapInArrow(sketch_batches, schema)


def _component_or_doc_id() -> Column:
    """Return ``component``, falling back to ``doc_id`` for documents with no edges."""
    return coalesce("component", "doc_id")


def _find_components(
    distinct_sets_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, component)`` for the documents in ``distinct_sets_df`` that have a near-duplicate."""
    groups_df = _assign_candidate_groups(distinct_sets_df, similarity)
    candidates_df = materialize(
        distinct_sets_df.drop("set_digest")
        .join(groups_df, "doc_id")
        .join(texts_df, list(ROW_KEY))
    )
    block_fraction = greatest(
        lit(1 / similarity.block_documents),
        col("n_shingles") / similarity.block_shingles,
    )
    members_df = candidates_df.withColumns(
        {"crowd": explode("crowds"), "load": least(block_fraction, lit(1.0))}
    ).drop("crowds")
    anchor_hash = F.min(when(col("doc_id") == col("crowd"), col("text_hash"))).alias(
        "anchor_hash"
    )
    group_sizes_df = members_df.groupBy("crowd").agg(
        ceil(F.sum("load")).alias("blocks"), anchor_hash
    )
    split_groups_df = materialize(group_sizes_df.where(col("blocks") > 1))

    components_df = _connect(
        _links(_build_block_tiles(members_df, split_groups_df), similarity)
    )
    if split_groups_df.isEmpty():
        return components_df
    split_members_df = skew_join(
        members_df, split_groups_df, ["crowd"], ["doc_id"], "left_semi"
    )
    labelled_df = split_members_df.join(components_df, "doc_id", "left").withColumn(
        "component", _component_or_doc_id()
    )
    assignments_df = _assign_cross_block_members(
        materialize(labelled_df.select("crowd", *ROW_KEY, "component", "load"))
    )
    cross_block_edges_df = _links(
        _build_block_pair_tiles(candidates_df.join(assignments_df, list(ROW_KEY))),
        similarity,
    )
    if cross_block_edges_df.isEmpty():
        return components_df
    return _connect(components_df.toDF("node", "neighbour").union(cross_block_edges_df))


def _connect(edges_df: DataFrame) -> DataFrame:
    return connected_components(edges_df).select(
        col("node").alias("doc_id"), col("group_id").alias("component")
    )


def _assign_candidate_groups(
    distinct_sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, crowds)`` for documents that share an LSH bucket. Each has at most one group per band."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    banded_df = distinct_sets_df.select(
        "doc_id", explode(array(*bucket_keys)).alias("bucket")
    )
    buckets_df = banded_df.groupBy("bucket").agg(
        F.min("doc_id").alias("crowd"), F.count("*").alias("size")
    )
    shared_buckets_df = materialize(buckets_df.where(col("size") > 1))
    members_df = skew_join(
        banded_df,
        shared_buckets_df,
        ["bucket"],
        ["doc_id"],
        "inner",
        count_in=shared_buckets_df,
        count=F.sum("size"),
    )
    return members_df.groupBy("doc_id").agg(collect_set("crowd").alias("crowds"))


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64(*ROW_KEY), num_blocks)


def _replicate_rows(rows: DataFrame, count: str, number: str) -> DataFrame:
    """Replicate rows by column ``count``, indexed from 0 in ``number``. Large fanouts are spread across tasks."""
    chunk_starts = sequence(lit(0), col(count) - 1, lit(_COPIES_PER_RUN))
    chunks_df = repartition_for_fanout(
        rows.withColumn("start", explode(chunk_starts)), *ROW_KEY, "start"
    )
    replica_indices = sequence(
        "start", least(col("start") + _COPIES_PER_RUN, count) - 1
    )
    return chunks_df.withColumn(number, explode(replica_indices)).drop("start")


def _build_block_tiles(members: DataFrame, split_groups_df: DataFrame) -> DataFrame:
    """Build one tile per block, copying the group's smallest member (*anchor*) to each to link matches across them."""
    has_smallest_id = col("doc_id") == col("crowd")
    is_anchor = has_smallest_id & col("text_hash").eqNullSafe(col("anchor_hash"))
    non_anchors_df = skew_join(members, split_groups_df, ["crowd"], ROW_KEY).where(
        ~is_anchor
    )
    non_anchors_df = non_anchors_df.withColumn(
        "tile", _hash_block_id(coalesce("blocks", lit(1)))
    )
    anchors_df = skew_join(
        members.where(has_smallest_id), split_groups_df, ["crowd"], ROW_KEY, "inner"
    ).where(is_anchor)
    tiles_df = non_anchors_df.unionByName(_replicate_rows(anchors_df, "blocks", "tile"))
    return tiles_df.withColumns({"component": col("doc_id"), "asks": lit(True)})


def _assign_cross_block_members(members: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, component, crowd, block, partners)`` for members that need cross-block comparison.

    Groups with the same largest component are merged, and members outside that component are assigned to the first
    (outer) blocks. Each member is compared with the first ``partners`` blocks: all blocks if it is outside the
    largest component, otherwise only the outer blocks.
    """
    component_sizes_df = members.groupBy("crowd", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    unresolved_df = (
        component_sizes_df.groupBy("crowd")
        .agg(largest_component, F.count("*").alias("components"))
        .where(col("components") > 1)
    )
    joined_df = skew_join(
        members, materialize(unresolved_df), ["crowd"], ["doc_id"], "inner"
    )
    merged_df = materialize(
        joined_df.select(
            col("largest").alias("crowd"), *ROW_KEY, "component", "load"
        ).distinct()
    )

    is_outside_largest = col("component") != col("crowd")
    block_counts_df = merged_df.groupBy("crowd").agg(
        ceil(F.sum(when(is_outside_largest, col("load")))).alias("outer"),
        ceil(F.sum(when(~is_outside_largest, col("load")))).alias("inner"),
    )
    num_outer_blocks = col("outer")
    num_blocks = col("outer") + col("inner")
    block_id = when(is_outside_largest, _hash_block_id(num_outer_blocks)).otherwise(
        num_outer_blocks + _hash_block_id(col("inner"))
    )
    num_partners = when(is_outside_largest, num_blocks).otherwise(num_outer_blocks)
    assignments_df = skew_join(
        merged_df, materialize(block_counts_df), ["crowd"], ROW_KEY, "inner"
    )
    return assignments_df.select(
        *ROW_KEY,
        "component",
        "crowd",
        block_id.alias("block"),
        num_partners.alias("partners"),
    )


def _build_block_pair_tiles(assignments_df: DataFrame) -> DataFrame:
    """Build one tile per block pair to compare, marking the lower-numbered block as the probe side (``asks``)."""
    low_block = least("block", "partner")
    high_block = greatest("block", "partner")
    tile_id = shiftleft(low_block, 32) + high_block
    return _replicate_rows(assignments_df, "partners", "partner").withColumns(
        {"tile": tile_id, "asks": col("block") == low_block}
    )


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified ``(node, neighbour)`` edges between components, as one spanning forest per tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(tile, similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "neighbour": edges[:, 1]})

    tile_rows_df = tiles.select(
        "crowd", "tile", "component", "asks", "n_shingles", "registers", "text"
    )
    grouped = repartition_for_fanout(tile_rows_df, "crowd", "tile").groupBy(
        "crowd", "tile"
    )
    return materialize(
        grouped.applyInArrow(find_tile_edges, "node bigint, neighbour bigint")
    )


def _find_spanning_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges by comparing probe rows (``asks``) with non-probe rows, or with later rows if all are probes."""
    is_probe, set_sizes, components = (
        tile[name].to_numpy() for name in ("asks", "n_shingles", "component")
    )
    registers = (
        texts_to_bytes(tile["registers"].combine_chunks())[0]
        .copy()
        .view(REGISTER_DTYPE)
        .reshape(len(tile), -1)
    )
    bands = registers.view(f"S{similarity.band_registers * REGISTER_DTYPE.itemsize}")
    bands = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)
    roots = components.copy()

    @cache
    def get_shingle_sets() -> list[np.ndarray]:
        texts = tile["text"].combine_chunks()
        return [
            shingles
            for row_slice in iter_byte_slices(texts)
            for shingles in build_shingle_sets(
                texts[row_slice], similarity.shingle_words
            )
        ]

    def is_near_duplicate(left: int, right: int) -> bool:
        intersection_size = len(
            np.intersect1d(
                get_shingle_sets()[left], get_shingle_sets()[right], assume_unique=True
            )
        )
        return 100 * intersection_size >= similarity.percent * (
            set_sizes[left] + set_sizes[right] - intersection_size
        )

    for probe in np.flatnonzero(is_probe):
        is_candidate = np.arange(len(tile)) > probe if is_probe.all() else ~is_probe
        candidates = np.flatnonzero(is_candidate & (roots != roots[probe]))
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[probe],
            set_sizes[probe],
            registers[candidates],
            set_sizes[candidates],
        )
        may_match = estimate.may_reach(
            similarity.percent / 100, _ESTIMATE_ERROR_PROBABILITY
        )
        for candidate in candidates[may_match][
            np.argsort(-estimate.similarity[may_match])
        ]:
            if roots[candidate] != roots[probe] and is_near_duplicate(probe, candidate):
                low, high = sorted((roots[probe], roots[candidate]))
                roots[roots == high] = low
    yield from {
        (component, root)
        for component, root in zip(components, roots)
        if component != root
    }
