"""Duplicate business listing detection using fuzzy name matching and spatial proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    levenshtein,
    lit,
    min_by,
    substr,
    xxhash64,
)

from ratinglake.functions import geo
from ratinglake.functions.text import normalize_name
from ratinglake.operators.graphs import connected_components
from ratinglake.operators.skew import skew_join, hot_key_rows, tiled_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

# Side of a cubic grid cell as a fraction of the match radius. Keeps the cell diagonal just under one radius.
_CELL_SIDE_RATIO = 0.577
# Width, in cells, of the blocks used for candidate lookup. A power of two keeps the two grids aligned.
_CELLS_PER_BLOCK = 8


def cluster_duplicate_listings(
    businesses: DataFrame, max_distance_m: float = 100.0, max_edits: int = 2
) -> DataFrame:
    """Cluster businesses linked by names within ``max_edits`` edits and locations within ``max_distance_m`` metres.

    Listings with the same name in the same grid cell all match each other. Each such group (``clump``) is linked
    as a star graph and then compared as a unit, so the cost is linear in the number of duplicates in the group.
    """
    radius = geo.arc_to_chord(max_distance_m)
    listings = materialize(
        businesses.where(geo.has_valid_coordinates())
        .select(
            "business_id",
            normalize_name("name").alias("name"),
            geo.cartesian_point().alias("point"),
        )
        .where(col("name").isNotNull())
        .withColumn("cube", geo.grid_cell("point", radius * _CELL_SIDE_RATIO))
    )
    groups = materialize(
        listings.groupBy("name", "cube").agg(
            F.min("business_id").alias("clump"),
            min_by("point", "business_id").alias("anchor"),
            geo.bounding_box("point").alias("box"),
            count("*").alias("size"),
        )
    )
    members = skew_join(listings, groups, ["name", "cube"], ["business_id"], "inner")
    star_edges = members.where(col("business_id") != col("clump")).select(
        "business_id", "clump"
    )

    candidates = materialize(_find_candidate_pairs(groups, radius, max_edits))
    anchors_match = geo.chord_distance("anchor", "other_anchor") <= radius
    is_small_pair = col("size").cast("double") * col("other_size") <= hot_key_rows(
        businesses.sparkSession
    )
    edges = star_edges.union(
        candidates.where(anchors_match).select("clump", "other_clump")
    )
    edges = edges.union(
        _filter_pairs_within_radius(
            candidates.where(~anchors_match & is_small_pair), members, radius
        )
    )
    clusters = connected_components(edges.toDF("node", "neighbour"))

    # Compare large groups point by point only if they are not already in the same cluster.
    large_pairs = candidates.where(~anchors_match & ~is_small_pair)
    if not large_pairs.isEmpty():
        new_edges = _filter_pairs_within_radius(
            _filter_cross_cluster_pairs(large_pairs, clusters), members, radius
        )
        clusters = connected_components(
            new_edges.union(clusters.select("node", "group_id")).toDF(
                "node", "neighbour"
            )
        )
    return clusters.toDF("business_id", "cluster_id", "cluster_size")


def _with_segment_hashes(
    groups: DataFrame, segment_specs: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Emit a row with a name segment hash (``piece``) per ``(length_diff, segment_index, shift)`` spec.

    The segment starts ``shift`` characters after the position that segment ``segment_index`` would have
    in a name that is ``length_diff`` characters shorter.
    """
    length_diff, segment_index, shift = (get("cut", index) for index in range(3))
    length = F.length("name") - length_diff
    start, end = (
        floor(length * boundary / (max_edits + 1))
        for boundary in (segment_index, segment_index + 1)
    )
    segment_hash = xxhash64(
        length, segment_index, substr("name", start + 1 + shift, end - start)
    )
    exploded_specs = explode(lit([list(spec) for spec in segment_specs]))
    return (
        groups.withColumn("cut", exploded_specs)
        .withColumn("piece", segment_hash)
        .drop("cut")
    )


def _find_candidate_pairs(
    groups: DataFrame, radius: float, max_edits: int
) -> DataFrame:
    """Find pairs of groups with similar names whose bounding boxes are within ``radius`` of each other.

    If a name is split into ``max_edits + 1`` segments, at least one appears unchanged in any matching name, near
    its original position (Li et al., "Pass-Join", 2011). Only groups that share a spatial block and a segment
    hash are compared.
    """
    index_specs = [(0, segment_index, 0) for segment_index in range(max_edits + 1)]
    probe_specs = [
        (length_diff, segment_index, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    side = radius * _CELL_SIDE_RATIO * _CELLS_PER_BLOCK
    groups = groups.select("clump", "name", "anchor", "box", "size")
    longer = _with_segment_hashes(
        groups.withColumn("block", geo.grid_cell("anchor", side)),
        probe_specs,
        max_edits,
    )
    nearby_blocks = groups.withColumn(
        "block", explode(geo.grid_cells_near(col("box"), radius, side))
    )
    shorter = _with_segment_hashes(nearby_blocks, index_specs, max_edits)
    shorter = shorter.withColumnsRenamed(
        {name: f"other_{name}" for name in groups.columns}
    )
    return (
        tiled_join(longer, shorter, ["block", "piece"], "clump", "other_clump")
        .where(
            (F.length("name") > F.length("other_name"))
            | (col("clump") > col("other_clump"))
        )
        .where(geo.min_box_distance(col("box"), col("other_box")) <= radius)
        .where(levenshtein("name", "other_name", max_edits) >= 0)
        .drop("block", "piece", "name", "other_name")
        .distinct()
    )


def _filter_cross_cluster_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    for join_key, other_key in (("clump", "other_clump"), ("other_clump", "clump")):
        labels = clusters.select(
            col("node").alias(join_key), col("group_id").alias(f"{join_key}_cluster")
        )
        pairs = skew_join(pairs, labels, [join_key], [other_key])
    is_cross_cluster = coalesce("clump_cluster", "clump") != coalesce(
        "other_clump_cluster", "other_clump"
    )
    return materialize(pairs.where(is_cross_cluster))


def _filter_pairs_within_radius(
    pairs: DataFrame, members: DataFrame, radius: float
) -> DataFrame:
    """Keep the pairs where a point in one group is within ``radius`` of a point in the other.

    Only points within ``radius`` of the other group's bounding box are compared.
    """
    points = members.select("clump", "point", "business_id")
    pair_keys = ["clump", "other_clump"]

    def get_points_near_box(join_key: str, box_col: str, point_col: str) -> DataFrame:
        joined = skew_join(
            points.toDF(join_key, point_col, "business_id"),
            pairs,
            [join_key],
            ["business_id"],
            "inner",
        )
        is_near_box = (
            geo.min_box_distance(geo.point_to_box(point_col), col(box_col)) <= radius
        )
        return materialize(
            joined.where(is_near_box).select(*pair_keys, point_col).distinct()
        )

    sides = get_points_near_box("clump", "other_box", "point"), get_points_near_box(
        "other_clump", "box", "other_point"
    )
    matches = tiled_join(*sides, pair_keys, "point", "other_point").where(
        geo.chord_distance("point", "other_point") <= radius
    )
    return matches.select(*pair_keys).distinct()


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses that are listed more than once under different ids."""
    return cluster_duplicate_listings(Dataset(spark, data_dir).businesses())
