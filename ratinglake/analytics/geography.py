"""Geospatial reports: the dashboard's map grid and nearby competitor statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ratinglake.functions import geo
from ratinglake.functions.numbers import or_zero
from ratinglake.functions.ratings import rating_or_null
from ratinglake.functions.text import category_set
from ratinglake.operators.reviews import (
    pooled_mean_stars,
    filter_rated,
    aggregate_stars,
)
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import skew_join, tiled_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

CELLS_PER_DEGREE = (1, 16, 128)
MAX_SITES_PER_PATCH = 64

_TOTAL_COLUMNS = ("size", "ratings", "star_sum")


def aggregate_by_grid_cell(
    reviews: DataFrame,
    businesses: DataFrame,
    zoom_levels: Sequence[int] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute business counts, review count and mean rating per latitude/longitude cell at each zoom level."""
    cells_per_degree = col("cells_per_degree")
    return (
        businesses.where(geo.has_valid_coordinates())
        .join(
            aggregate_stars(filter_rated(reviews), "business_id"), "business_id", "left"
        )
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            cells_per_degree,
            floor(cells_per_degree * col("latitude")).cast("int").alias("cell_y"),
            floor(cells_per_degree * col("longitude")).cast("int").alias("cell_x"),
        )
        .agg(
            count("*").alias("businesses"),
            count_if(col("is_open") == 1).alias("open_businesses"),
            or_zero(F.sum("reviews")).alias("reviews"),
            pooled_mean_stars(),
        )
    )


def compute_competitor_stats(
    businesses: DataFrame, radius_metres: float = 500.0
) -> DataFrame:
    """Compute competitor statistics for each open business with valid coordinates.

    Competitors are other open businesses within ``radius_metres`` that share a category.

    Dense areas are pre-aggregated. Businesses with the same location and categories form one weighted *site*, and
    neighbouring sites with the same categories form a *patch*. A site is joined only to patches that share a
    category with it and lie in grid cells within its search radius. A patch is expanded into its sites only if it
    crosses the radius boundary or may contain the nearest competitor.
    """
    site_key = struct(
        geo.cartesian_point().alias("point"),
        category_set("categories").alias("offered"),
    )
    open_businesses = materialize(
        businesses.where(geo.has_valid_coordinates() & (col("is_open") == 1)).select(
            "business_id", site_key.alias("site"), rating_or_null().alias("stars")
        )
    )
    sites = materialize(
        open_businesses.where(array_size("site.offered") > 0)
        .groupBy("site")
        .agg(
            count("*").alias("size"),
            count("stars").alias("ratings"),
            F.sum("stars").alias("star_sum"),
        )
        .withColumn("site_id", monotonically_increasing_id())
    )
    nearby_totals = sites.select("site", "site_id").join(
        _aggregate_nearby_sites(sites, geo.arc_to_chord(radius_metres)), "site_id"
    )
    # The nearby totals include the business itself, so subtract its own contribution.
    own_stars = col("stars")
    return skew_join(open_businesses, nearby_totals, ["site"], ["business_id"]).select(
        "business_id",
        or_zero(col("size") - 1).alias("competitors"),
        geo.chord_to_arc(col("nearest")).alias("nearest_metres"),
        try_divide(
            col("star_sum") - zeroifnull(own_stars),
            col("ratings") - own_stars.isNotNull().cast("int"),
        ).alias("competitor_stars"),
    )


def _aggregate_nearby_sites(sites: DataFrame, radius: float) -> DataFrame:
    """For each site, sum the totals of all sites within ``radius`` that share a category, including itself.

    ``nearest`` is the chord distance to the nearest competitor.
    """
    cell_size = 2 * radius
    indexed_sites = sites.select("site_id", "site.*", *_TOTAL_COLUMNS)
    indexed_sites = indexed_sites.withColumns(
        {
            "cube": geo.grid_cell("point", cell_size),
            "curve": geo.z_order("point", cell_size),
        }
    )
    # The previous site in Z-order has the same categories, so its distance is an upper bound on the nearest one.
    ordered_sites = materialize(
        OrderedGroups.of(indexed_sites, ["cube", "offered"], ["curve", "site_id"])
        .with_position("place")
        .with_previous("previous", "point")
        .to_frame()
        .withColumn("nearest_at_most", geo.chord_distance("point", "previous.point"))
        .drop("curve", "previous")
    )
    query_box = geo.point_to_box("point")
    query_sites = ordered_sites.select("site_id", "point", "offered", "nearest_at_most")
    query_sites = _explode_categories(
        query_sites.withColumn(
            "cube", explode(geo.grid_cells_near(query_box, radius, cell_size))
        ),
        "offered",
    )
    patches = _explode_categories(_group_into_patches(ordered_sites), "other_offered")

    min_distance = geo.min_box_distance(query_box, col("box"))
    use_patch_totals = (geo.max_box_distance(query_box, col("box")) <= radius) & (
        min_distance > col("nearest_at_most")
    )
    distance = geo.chord_distance("point", "other.point")
    has_competitor = (col("site_id") != col("other.site_id")) | (col("other.size") > 1)
    is_first_shared_category = ~arrays_overlap("offered", "other_offered")
    return (
        tiled_join(
            query_sites, patches, ["cube", "category"], "site_id", "whole.site_id"
        )
        .where((min_distance <= radius) & is_first_shared_category)
        .withColumn(
            "other",
            explode(when(use_patch_totals, array("whole")).otherwise(col("sites"))),
        )
        .where(distance <= radius)
        .groupBy("site_id")
        .agg(
            *(F.sum(f"other.{name}").alias(name) for name in _TOTAL_COLUMNS),
            F.min(when(has_competitor, distance)).alias("nearest"),
        )
    )


def _explode_categories(df: DataFrame, categories_col: str) -> DataFrame:
    """Explode the sorted ``categories_col`` array into ``category`` rows, truncating it to the preceding categories."""
    exploded = df.select("*", posexplode(categories_col).alias("earlier", "category"))
    return exploded.withColumn(
        categories_col, F.slice(categories_col, 1, col("earlier"))
    ).drop("earlier")


def _group_into_patches(ordered_sites: DataFrame) -> DataFrame:
    """Group consecutive sites into patches of at most ``MAX_SITES_PER_PATCH``.

    Each patch has its ``sites``, a bounding ``box`` and ``whole``, a representative site with the patch totals.
    """
    representative_cols = [
        F.min("site_id").alias("site_id"),
        min_by("point", "site_id").alias("point"),
    ]
    return materialize(
        ordered_sites.groupBy(
            "cube",
            col("offered").alias("other_offered"),
            ceil(col("place") / MAX_SITES_PER_PATCH),
        )
        .agg(
            geo.bounding_box("point").alias("box"),
            collect_list(struct("site_id", "point", *_TOTAL_COLUMNS)).alias("sites"),
            struct(
                *representative_cols,
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            ).alias("whole"),
        )
        .select("cube", "other_offered", "box", "sites", "whole")
    )


def business_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's map layer at three zoom levels."""
    dataset = Dataset(spark, data_dir)
    return aggregate_by_grid_cell(dataset.reviews(), dataset.businesses())


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, nearest distance and mean rating of each open business's competitors within 500 metres."""
    return compute_competitor_stats(Dataset(spark, data_dir).businesses())
