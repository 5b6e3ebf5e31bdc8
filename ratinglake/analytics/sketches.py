"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
    year,
)

from ratinglake.analytics.star import with_state
from ratinglake.entities import REVIEW
from ratinglake.functions.text import category_set
from ratinglake.functions.times import seconds_between, utc_date, utc_month
from ratinglake.operators.dedup import earliest_per_key
from ratinglake.operators.reviews import filter_dated
from ratinglake.operators.skew import skew_join, repartition_for_fanout
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store

# 2^14 HyperLogLog buckets: a standard error of 0.8 percent, using at most 16 kB.
DISTINCT_LOG_SIZE = 14
# 2^11 retained hashes: overlap estimates have a standard error of about 0.01, using about 16 kB per category.
OVERLAP_LOG_SIZE = 11
OVERLAP_TILE = 32
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
# Enough counters to keep the count error below 0.05 percent of the total row count.
FREQUENT_ITEM_COUNTERS = 6_000
MERGE_PARTITIONS = 512


def build_reviewer_sketches(
    reviews: DataFrame, businesses: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Build a HyperLogLog sketch of reviewers per state and month, ignoring reviews without a date."""
    return (
        with_state(
            filter_dated(reviews).where(col("user_id").isNotNull()),
            businesses,
            count_in,
        ).groupBy("state", trunc("review_date", "month").alias("review_month"))
        # Hash the ids first: sketches ignore the empty string, which is a valid id.
        .agg(hll_sketch_agg(xxhash64("user_id"), DISTINCT_LOG_SIZE).alias("sketch"))
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per state and month, per state, per month and overall from ``build_reviewer_sketches``."""
    grain = get(
        lit(["state_month", "state", "month", "total"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("state", "review_month")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reviewers"),
        )
        .select("grain", "state", "review_month", "reviewers")
    )


def estimate_arrival_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds from a review's event time to its first arrival, per arrival month."""
    first_arrivals = filter_dated(
        earliest_per_key(
            records.where(col("review_id").isNotNull()), ["review_id"], ["seq"]
        )
    )
    return (
        first_arrivals.withColumn("lag", seconds_between("review_ts", "arrived_at"))
        .groupBy(utc_month("arrived_at").alias("arrival_month"))
        .agg(
            count("*").alias("reviews"),
            percentile_approx("lag", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "lags"
            ),
            F.max("lag").alias("max_lag"),
        )
        .select(
            "arrival_month",
            "reviews",
            *(col("lags")[i].alias(name) for i, name in enumerate(QUANTILES)),
            "max_lag",
        )
    )


def find_heavy_hitter_businesses(
    records: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find businesses estimated to account for at least ``min_share`` of an arrival year's review rows.

    The default includes every business with at least 0.5 percent of the rows and none with less than 0.4 percent.
    """
    num_counters = lit(FREQUENT_ITEM_COUNTERS)
    max_heavy_hitters = lit(int(1 / min_share) + 1)
    partial_sketch = call_function(
        "approx_top_k_accumulate", "business_id", num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    # There are few years and many input splits, so salt the key and merge the sketches in two stages.
    salt = spark_partition_id() % MERGE_PARTITIONS
    return (
        records.where(col("business_id").isNotNull())
        .withColumns({"arrival_year": year(utc_date("arrived_at")), "branch": salt})
        .groupBy("arrival_year", "branch")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("arrival_year")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("year_rows"))
        .withColumn(
            "frequent",
            call_function("approx_top_k_estimate", "sketch", max_heavy_hitters),
        )
        .select(
            "arrival_year",
            inline("frequent").alias("business_id", "estimated_rows"),
            "year_rows",
        )
        .where(col("estimated_rows") >= min_share * col("year_rows"))
    )


def build_audience_sketches(
    reviews: DataFrame, businesses: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Build a theta sketch of reviewers per business category."""
    business_categories = businesses.select(
        "business_id", category_set("categories").alias("offered")
    )
    return (
        skew_join(
            reviews.dropna(subset="user_id"),
            business_categories,
            ["business_id"],
            ["review_id"],
            "inner",
            count_in,
        )
        .select(xxhash64("user_id").alias("user"), explode("offered").alias("category"))
        .groupBy("category")
        .agg(theta_sketch_agg("user", OVERLAP_LOG_SIZE).alias("sketch"))
    )


def estimate_audience_overlaps(
    sketches: DataFrame, tile_size: int = OVERLAP_TILE
) -> DataFrame:
    """Estimate the Jaccard similarity of every pair of sketches from ``build_audience_sketches``.

    The result is inherently a full triangular matrix. It is computed in square tiles, each with its own join key,
    so a sketch is shuffled once per tile and each tile joins only about ``tile_size`` sketches per side.
    """
    sketches = materialize(sketches)
    num_blocks = sketches.count() // tile_size + 1
    block_id = pmod(F.hash("category"), lit(num_blocks))

    tile_keys = ["row_block", "column_block"]
    row_sketches = sketches.select(
        "category", "sketch", block_id, explode(sequence(block_id, lit(num_blocks - 1)))
    )
    column_sketches = sketches.select(
        "category", "sketch", explode(sequence(lit(0), block_id)), block_id
    )
    row_sketches = repartition_for_fanout(
        row_sketches.toDF("category", "sketch", *tile_keys), *tile_keys
    )
    column_sketches = column_sketches.toDF("other_category", "other_sketch", *tile_keys)

    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other_sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other_sketch", OVERLAP_LOG_SIZE + 2)
    )
    return (
        row_sketches.join(column_sketches.hint("merge"), tile_keys)
        .where(
            (col("row_block") < col("column_block"))
            | (col("category") < col("other_category"))
        )
        .select(
            least("category", "other_category").alias("category"),
            greatest("category", "other_category").alias("other_category"),
            least(intersection_size / union_size, lit(1.0)).alias("overlap"),
        )
    )


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store reviewer sketches per state and month, and use them to estimate distinct users at four grains."""
    dataset = Dataset(spark, data_dir)
    sketches = build_reviewer_sketches(
        dataset.reviews(), dataset.businesses(), count_in=dataset.records(REVIEW)
    )
    return estimate_distinct_reviewers(
        store(sketches, Lake.at(spark, root).warehouse("reviewer_sketches"))
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review arrival lag, which indicates how long streaming reports should wait for late data."""
    return estimate_arrival_lag_quantiles(Dataset(spark, data_dir).records(REVIEW))


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's heavy hitters by review volume without computing an exact count for every business."""
    return find_heavy_hitter_businesses(Dataset(spark, data_dir).records(REVIEW))


def approx_category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap of every pair of categories, for cross-promotion."""
    dataset = Dataset(spark, data_dir)
    return estimate_audience_overlaps(
        build_audience_sketches(
            dataset.reviews(), dataset.businesses(), count_in=dataset.records(REVIEW)
        )
    )
