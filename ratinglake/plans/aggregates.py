"""Derived warehouse tables: daily review aggregates per business and the category bridge table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from ratinglake.entities import REVIEW, VOTES
from ratinglake.functions.numbers import or_zero
from ratinglake.functions.ratings import is_rating
from ratinglake.functions.times import timestamp_literal, utc
from ratinglake.operators.reviews import filter_rated_and_dated, with_review_time
from ratinglake.operators.shaping import explode_categories
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.review_totals import COUNTED, ReviewTotals
from ratinglake.sources.tables import store, store_by_month

INCREMENT_CUTOFF = utc("2023-12-01")


def aggregate_days(reviews: DataFrame) -> DataFrame:
    """Aggregate counts, stars and votes by day and business for reviews with a valid rating and date."""
    return (
        filter_rated_and_dated(reviews)
        .groupBy("review_date", "business_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("stars").alias("star_sum"),
            avg("stars").alias("mean_stars"),
            *(F.sum(or_zero(vote)).alias(f"{vote}_sum") for vote in VOTES),
        )
    )


def daily_totals(spark: SparkSession, path: str) -> ReviewTotals:
    """Open the stored review counts and star sums per day and business."""
    return ReviewTotals(
        spark, path, {"review_date": "date", "business_id": "string"}, ["star_sum"]
    )


def update_daily_totals(
    totals: ReviewTotals, records: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch of review records into the daily totals and return the groups that changed."""
    is_valid = is_rating() & col("review_date").isNotNull()
    return totals.fold(
        with_review_time(records).withColumns(
            {COUNTED: is_valid, "star_sum": col("stars")}
        ),
        batch_id,
    )


def daily_aggregate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write review counts, stars and votes per day and business to the warehouse."""
    daily_stats = aggregate_days(Dataset(spark, data_dir).reviews())
    return store_by_month(
        daily_stats, Lake.at(spark, root).warehouse("daily_aggregate")
    ).select(*daily_stats.columns)


def daily_aggregate_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = INCREMENT_CUTOFF,
) -> DataFrame:
    """Aggregate arrivals before ``cutoff``, merge new, late and updated records, and return the changed groups."""
    records = Dataset(spark, data_dir).records(REVIEW)
    totals = daily_totals(spark, Lake.at(spark, root).warehouse("daily_totals"))
    is_before_cutoff = col("arrived_at") < timestamp_literal(cutoff)
    if not totals.totals.is_written():
        update_daily_totals(totals, records.where(is_before_cutoff), 0)
    return update_daily_totals(
        totals, records.where(~is_before_cutoff), totals.totals.next_batch()
    )


def business_category_bridge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one row per business and category, keeping its position so the original list can be reconstructed."""
    bridge = explode_categories(Dataset(spark, data_dir).businesses())
    bridge = bridge.select("business_id", "list_position", "category")
    return store(bridge, Lake.at(spark, root).warehouse("business_category"))
