"""Time series of reviews per business.

Reviews are aggregated by day or year before any window function is applied, so the size of each window
partition is bounded by the date range, regardless of how many reviews the business has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_date, when, year

from ratinglake.functions.numbers import or_zero
from ratinglake.functions.ratings import is_extreme
from ratinglake.operators.reviews import (
    mean_stars,
    filter_rated_and_dated,
    aggregate_stars,
)
from ratinglake.sources.dataset import Dataset


def _filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    return filter_rated_and_dated(reviews).where(col("business_id").isNotNull())


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-business window from ``start`` to ``end`` days relative to the current row."""
    return (
        Window.partitionBy("business_id").orderBy("day_number").rangeBetween(start, end)
    )


def compute_rolling_ratings(reviews: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute trailing ``window_days`` and cumulative review counts and mean ratings per business and review date."""

    def window_metrics(window: WindowSpec, suffix: str) -> list[Column]:
        count = F.sum("reviews").over(window)
        mean = F.sum("star_sum").over(window) / count
        return [count.alias(f"reviews_{suffix}"), mean.alias(f"mean_stars_{suffix}")]

    daily = aggregate_stars(
        _filter_valid_reviews(reviews), "business_id", "review_date"
    )
    return daily.withColumn("day_number", unix_date("review_date")).select(
        "business_id",
        "review_date",
        *window_metrics(_day_range_window(1 - window_days, 0), f"{window_days}d"),
        *window_metrics(_day_range_window(Window.unboundedPreceding, 0), "to_date"),
    )


def find_yearly_rating_changes(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Find calendar years in which a business's mean rating changed by at least half a star year over year."""
    yearly = aggregate_stars(
        _filter_valid_reviews(reviews),
        "business_id",
        year("review_date").alias("review_year"),
    )
    prior_year_window = (
        Window.partitionBy("business_id").orderBy("review_year").rangeBetween(-1, -1)
    )
    with_prior_year = yearly.where(col("reviews") >= min_reviews).withColumns(
        {
            f"prior_{name}": F.sum(name).over(prior_year_window)
            for name in ("reviews", "star_sum")
        }
    )
    # Compare the means by cross-multiplying in decimals, so rounding can't exclude a change of exactly half a star.
    count, prior_count = (
        col(name).cast("decimal(18,0)") for name in ("reviews", "prior_reviews")
    )
    scaled_change = col("star_sum") * prior_count - col("prior_star_sum") * count
    return with_prior_year.where(
        2 * F.abs(scaled_change) >= count * prior_count
    ).select(
        "business_id",
        "review_year",
        "reviews",
        mean_stars(),
        "prior_reviews",
        (col("prior_star_sum") / col("prior_reviews")).alias("prior_mean_stars"),
        when(scaled_change > 0, "up").otherwise("down").alias("direction"),
    )


def find_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days with at least ``factor`` times a business's mean daily review count of the prior ``lookback_days``."""
    count = col("reviews")
    return (
        _filter_valid_reviews(reviews)
        .groupBy("business_id", "review_date")
        .agg(
            F.count("*").alias("reviews"),
            avg("stars").alias("mean_stars"),
            avg(is_extreme().cast("int")).alias("extreme_share"),
        )
        .withColumn("day_number", unix_date("review_date"))
        .withColumn(
            "prior_reviews",
            or_zero(F.sum(count).over(_day_range_window(-lookback_days, -1))),
        )
        .where(
            (count >= min_reviews)
            & (lookback_days * count >= factor * col("prior_reviews"))
        )
        .select(
            "business_id",
            "review_date",
            "reviews",
            "prior_reviews",
            "mean_stars",
            "extreme_share",
        )
    )


def business_rolling_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's trailing 90-day and cumulative ratings."""
    return compute_rolling_ratings(Dataset(spark, data_dir).reviews())


def business_rating_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses whose rating changed by at least half a star year over year."""
    return find_yearly_rating_changes(Dataset(spark, data_dir).reviews())


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in a business's daily review count, which may indicate a campaign or an incident."""
    return find_bursts(Dataset(spark, data_dir).reviews())
