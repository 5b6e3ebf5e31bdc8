"""Review filters and rating aggregations shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from ratinglake.functions.ratings import is_rating
from ratinglake.functions.times import parse_time, utc_date


def filter_rated(reviews: DataFrame) -> DataFrame:
    """Keep reviews with 1 to 5 stars."""
    return reviews.where(is_rating())


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add ``review_ts`` and ``review_date``, which are null unless ``date`` is a valid timestamp."""
    return reviews.withColumn("review_ts", parse_time(col("date"))).withColumn(
        "review_date", utc_date("review_ts")
    )


def filter_dated(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose ``date`` is a valid timestamp, adding ``review_ts`` and ``review_date``."""
    return with_review_time(reviews).where(col("review_ts").isNotNull())


def filter_rated_and_dated(reviews: DataFrame) -> DataFrame:
    return filter_dated(filter_rated(reviews))


def aggregate_stars(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``reviews`` and ``star_sum`` per key. Hot keys are pre-aggregated before any shuffle or join."""
    return reviews.groupBy(*keys).agg(
        count("*").alias("reviews"), F.sum("stars").alias("star_sum")
    )


def mean_stars() -> Column:
    """Return the mean rating for one row of ``aggregate_stars`` output."""
    return try_divide("star_sum", "reviews").alias("mean_stars")


def pooled_mean_stars() -> Column:
    """Return an aggregate expression for the mean rating across rows of ``aggregate_stars`` output."""
    return try_divide(F.sum("star_sum"), F.sum("reviews")).alias("mean_stars")
