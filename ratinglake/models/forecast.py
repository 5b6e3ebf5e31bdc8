"""Forecast daily review volume per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from ratinglake.functions.numbers import or_zero
from ratinglake.functions.text import category_set
from ratinglake.operators.reviews import filter_dated
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

FORECAST_START = date(2023, 12, 4)

# Windows span whole weeks so that every weekday is equally represented.
YEAR_DAYS = 364
LEVEL_DAYS = 56
SHARE_HALF_LIFE_DAYS = 90
# Additive smoothing for the numerator and denominator, which shrinks ratios of small counts towards 1.
PRIOR_REVIEWS = 200


def forecast_volumes(
    reviews: DataFrame,
    businesses: DataFrame,
    start: date = FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Return daily forecast and actual review counts per category for ``horizon_days`` days from ``start``.

    The forecast uses only data before ``start``. Most categories are too sparse to model individually, so it
    is top-down: the total (recent level * weekday factor * last year's seasonal factor) is allocated to
    categories by their recent shares.
    """
    business_categories = businesses.select(
        "business_id", category_set("categories").alias("offered")
    )
    daily_counts = materialize(
        filter_dated(reviews)
        .groupBy("business_id", datediff("review_date", lit(start)).alias("day"))
        .count()
        .join(business_categories, "business_id")
        .withColumn("category", explode("offered"))
        .groupBy("category", "day")
        .agg(F.sum("count").alias("reviews"))
    )
    history = daily_counts.where(col("day") < 0)
    decayed_count = F.sum(
        col("reviews") * F.pow(2.0, col("day") / SHARE_HALF_LIFE_DAYS)
    )
    share = zeroifnull(try_divide("weight", history.agg(decayed_count).scalar()))
    return (
        history.groupBy("category")
        .agg(decayed_count.alias("weight"))
        .select(
            "*",
            posexplode(lit(_forecast_totals(history, horizon_days))).alias(
                "day", "total"
            ),
        )
        .join(
            daily_counts.where(col("day").between(0, horizon_days - 1)),
            ["category", "day"],
            "left",
        )
        .select(
            "category",
            date_add(lit(start), "day").alias("forecast_date"),
            or_zero("reviews").alias("actual_reviews"),
            (col("total") * share).alias("forecast_reviews"),
        )
    )


def _forecast_totals(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast the daily total across all categories, starting at day 0."""

    def sum_reviews(
        first_day: int, num_days: int, condition: Column | bool = True
    ) -> Column:
        is_included = (
            col("day").between(first_day, first_day + num_days - 1) & condition
        )
        return or_zero(F.sum(when(is_included, col("reviews"))))

    weekday_aggs = [
        sum_reviews(-YEAR_DAYS, YEAR_DAYS, pmod("day", lit(7)) == weekday)
        for weekday in range(7)
    ]
    baseline_start = -YEAR_DAYS - LEVEL_DAYS
    (
        recent_total,
        last_year_baseline,
        last_year_horizon,
        pre_baseline,
        weekday_totals,
    ) = history.agg(
        sum_reviews(-LEVEL_DAYS, LEVEL_DAYS),
        sum_reviews(baseline_start, LEVEL_DAYS),
        sum_reviews(-YEAR_DAYS, horizon_days),
        sum_reviews(baseline_start - LEVEL_DAYS, LEVEL_DAYS),
        array(*weekday_aggs),
    ).first()
    # With no reviews before last year's baseline window, growth reflects a launch rather than seasonality.
    seasonality = (
        (last_year_horizon + PRIOR_REVIEWS)
        / (last_year_baseline * horizon_days / LEVEL_DAYS + PRIOR_REVIEWS)
        if pre_baseline
        else 1.0
    )
    weekday_factors = [
        (count + PRIOR_REVIEWS) / (sum(weekday_totals) / 7 + PRIOR_REVIEWS)
        for count in weekday_totals
    ]
    return [
        recent_total / LEVEL_DAYS * seasonality * weekday_factors[day % 7]
        for day in range(horizon_days)
    ]


def category_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily review counts per category four weeks ahead, alongside the actual counts."""
    dataset = Dataset(spark, data_dir)
    return forecast_volumes(dataset.reviews(), dataset.businesses(), start)
