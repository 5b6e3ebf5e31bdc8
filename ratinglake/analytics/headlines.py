"""Three summary reports with shared column names, built in a single pass over the review fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit, trunc

from ratinglake.analytics.performance import with_state_rank
from ratinglake.functions.ratings import has_sentiment
from ratinglake.functions.text import category_set
from ratinglake.operators.reviews import (
    pooled_mean_stars,
    filter_rated,
    with_review_time,
)
from ratinglake.scratch import materialize

REPORT_COLUMNS = (
    "subject",
    "review_month",
    "reviews",
    "mean_stars",
    "positive",
    "negative",
    "state_rank",
)


def build_summary_reports(
    fact_review: DataFrame, dim_business: DataFrame
) -> dict[str, DataFrame]:
    """Build ``sentiment`` by state, ranked ``performance`` by business, and ``trends`` by category and month."""
    # Pre-aggregate to one row per business and month so that popular businesses don't skew the join.
    monthly_totals = (
        with_review_time(filter_rated(fact_review))
        .groupBy("business_id", trunc("review_date", "month").alias("review_month"))
        .agg(
            count("*").alias("reviews"),
            F.sum("stars").alias("star_sum"),
            *(
                count_if(has_sentiment(name)).alias(name)
                for name in ("positive", "negative")
            ),
        )
    )
    businesses = dim_business.select(
        "business_id", "state", "categories", lit(True).alias("is_known")
    )
    monthly_totals = materialize(monthly_totals.join(businesses, "business_id", "left"))

    def aggregate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("reviews", "positive", "negative")
        )
        return df.groupBy(*keys).agg(*counts, pooled_mean_stars())

    ranked = with_state_rank(
        materialize(
            aggregate_by(monthly_totals.where("is_known"), "business_id", "state")
        )
    )
    category_rows = monthly_totals.where(isnotnull("review_month")).withColumn(
        "subject", explode(category_set("categories"))
    )
    return {
        "sentiment": aggregate_by(monthly_totals, col("state").alias("subject")),
        "performance": ranked.drop("state").withColumnRenamed("business_id", "subject"),
        "trends": aggregate_by(category_rows, "subject", "review_month"),
    }
