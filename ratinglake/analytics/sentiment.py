"""Customer sentiment, derived from star ratings because the reviews have no text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ratinglake.functions.ratings import SENTIMENTS, has_sentiment
from ratinglake.operators.reviews import filter_rated
from ratinglake.sources.dataset import Dataset


def sentiment_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute review counts and shares by sentiment for each state. Unknown businesses have a null state."""
    business_counts = (
        filter_rated(reviews)
        .groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            *(count_if(has_sentiment(name)).alias(name) for name in SENTIMENTS),
        )
    )
    return (
        business_counts.join(
            businesses.select("business_id", "state"), "business_id", "left"
        )
        .groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in ("reviews", *SENTIMENTS)))
        .withColumns(
            {f"{name}_share": col(name) / col("reviews") for name in SENTIMENTS}
        )
    )


def customer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of positive, neutral and negative reviews per state."""
    dataset = Dataset(spark, data_dir)
    return sentiment_by_state(dataset.reviews(), dataset.businesses())
