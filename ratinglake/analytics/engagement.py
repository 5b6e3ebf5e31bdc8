"""User engagement profiles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    months_between,
    trunc,
    when,
)

from ratinglake.entities import COMPLIMENTS, VOTES
from ratinglake.functions.numbers import row_total
from ratinglake.operators.reviews import (
    filter_dated,
    pooled_mean_stars,
    filter_rated_and_dated,
)
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset


def build_engagement_profiles(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and ``peer_stars``: all users' mean rating of the same businesses."""
    user_business_stats = materialize(
        filter_rated_and_dated(reviews)
        .groupBy("user_id", "business_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("stars").alias("star_sum"),
            F.sum(row_total(*VOTES)).alias("votes"),
            F.min("review_ts").alias("first_review"),
            F.max("review_ts").alias("last_review"),
        )
    )
    business_means = materialize(
        user_business_stats.groupBy("business_id").agg(
            pooled_mean_stars().alias("business_mean")
        )
    )
    peer_weight = when(col("business_mean").isNotNull(), col("reviews"))
    user_activity = (
        skew_join(user_business_stats, business_means, ["business_id"], ["user_id"])
        .groupBy("user_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            count("business_id").alias("businesses"),
            F.sum("votes").alias("votes"),
            F.min("first_review").alias("first_review"),
            F.max("last_review").alias("last_review"),
            pooled_mean_stars(),
            (F.sum(peer_weight * col("business_mean")) / F.sum(peer_weight)).alias(
                "peer_stars"
            ),
        )
    )
    user_attributes = users.select(
        "user_id", "fans", row_total(*COMPLIMENTS).alias("compliments")
    )
    return user_attributes.join(user_activity, "user_id", "left").fillna(
        0, ["reviews", "businesses", "votes"]
    )


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for each cohort, defined by the month of a user's first review."""
    # collect_set is safe here: its size is bounded by the number of calendar months.
    user_months = (
        filter_dated(reviews)
        .where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(collect_set(trunc("review_date", "month")).alias("months"))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user with activity, compliments and mean rating compared with peers."""
    dataset = Dataset(spark, data_dir)
    return build_engagement_profiles(dataset.reviews(), dataset.users())


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reviewer retention by first-review cohort."""
    return compute_cohort_retention(Dataset(spark, data_dir).reviews())
