"""Detect signals of fake or coordinated reviews.

There are no training labels, so the score measures how anomalous a user is relative to the population. It only
prioritises users for moderation and does not prove abuse. Each signal is returned to explain the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    lit,
    struct,
    when,
)

from ratinglake.analytics.timelines import find_bursts
from ratinglake.functions.ratings import is_extreme
from ratinglake.network.agreement import find_shared_items
from ratinglake.network.links import FriendNetwork
from ratinglake.operators.reviews import filter_rated_and_dated
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

# Each signal is measured as the share of a user's reviews that trigger it. Coordination signals are weighted
# above those that honest but opinionated users also trigger.
SIGNAL_WEIGHTS = {
    "in_burst": 3.0,  # 1 or 5 stars on a day when the business had a review burst
    "with_friends": 3.0,  # the same 1 or 5 stars, for the same business, on the same day as a listed friend
    "same_day": 1.0,  # an additional review by the user on the same day
    "far_apart": 1.0,  # for a business in an additional state on the same day
    "repeated": 1.0,  # for a business that the user had reviewed before
    "contrary": 1.0,  # at least OUTLIER_STAR_DIFF away from the business's mean
    "extreme": 1.0,  # 1 or 5 stars
}
OUTLIER_STAR_DIFF = 2
# Smoothing prior: a pseudo-count of typical reviews per user, which limits the effect of a single anomaly.
PRIOR_REVIEWS = 5


def compute_suspicion_scores(
    reviews: DataFrame, businesses: DataFrame, network: FriendNetwork
) -> DataFrame:
    """Return signal shares, ``main_signal`` and a ``score`` from 0 to 1 for each user with a rated, dated review."""
    signal_counts = materialize(_count_signals(reviews, businesses, network))
    base_rates = signal_counts.agg(
        *((F.sum(name) / F.sum("reviews")).alias(name) for name in SIGNAL_WEIGHTS)
    ).first()

    def score_signal(name: str) -> Column:
        excess_count = col(name) - (base_rates[name] or 0.0) * col("reviews")
        return (
            SIGNAL_WEIGHTS[name]
            * greatest(excess_count, lit(0.0))
            / (col("reviews") + PRIOR_REVIEWS)
        )

    raw_score = sum(map(score_signal, SIGNAL_WEIGHTS))
    top_signal = greatest(
        *(
            struct(score_signal(name).alias("size"), lit(name).alias("name"))
            for name in SIGNAL_WEIGHTS
        )
    )
    return signal_counts.select(
        "user_id",
        "reviews",
        *(
            (col(name) / col("reviews")).alias(f"{name}_share")
            for name in SIGNAL_WEIGHTS
        ),
        when(raw_score > 0, top_signal["name"]).alias("main_signal"),
        (1 - exp(-raw_score)).alias("score"),
    )


def _count_signals(
    reviews: DataFrame, businesses: DataFrame, network: FriendNetwork
) -> DataFrame:
    """Count each user's ``reviews`` and how many of them trigger each signal."""
    valid_reviews = materialize(
        filter_rated_and_dated(reviews).select(
            "review_id", "user_id", "business_id", "stars", "date", "review_date"
        )
    )
    user_reviews = valid_reviews.where(col("user_id").isNotNull())

    business_means = valid_reviews.groupBy("business_id").agg(
        avg("stars").alias("business_mean")
    )
    business_lookup = materialize(
        business_means.join(
            businesses.select("business_id", "state"), "business_id", "left"
        )
    )
    bursts = materialize(
        find_bursts(valid_reviews).select(
            "business_id", "review_date", lit(True).alias("flooded")
        )
    )
    enriched = skew_join(user_reviews, business_lookup, ["business_id"], ["review_id"])
    enriched = skew_join(
        enriched,
        bursts,
        ["business_id", "review_date"],
        ["review_id"],
        count_in=user_reviews,
    )
    daily_aggs = {
        "reviews": count("*"),
        "in_burst": count_if(is_extreme() & col("flooded")),
        "same_day": count("*") - 1,
        "far_apart": greatest(count_distinct("state") - 1, lit(0)),
        "contrary": count_if(
            F.abs(col("stars") - col("business_mean")) >= OUTLIER_STAR_DIFF
        ),
        "extreme": count_if(is_extreme()),
    }
    signal_counts = (
        enriched.groupBy("user_id", "review_date")
        .agg(*(expr.alias(name) for name, expr in daily_aggs.items()))
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in daily_aggs))
    )
    num_repeats = count("business_id") - count_distinct("business_id")
    repeat_counts = user_reviews.groupBy("user_id").agg(num_repeats.alias("repeated"))

    extreme_ratings = (
        user_reviews.where(is_extreme() & col("business_id").isNotNull())
        .select(
            "user_id",
            struct("business_id", "review_date", "stars").alias("item"),
            lit(0).alias("value"),
        )
        .distinct()
    )
    friend_matches = find_shared_items(network.listings, extreme_ratings).groupBy(
        col("node").alias("user_id")
    )
    friend_matches = friend_matches.agg(count_distinct("item").alias("with_friends"))
    return (
        signal_counts.join(repeat_counts, "user_id")
        .join(friend_matches, "user_id", "left")
        .fillna({"with_friends": 0})
    )


def suspicious_reviewer_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users for signs of fake or coordinated reviewing in their timing, ratings and friendships."""
    dataset = Dataset(spark, data_dir)
    return compute_suspicion_scores(
        dataset.reviews(), dataset.businesses(), FriendNetwork.of(dataset.users())
    )
