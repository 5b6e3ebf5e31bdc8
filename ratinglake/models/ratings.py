"""Baseline rating model: global mean + user bias + business bias."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

from ratinglake.functions.ratings import MAX_STARS, MIN_STARS
from ratinglake.models.training import TRAINING_CUTOFF, split_by_time
from ratinglake.operators.linear import solve_fixed_point, sparse_matrix, sum_by_node
from ratinglake.operators.reviews import (
    mean_stars,
    pooled_mean_stars,
    filter_rated,
    aggregate_stars,
)
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

MIDPOINT_STARS = (MIN_STARS + MAX_STARS) / 2


@dataclass(frozen=True)
class RatingOffsets:
    """A fitted bias model. ``users`` and ``businesses`` hold ``reviews``, ``star_sum`` and ``offset`` per id."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Users and businesses not seen in training get an offset of zero."""
        joined = reviews
        for key, offsets in (("user_id", self.users), ("business_id", self.businesses)):
            offset_lookup = offsets.select(key, col("offset").alias(f"{key}_offset"))
            joined = skew_join(
                joined, offset_lookup, [key], ["review_id"], count_in=reviews
            )
        stars = (
            self.mean + zeroifnull("user_id_offset") + zeroifnull("business_id_offset")
        )
        clamped_stars = least(greatest(stars, lit(MIN_STARS)), lit(MAX_STARS))
        return joined.select(*reviews.columns, clamped_stars.alias("predicted_stars"))


def fit_offsets(
    reviews: DataFrame, reg_param: float = 5.0, max_error: float = 0.0005
) -> RatingOffsets:
    """Fit user and business offsets by least squares with an L2 penalty of ``reg_param``.

    At the optimum, each offset is the sum of its reviews' residuals divided by (review count + ``reg_param``).
    Substituting the user equations into the business equations gives ``b = constant + T b``, where ``T``
    propagates offsets from businesses to users and back. ``T`` is non-negative, so if each solver residual is
    within ``max_error`` times ``1 - T 1``, each business offset is within ``max_error`` stars of the optimum.
    """
    pairs = materialize(
        aggregate_stars(
            filter_rated(reviews).dropna(subset=["user_id", "business_id"]),
            "user_id",
            "business_id",
        )
    )
    global_mean = pairs.agg(pooled_mean_stars()).first()[0] or MIDPOINT_STARS
    smoothed_count = col("reviews") + reg_param
    residual_sum = col("star_sum") - global_mean * col("reviews")

    def aggregate_by(key: str) -> DataFrame:
        return materialize(
            pairs.groupBy(key).agg(
                *(F.sum(name).alias(name) for name in ("reviews", "star_sum"))
            )
        )

    def build_entries(source: str, target: str, target_totals: DataFrame) -> DataFrame:
        joined = skew_join(
            pairs,
            target_totals.select(target, smoothed_count.alias("damping")),
            [target],
            [source],
            "inner",
        )
        return joined.select(source, target, col("reviews") / col("damping")).toDF(
            "source", "target", "weight"
        )

    def join_vector(df: DataFrame, key: str, name: str, vector: DataFrame) -> DataFrame:
        return df.join(sum_by_node(vector).toDF(key, name), key)

    users = aggregate_by("user_id")
    businesses = aggregate_by("business_id")
    with (
        sparse_matrix(
            build_entries("business_id", "user_id", users)
        ) as propagate_to_users,
        sparse_matrix(
            build_entries("user_id", "business_id", businesses)
        ) as propagate_to_businesses,
    ):
        system = businesses
        for name, user_value in (
            ("generosity", residual_sum / smoothed_count),
            ("row_sum", col("reviews") / smoothed_count),
        ):
            vector = users.select("user_id", user_value).toDF("node", "value")
            system = join_vector(
                system, "business_id", name, propagate_to_businesses(vector)
            )
        constant = residual_sum / smoothed_count - col("generosity")
        system = system.select(
            "business_id", constant, constant, max_error * (1 - col("row_sum"))
        )
        solution = solve_fixed_point(
            system.toDF("node", "constant", "start", "tolerance"),
            lambda offsets: propagate_to_businesses(
                sum_by_node(propagate_to_users(offsets))
            ),
        )
        users = join_vector(users, "user_id", "quality", propagate_to_users(solution))
    return RatingOffsets(
        global_mean,
        users.withColumn("offset", residual_sum / smoothed_count - col("quality")).drop(
            "quality"
        ),
        businesses.join(solution.toDF("business_id", "offset"), "business_id"),
    )


def compute_adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Return each business's raw mean rating and its rating adjusted for user bias."""
    model = fit_offsets(reviews)
    adjusted_stars = (model.mean + col("offset")).alias("adjusted_stars")
    return model.businesses.select(
        "business_id", "reviews", mean_stars(), adjusted_stars
    )


def predict_ratings(reviews: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the ratings of those on or after it."""
    train_df, test_df = split_by_time(reviews, cutoff)
    # A tolerance of 0.05 stars is far below the noise of a single rating.
    return fit_offsets(train_df, max_error=0.05).predict(test_df.drop("review_date"))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for each reviewer's tendency to rate high or low."""
    return compute_adjusted_ratings(Dataset(spark, data_dir).reviews())


def rating_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit user and business biases and predict the ratings of later reviews."""
    return predict_ratings(Dataset(spark, data_dir).reviews(), cutoff)
