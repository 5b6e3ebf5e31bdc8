"""Predict which new reviews will be voted useful."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, zeroifnull

from ratinglake.functions.ratings import MAX_STARS, MIN_STARS
from ratinglake.models.training import (
    TRAINING_CUTOFF,
    fit_logistic_regression,
    split_by_time,
)
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

# Smoothing prior for target encoding: a pseudo-count of reviews with average usefulness.
PRIOR_REVIEWS = 5
REG_PARAM = 0.001

_HISTORY_KEYS = ("user_id", "business_id")


def predict_usefulness(reviews: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict the probability of a useful vote for each review written on or after ``cutoff``.

    Features are the one-hot star rating, plus log review counts and target encodings per user and business.
    """
    labelled = reviews.withColumn("label", zeroifnull("useful") >= 1)
    train_df, test_df = split_by_time(labelled, cutoff, "label")
    label = col("label").cast("double")
    residual = label - (train_df.agg(avg(label)).first()[0] or 0.0)
    history_by_key = {
        key: materialize(
            train_df.groupBy(key).agg(
                count("*").alias(f"{key}_reviews"),
                F.sum(residual).alias(f"{key}_surprise"),
            )
        )
        for key in _HISTORY_KEYS
    }

    def build_features(
        df: DataFrame, excluded_count: int, excluded_residual: Column
    ) -> DataFrame:
        joined = df
        feature_cols = [
            (col("stars") == stars).cast("double")
            for stars in range(MIN_STARS, MAX_STARS + 1)
        ]
        for key, history in history_by_key.items():
            joined = skew_join(joined, history, [key], ["review_id"], count_in=df)
            review_count = col(f"{key}_reviews") - excluded_count
            feature_cols += [
                log1p(review_count),
                (col(f"{key}_surprise") - excluded_residual)
                / (review_count + PRIOR_REVIEWS),
            ]
        features = array_to_vector(array(*map(zeroifnull, feature_cols)))
        return joined.select("review_id", "label", features.alias("features"))

    # Leave-one-out encoding: exclude each training review from its own aggregates to avoid target leakage.
    predict = fit_logistic_regression(
        materialize(build_features(train_df, 1, residual)), REG_PARAM
    )
    predictions = predict(build_features(test_df, 0, lit(0.0)))
    return predictions.select(
        "review_id", col("label").alias("was_useful"), "probability"
    )


def review_usefulness_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which new reviews readers will vote useful, so that they can be shown first."""
    return predict_usefulness(Dataset(spark, data_dir).reviews(), cutoff)
