"""Shared training utilities: a time-based train/test split and a classifier that handles small datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, count, count_if, exp, lit

from ratinglake.operators.reviews import filter_rated_and_dated
from ratinglake.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2023, 7, 1)

# Training normally stops at convergence. This is only a safety limit.
MAX_ITERATIONS = 1_000


def warn_unless_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "The %s had not converged after %d iterations.", model_name, iterations
        )


def split_by_time(
    reviews: DataFrame, cutoff: date, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split rated, dated reviews into a training set (before ``cutoff``) and a test set (on or after it)."""
    columns = [
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "review_date",
        *extra_columns,
    ]
    valid_reviews = materialize(filter_rated_and_dated(reviews).select(*columns))
    is_before_cutoff = col("review_date") < cutoff
    return valid_reviews.where(is_before_cutoff), valid_reviews.where(~is_before_cutoff)


def fit_logistic_regression(
    train_df: DataFrame, reg_param: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression of the boolean ``label`` on ``features``.

    Returns a function that adds ``probability`` to a DataFrame with ``features``. If either class is missing
    from the training data, it falls back to the Laplace-smoothed positive rate for every row.
    """
    num_positives, num_rows = train_df.agg(count_if("label"), count("*")).first()
    if num_positives in (0, num_rows):
        return lambda df: df.withColumn(
            "probability", lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(regParam=reg_param, maxIter=MAX_ITERATIONS, tol=1e-4)
    model = estimator.fit(train_df.select("features", col("label").cast("double")))
    warn_unless_converged("logistic regression", model.summary.totalIterations)

    # Send only the coefficients to the executors. The model references the SparkSession through its training
    # summary, and the session can't be serialised once any of its queries has used observe().
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    log_odds = aggregate(
        vector_to_array("terms"), lit(model.intercept), lambda acc, term: acc + term
    )
    return (
        lambda df: scaler.transform(df)
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .drop("terms")
    )
