"""Business closure risk prediction."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    xxhash64,
    zeroifnull,
)

from ratinglake.functions.ratings import rating_or_null
from ratinglake.functions.text import category_set
from ratinglake.functions.times import utc_date
from ratinglake.models.ratings import MIDPOINT_STARS
from ratinglake.models.training import fit_logistic_regression
from ratinglake.operators.frames import union_all
from ratinglake.operators.reviews import filter_dated
from ratinglake.scratch import materialize
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset

CATEGORY_BUCKETS = 512
REG_PARAM = 0.05


def build_closure_features(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build a ``features`` vector per business from its rating, review count, categories and review inactivity.

    The business record's version history is excluded to avoid label leakage: closing creates a new version.
    """
    # Cap the review date at the arrival date, since a review can't be written after it arrives.
    capped_date = least("review_date", utc_date("arrived_at"))
    activity = materialize(
        filter_dated(reviews)
        .groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            avg(rating_or_null()).alias("mean_stars"),
            F.min(capped_date).alias("first_day"),
            F.max(capped_date).alias("last_day"),
        )
    )
    days_inactive = datediff(activity.agg(F.max("last_day")).scalar(), "last_day")
    avg_gap_days = (datediff("last_day", "first_day") + 365) / col("reviews")
    feature_exprs = {
        "declared_stars": rating_or_null() - MIDPOINT_STARS,
        "declared_size": log1p(greatest("review_count", lit(0))),
        "review_stars": col("mean_stars") - MIDPOINT_STARS,
        "size": log1p("reviews"),
        "unreviewed": col("reviews").isNull().cast("double"),
        "silence": log1p(days_inactive),
        "reviews_missed": log1p(days_inactive / avg_gap_days),
    }
    features = businesses.join(activity, "business_id", "left").select(
        "business_id",
        "is_open",
        coalesce(category_set("categories"), array()).alias("offered"),
        *(zeroifnull(expr).alias(name) for name, expr in feature_exprs.items()),
    )
    features = HashingTF(
        inputCol="offered", outputCol="industry", numFeatures=CATEGORY_BUCKETS
    ).transform(features)
    features = VectorAssembler(
        inputCols=[*feature_exprs, "industry"], outputCol="features"
    ).transform(features)
    return features.select("business_id", "is_open", "features")


def predict_closure_risk(
    reviews: DataFrame, businesses: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return each business's out-of-fold predicted probability of being closed."""
    examples = materialize(
        build_closure_features(
            reviews, businesses.where(col("is_open").isin(0, 1))
        ).withColumns(
            {
                "label": col("is_open") == 0,
                "fold": pmod(xxhash64("business_id"), lit(n_folds)),
            }
        )
    )

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        return fit_logistic_regression(examples.where(~in_fold), REG_PARAM)(
            examples.where(in_fold)
        )

    scored = union_all(parallel_map(examples.sparkSession, score_fold, range(n_folds)))
    return scored.select(
        "business_id", col("label").alias("closed"), col("probability").alias("risk")
    )


def closure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the closure classifier and score each business with its own label held out."""
    data = Dataset(spark, data_dir)
    return predict_closure_risk(data.reviews(), data.businesses())
