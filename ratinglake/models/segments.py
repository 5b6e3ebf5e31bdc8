"""Segment users by review activity and the engagement they receive."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from ratinglake.entities import VOTES
from ratinglake.models.training import MAX_ITERATIONS, warn_unless_converged
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset

MEASURES = ("review_count", *VOTES, "fans")


def segment_users(users: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Run k-means on standardised log counts and return each user's ``segment`` and ``distance`` to its centroid."""
    log_counts = materialize(
        users.select(
            "user_id", *(log1p(greatest(name, lit(0))).alias(name) for name in MEASURES)
        )
    )
    stats = log_counts.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in MEASURES
        )
    ).first()
    scaled_cols = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(MEASURES, stats)
        if has_variance
    }
    if not scaled_cols:
        return log_counts.select(
            "user_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    features_df = log_counts.withColumns(scaled_cols).withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    ).fit(features_df)
    warn_unless_converged("clustering", model.summary.numIter)
    assignments = model.transform(features_df)
    # Recompute the centroids, since the model's are one update behind its final assignments. There is only
    # one row per segment, so they are safe to broadcast.
    centroids = assignments.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in scaled_cols)
    )
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in scaled_cols
    )
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id", "segment", sqrt(squared_distance).alias("distance")
    )


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users into five segments."""
    return segment_users(Dataset(spark, data_dir).users())
