"""Recommend businesses by recent popularity in the cities where each user has reviewed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ratinglake.functions.text import normalize_name
from ratinglake.models.training import TRAINING_CUTOFF
from ratinglake.operators.dedup import top_n_per_key
from ratinglake.operators.reviews import filter_rated_and_dated
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import skew_join, hot_key_rows, repartition_for_fanout
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store

HALF_LIFE_DAYS = 365
# Pseudo-count of visits that represents a user's interest in cities they have never visited.
EXPLORATION_WEIGHT = 1.0
# Baseline weight that keeps businesses without reviews in the rankings, at the bottom.
BASE_POPULARITY = 0.01

_GLOBAL_RANKING = "everywhere"


def recommend(
    reviews: DataFrame,
    businesses: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` open businesses that each user had not reviewed before ``cutoff``.

    Open businesses are ranked per city and globally. A business's score is its share of a ranking's
    time-decayed visits times the user's share of visits to that city. A user who has reviewed ``n``
    businesses in a ranking needs only its top ``n + places`` as candidates. The candidate set therefore
    scales with the review count rather than the user-business cross join, and the result is still exact.
    """
    age_days = datediff(lit(cutoff), F.max("review_date"))
    visits = materialize(
        filter_rated_and_dated(reviews)
        .where((col("review_date") < cutoff) & col("user_id").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("weight"))
    )
    city_key = concat(normalize_name("city"), lit(", "), normalize_name("state"))
    popularity = visits.groupBy("business_id").agg(F.sum("weight").alias("popularity"))
    business_features = businesses.select(
        "business_id", "is_open", city_key.alias("town")
    )
    business_features = materialize(
        business_features.join(popularity, "business_id", "left")
    )

    candidate_ranks = _explode_ranks(
        _compute_user_interests(visits, business_features), col("visited") + places
    )
    scored = (
        skew_join(
            candidate_ranks,
            _build_popularity_rankings(business_features),
            ["chart", "rank"],
            ["user_id"],
            "inner",
        )
        .groupBy("user_id", "business_id")
        .agg(F.max(col("interest") * col("share")).alias("score"))
        .join(visits, ["user_id", "business_id"], "left")
        .where(col("weight").isNull())
    )
    recommendations = top_n_per_key(
        scored, ["user_id"], [desc("score"), "business_id"], places
    )
    return recommendations.select("user_id", "place", "business_id", "score")


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row over ``rank`` 1 to ``max_rank``, in chunks to spread long ranges across tasks."""
    chunk_size = hot_key_rows(df.sparkSession)
    chunks = repartition_for_fanout(
        df.withColumn("first", explode(sequence(lit(1), max_rank, lit(chunk_size))))
    )
    return chunks.withColumn(
        "rank",
        explode(sequence("first", least(col("first") + chunk_size - 1, max_rank))),
    )


def _assign_to_rankings(df: DataFrame) -> DataFrame:
    """Emit each row once for its city ranking, if ``town`` is not null, and once for the global ranking."""
    return df.withColumn(
        "chart", explode(array_compact(array("town", lit(_GLOBAL_RANKING))))
    )


def _build_popularity_rankings(business_features: DataFrame) -> DataFrame:
    """Return each open business's ``rank`` and popularity ``share`` in its city and global rankings."""
    weight = zeroifnull("popularity") + BASE_POPULARITY
    entries = _assign_to_rankings(business_features.where(col("is_open") == 1)).select(
        "chart", "business_id", weight.alias("weight")
    )
    totals = entries.groupBy("chart").agg(F.sum("weight").alias("total"))
    ordered = OrderedGroups.of(
        entries.withColumn("order", -col("weight")), ["chart"], ["order", "business_id"]
    )
    rankings = ordered.with_position("rank").to_frame()
    rankings = skew_join(
        rankings, totals, ["chart"], ["business_id"], "inner", count_in=entries
    )
    return materialize(
        rankings.select(
            "chart",
            "rank",
            "business_id",
            (col("weight") / col("total")).alias("share"),
        )
    )


def _compute_user_interests(
    visits: DataFrame, business_features: DataFrame
) -> DataFrame:
    """Compute the ``interest`` weight and number of businesses ``visited`` per user and ranking."""
    ranking_visits = _assign_to_rankings(
        skew_join(
            visits,
            business_features.select("business_id", "town"),
            ["business_id"],
            ["user_id"],
        )
    )
    ranking_counts = ranking_visits.groupBy("user_id", "chart").agg(
        count("*").alias("visited")
    )
    user_counts = visits.groupBy("user_id").agg(count("*").alias("all_visited"))
    weight = when(col("chart") == _GLOBAL_RANKING, EXPLORATION_WEIGHT).otherwise(
        col("visited")
    )
    interests = skew_join(
        ranking_counts, user_counts, ["user_id"], ["chart"], "inner", visits
    )
    return materialize(
        interests.withColumn(
            "interest", weight / (col("all_visited") + EXPLORATION_WEIGHT)
        )
    )


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Store the top ten open, not yet reviewed businesses for each user with reviews before the cutoff."""
    dataset = Dataset(spark, data_dir)
    recommendations = recommend(dataset.reviews(), dataset.businesses(), cutoff)
    return store(recommendations, Lake.at(spark, root).warehouse("recommendations"))
