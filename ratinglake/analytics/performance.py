"""Business rankings and chain comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
)

from ratinglake.functions.numbers import or_zero
from ratinglake.functions.text import category_set, normalize_name
from ratinglake.operators.dedup import top_n_per_key
from ratinglake.operators.reviews import (
    mean_stars,
    pooled_mean_stars,
    filter_rated,
    aggregate_stars,
)
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset


def rank_in_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each reviewed business's metrics and rank it within its state by mean rating, then review count."""
    review_stats = (
        filter_rated(reviews)
        .groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            count_distinct("user_id").alias("reviewers"),
            avg("stars").alias("mean_stars"),
        )
    )
    return with_state_rank(
        materialize(
            businesses.select("business_id", "name", "state").join(
                review_stats, "business_id"
            )
        )
    )


def with_state_rank(df: DataFrame) -> DataFrame:
    """Add a 1-based ``state_rank`` per ``state``, ordered by ``mean_stars`` and ``reviews`` descending, then by id."""
    with_sort_keys = df.withColumns(
        {"by_stars": -col("mean_stars"), "by_reviews": -col("reviews")}
    )
    ranked = OrderedGroups.of(
        with_sort_keys, ["state"], ["by_stars", "by_reviews", "business_id"]
    ).with_position("state_rank")
    return ranked.to_frame().select(*df.columns, col("state_rank").cast("int"))


def top_businesses_by_city_and_category(
    reviews: DataFrame, businesses: DataFrame, top_n: int = 5, prior_weight: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-scoring open businesses per city and category.

    The score is a Bayesian average that adds ``prior_weight`` pseudo-reviews at the global mean, so that one or
    two good reviews aren't enough to rank first.
    """
    business_totals = materialize(aggregate_stars(filter_rated(reviews), "business_id"))
    global_mean = business_totals.agg(pooled_mean_stars()).scalar()
    score = (col("star_sum") + prior_weight * global_mean) / (
        col("reviews") + prior_weight
    )
    group_keys = ["state", "city", "category"]
    candidates = (
        businesses.where(
            (col("is_open") == 1) & col("state").isNotNull() & col("city").isNotNull()
        )
        .join(business_totals.withColumn("score", score), "business_id")
        .withColumn("category", explode(category_set("categories")))
    )
    top_businesses = top_n_per_key(
        candidates, group_keys, [desc("score"), desc("reviews"), "business_id"], top_n
    )
    return top_businesses.select(
        *group_keys, "place", "business_id", "name", "reviews", "score"
    )


def compare_chains(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute outlet, state and review counts per chain, with its overall, lowest and highest outlet ratings.

    A chain is two or more businesses with the same normalized name.
    """
    outlets = businesses.withColumn("chain_name", normalize_name("name")).where(
        col("chain_name").isNotNull()
    )
    return (
        outlets.join(
            aggregate_stars(filter_rated(reviews), "business_id"), "business_id", "left"
        )
        .groupBy("chain_name")
        .agg(
            count("*").alias("outlets"),
            count_if(col("is_open") == 1).alias("open_outlets"),
            count_distinct("state").alias("states"),
            or_zero(F.sum("reviews")).alias("reviews"),
            pooled_mean_stars(),
            F.min(mean_stars()).alias("worst_outlet_stars"),
            F.max(mean_stars()).alias("best_outlet_stars"),
        )
        .where(col("outlets") >= 2)
    )


def business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, distinct reviewer count, mean rating and state rank of every reviewed business."""
    dataset = Dataset(spark, data_dir)
    return rank_in_state(dataset.reviews(), dataset.businesses())


def top_businesses_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five open businesses per city and category."""
    dataset = Dataset(spark, data_dir)
    return top_businesses_by_city_and_category(dataset.reviews(), dataset.businesses())


def chain_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chains by geographic coverage, mean rating and the range of ratings across their outlets."""
    dataset = Dataset(spark, data_dir)
    return compare_chains(dataset.reviews(), dataset.businesses())
