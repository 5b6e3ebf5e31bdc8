"""Category reports: monthly trends, closure rates and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    struct,
    trunc,
    when,
)

from ratinglake.functions.ratings import rating_or_null
from ratinglake.functions.text import category_set
from ratinglake.operators.reviews import (
    pooled_mean_stars,
    filter_rated_and_dated,
    aggregate_stars,
)
from ratinglake.operators.skew import skew_join, tiled_join
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset


def compute_monthly_trends(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute review count, mean rating and rating change per category and month.

    The change is relative to the category's previous month with reviews.
    """
    month = trunc("review_date", "month").alias("review_month")
    # Pre-aggregate by business and month to keep the join and the category fan-out small.
    monthly_totals = aggregate_stars(
        filter_rated_and_dated(reviews), "business_id", month
    )
    previous_mean = lag("mean_stars").over(
        Window.partitionBy("category").orderBy("review_month")
    )
    return (
        monthly_totals.join(
            businesses.select(
                "business_id", category_set("categories").alias("offered")
            ),
            "business_id",
        )
        .withColumn("category", explode("offered"))
        .groupBy("category", "review_month")
        .agg(F.sum("reviews").alias("reviews"), pooled_mean_stars())
        .withColumn("stars_change", col("mean_stars") - previous_mean)
    )


def compute_closure_rates(businesses: DataFrame) -> DataFrame:
    """Compute the closure rate and the mean ratings of open and closed businesses per state and category."""
    is_closed = col("is_open") == 0
    return (
        businesses.where(col("is_open").isin(0, 1))
        .withColumn("category", explode(category_set("categories")))
        .groupBy("state", "category")
        .agg(
            count("*").alias("businesses"),
            count_if(is_closed).alias("closed"),
            avg(is_closed.cast("int")).alias("closure_rate"),
            avg(when(~is_closed, rating_or_null())).alias("open_mean_stars"),
            avg(when(is_closed, rating_or_null())).alias("closed_mean_stars"),
        )
    )


def compute_category_associations(
    businesses: DataFrame, min_businesses: int = 2
) -> DataFrame:
    """Compute support, confidence and lift for ordered category pairs with support of at least ``min_businesses``.

    Businesses with identical categories are collapsed into one weighted itemset, and infrequent categories
    are pruned first, so pairs are generated once per itemset and only from frequent categories.
    """
    itemsets = materialize(
        businesses.groupBy(category_set("categories").alias("offered"))
        .agg(count("*").alias("businesses"), F.min("business_id").alias("offer"))
        .where(array_size("offered") > 0)
    )
    items = itemsets.select("offer", "businesses", explode("offered").alias("category"))
    frequent_categories = materialize(
        items.groupBy("category")
        .agg(F.sum("businesses").alias("size"))
        .where(col("size") >= min_businesses)
    )
    frequent_items = skew_join(
        items, frequent_categories, ["category"], ["offer"], "inner"
    )
    frequent_items = materialize(
        frequent_items.select(
            "offer", "businesses", struct("category", "size").alias("own")
        )
    )
    confidence = col("businesses") / col("own.size")
    categorised_count = itemsets.agg(F.sum("businesses")).scalar()
    return (
        tiled_join(
            frequent_items,
            frequent_items.select("offer", col("own").alias("other")),
            ["offer"],
            "own",
            "other",
        )
        .where(col("own") != col("other"))
        .groupBy("own", "other")
        .agg(F.sum("businesses").alias("businesses"))
        .where(col("businesses") >= min_businesses)
        .select(
            "own.category",
            col("other.category").alias("other_category"),
            "businesses",
            confidence.alias("confidence"),
            (confidence * categorised_count / col("other.size")).alias("lift"),
        )
    )


def industry_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly review volume and rating trends per category."""
    dataset = Dataset(spark, data_dir)
    return compute_monthly_trends(dataset.reviews(), dataset.businesses())


def category_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of closed businesses per state and category."""
    return compute_closure_rates(Dataset(spark, data_dir).businesses())


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring category pairs with their confidence and lift."""
    return compute_category_associations(Dataset(spark, data_dir).businesses())
