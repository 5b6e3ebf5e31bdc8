"""Build the denormalized review table and the pre-aggregated dashboard cube from the star schema.

``count_in`` is the DataFrame that ``skew_join`` scans to detect hot keys. Jobs pass the raw review
records so that deduplication to the latest version runs only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
    year,
)

from ratinglake.entities import REVIEW, VOTES
from ratinglake.functions.numbers import nan_to_null, or_zero
from ratinglake.operators.reviews import mean_stars, filter_rated_and_dated
from ratinglake.operators.skew import skew_join, repartition_for_rows
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store

CUBE_DIMENSIONS = ("state", "review_year", "stars")


def join_dimensions(
    reviews: DataFrame,
    businesses: DataFrame,
    users: DataFrame,
    row_id_columns: Sequence[str] = ("review_id",),
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Left join reviews to the business and user dimensions, leaving unmatched attributes null."""
    business_dim = businesses.select(
        "business_id",
        lit(True).alias("business_found"),
        col("name").alias("business_name"),
        "city",
        "state",
        "categories",
        "is_open",
        nan_to_null("stars").alias("business_stars"),
    )
    user_dim = users.select(
        "user_id",
        lit(True).alias("user_found"),
        col("name").alias("user_name"),
        "fans",
        nan_to_null("average_stars").alias("user_average_stars"),
    )
    count_in = reviews if count_in is None else count_in
    joined = skew_join(
        reviews, business_dim, ["business_id"], row_id_columns, count_in=count_in
    )
    joined = skew_join(joined, user_dim, ["user_id"], row_id_columns, count_in=count_in)
    joined = joined.fillna({"business_found": False, "user_found": False})
    return joined.select(
        *reviews.columns, *business_dim.columns[1:], *user_dim.columns[1:]
    )


def with_state(
    reviews: DataFrame, businesses: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Add the ``state`` of each review's business, or null if it is unknown."""
    states = businesses.select("business_id", "state")
    return skew_join(reviews, states, ["business_id"], ["review_id"], count_in=count_in)


def build_review_cube(
    reviews: DataFrame, businesses: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Aggregate the dashboard measures for every combination of state, year and stars, including totals.

    A single ``cube`` with two distinct counts would expand each review into 24 rows. Instead, reviews are
    pre-aggregated to one row per (cell, business) and one per (cell, user) before being cubed.
    Each business or user is cubed within one partition, and the partition count scales with the review count.
    """
    measures = {
        "reviews": lit(1),
        "star_sum": col("stars"),
        **{f"{vote}_sum": or_zero(vote) for vote in VOTES},
    }
    facts = with_state(
        filter_rated_and_dated(reviews), businesses, count_in
    ).withColumn("review_year", year("review_date"))

    is_business = col("role") == 0
    pre_aggregated = (
        facts.select(
            "*", posexplode(array("business_id", "user_id")).alias("role", "member")
        )
        .groupBy(*CUBE_DIMENSIONS, "role", "member")
        .agg(
            *(
                F.sum(when(is_business, value)).alias(name)
                for name, value in measures.items()
            )
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    grouping_sets = [
        subset for size in range(4) for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    max_rows = (
        2 * len(grouping_sets) * (reviews if count_in is None else count_in).count()
    )

    def build_grouping_key(grouping_set: Sequence[str]) -> Column:
        values = (
            when(lit(name in grouping_set), col(name)).alias(name)
            for name in CUBE_DIMENSIONS
        )
        return struct(
            lit(",".join(grouping_set) or "total").alias("grouped_by"), *values
        )

    # Unlike GROUPING SETS, inline() preserves partitioning, so the expanded rows aren't shuffled.
    return (
        repartition_for_rows(pre_aggregated, max_rows, "role", "member")
        .select(
            inline(array(*map(build_grouping_key, grouping_sets))),
            "role",
            "member",
            *measures,
        )
        .groupBy("grouped_by", *CUBE_DIMENSIONS, "role", "member")
        .agg(*sum_exprs)
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(
            count(when(~is_business, col("member"))).alias("reviewers"),
            count(when(is_business, col("member"))).alias("businesses"),
            *sum_exprs,
        )
        .select(
            "grouped_by",
            *CUBE_DIMENSIONS,
            "reviews",
            "reviewers",
            "businesses",
            mean_stars(),
            *(f"{vote}_sum" for vote in VOTES),
        )
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current review to its business and user attributes."""
    dataset = Dataset(spark, data_dir)
    reviews = dataset.reviews().select(*REVIEW.fields)
    return join_dimensions(
        reviews, dataset.businesses(), dataset.users(), count_in=dataset.records(REVIEW)
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the dashboard's measures by state, year and star rating, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    cube = build_review_cube(
        dataset.reviews(), dataset.businesses(), count_in=dataset.records(REVIEW)
    )
    return store(cube, Lake.at(spark, root).warehouse("dashboard_cube"))
