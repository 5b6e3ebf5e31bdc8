"""Business history: an SCD Type 2 dimension and an as-of join of reviews to businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ratinglake.entities import BUSINESS, REVIEW
from ratinglake.functions.numbers import nan_to_null
from ratinglake.operators.frames import union_all
from ratinglake.operators.reviews import filter_dated
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store

TRACKED_FIELDS = ("name", "city", "state", "stars", "is_open", "categories")


def _prepare_versions(records: DataFrame) -> DataFrame:
    return records.where(col("business_id").isNotNull()).withColumn(
        "stars", nan_to_null("stars")
    )


def build_scd2_dimension(records: DataFrame) -> DataFrame:
    """Return one row for each period in which a business's tracked fields were unchanged."""
    tracked = _prepare_versions(records).select(
        "business_id", "seq", "arrived_at", struct(*TRACKED_FIELDS).alias("tracked")
    )
    periods = (
        OrderedGroups.of(tracked, ["business_id"], ["seq"])
        .with_previous("previous", "tracked")
        .where(~col("tracked").eqNullSafe(col("previous.tracked")))
        .with_position("version_no")
        .with_next("next", "arrived_at")
    )
    return periods.to_frame().select(
        "business_id",
        col("version_no").cast("int"),
        "tracked.*",
        col("arrived_at").alias("valid_from"),
        col("next.arrived_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def with_business_as_of(
    reviews: DataFrame, business_records: DataFrame, count_in: DataFrame | None = None
) -> DataFrame:
    """Join each dated review to the latest version of its business that had arrived by the review time.

    Reviews and versions are unioned into one timeline per business, so the cost scales with the sum of their
    row counts rather than the product. A version sorts before a review with the same timestamp.
    """
    review_events = filter_dated(reviews).select(
        "business_id", col("review_ts").alias("at"), "review_id", "stars"
    )
    version_events = _prepare_versions(business_records).select(
        "business_id",
        col("arrived_at").alias("at"),
        "seq",
        struct("name", "stars", "is_open").alias("business"),
    )
    events = review_events.unionByName(version_events, allowMissingColumns=True)
    is_version = col("seq").isNotNull()
    timelines = OrderedGroups.of(
        events, ["business_id"], ["at", "review_id", "seq"], count_in
    )
    return (
        timelines.with_last_match("known", is_version, "business")
        .where(~is_version)
        .to_frame()
        .select(
            "review_id",
            "business_id",
            "stars",
            col("at").alias("review_ts"),
            col("known.seq").alias("business_seq"),
            col("known.business.name").alias("business_name"),
            col("known.business.stars").alias("business_stars"),
            col("known.business.is_open").alias("was_open"),
        )
    )


def business_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each business's name, location, rating, status and categories."""
    history = build_scd2_dimension(Dataset(spark, data_dir).records(BUSINESS))
    return store(history, Lake.at(spark, root).warehouse("business_history"))


def review_business_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its business as of the review time."""
    data = Dataset(spark, data_dir)
    business_ids = union_all(
        data.records(entity).select("business_id") for entity in (REVIEW, BUSINESS)
    )
    return with_business_as_of(
        data.reviews(), data.records(BUSINESS), count_in=business_ids
    )
