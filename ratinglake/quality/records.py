"""Data quality checks for decoded records: duplicate keys, orphaned references, profiling and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from ratinglake.entities import BUSINESS, ENTITIES, USER, Entity
from ratinglake.functions.numbers import nan_to_null, or_zero
from ratinglake.operators.frames import union_all
from ratinglake.operators.reviews import mean_stars, filter_rated, aggregate_stars
from ratinglake.sources.dataset import Dataset

DIMENSIONS = (BUSINESS, USER)


def _entity_column(entity: Entity) -> Column:
    return lit(entity.name).alias("entity")


def _identity_columns(entity: Entity) -> list[Column]:
    return [_entity_column(entity), col(entity.key).alias("record_id")]


def _unpivot_foreign_keys(reviews: DataFrame) -> DataFrame:
    """Emit one row per review and non-null foreign key, so a single scan covers both dimensions."""
    foreign_keys = inline(
        array(*(struct(*_identity_columns(entity)) for entity in DIMENSIONS))
    )
    return reviews.select("*", foreign_keys).where(col("record_id").isNotNull())


def audit_keys(records: DataFrame, entity: Entity) -> DataFrame:
    """Summarize the entity's duplicate keys in one row, distinguishing exact duplicates from conflicting records."""
    row_count = col("rows")
    has_id = col(entity.key).isNotNull()
    return (
        records.groupBy(*entity.fields)
        .count()
        .groupBy(entity.key)
        .agg(F.sum("count").alias("rows"), count("*").alias("contents"))
        .agg(
            _entity_column(entity),
            or_zero(F.sum(row_count)).alias("n_rows"),
            count("*").alias("n_keys"),
            (count_if(row_count > 1) > 0).alias("has_duplicates"),
            or_zero(F.sum(when(~has_id, row_count))).alias("null_key_rows"),
            count_if(has_id & (row_count > 1)).alias("repeated_keys"),
            count_if(has_id & (col("contents") > 1)).alias("conflicting_keys"),
            or_zero(F.max(when(has_id, row_count))).alias("max_rows_per_key"),
        )
    )


def find_orphans(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Find business and user ids that are referenced by reviews but have no matching record."""
    known_ids = (
        businesses.select(*_identity_columns(BUSINESS))
        .unionByName(users.select(*_identity_columns(USER)))
        .distinct()
    )
    return (
        _unpivot_foreign_keys(reviews)
        .groupBy("entity", "record_id")
        .agg(
            count("*").alias("reviews"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .join(known_ids.withColumn("known", lit(True)), ["entity", "record_id"], "left")
        .where(col("known").isNull())
        .select(
            "entity",
            col("record_id").alias("missing_id"),
            "reviews",
            "first_arrived",
            "last_arrived",
        )
    )


def profile_fields(records: DataFrame, entity: Entity) -> DataFrame:
    """Compute each field's missing and distinct counts, numeric range and maximum string length.

    The table is unpivoted to one row per cell, so all fields share one scan and one value count aggregation.
    """

    def to_value_struct(field: StructField) -> Column:
        value, null = col(field.name), lit(None)
        text, number = (
            (value, null) if isinstance(field.dataType, StringType) else (null, value)
        )
        return struct(
            text.cast("string").alias("text"),
            nan_to_null(number.cast("double")).alias("number"),
        )

    unpivoted = records.select(
        posexplode(array(*map(to_value_struct, entity.schema))).alias("field", "cell")
    )
    value_counts = unpivoted.groupBy("field", "cell.text", "cell.number").count()
    # Add a zero count per field so that every field appears in the profile even if the table is empty.
    zero_counts = records.sparkSession.range(len(entity.fields), numPartitions=1)
    zero_counts = zero_counts.select(
        col("id").cast("int").alias("field"), lit(0).alias("count")
    )

    is_missing = col("text").isNull() & col("number").isNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(
            _entity_column(entity), get(lit(entity.fields), "field").alias("field_name")
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_missing, col("count"))).alias("n_missing"),
            count_if(~is_missing).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def reconcile_counters(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare each business's and user's declared review count and rating with those computed from rated reviews."""
    declared = union_all(
        df.select(
            *_identity_columns(entity),
            col("review_count").alias("declared_count"),
            nan_to_null(entity.rating).alias("declared_stars"),
        )
        for entity, df in ((BUSINESS, businesses), (USER, users))
    )
    actual = aggregate_stars(
        _unpivot_foreign_keys(filter_rated(reviews)), "entity", "record_id"
    )
    return declared.join(actual, ["entity", "record_id"], "left").select(
        "entity",
        "record_id",
        "declared_count",
        or_zero("reviews").alias("held_count"),
        (col("declared_count") - or_zero("reviews")).alias("count_gap"),
        "declared_stars",
        mean_stars().alias("held_stars"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate key statistics for each entity."""
    dataset = Dataset(spark, data_dir)
    return union_all(audit_keys(dataset.records(entity), entity) for entity in ENTITIES)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the businesses and users that are referenced by reviews but were never received."""
    dataset = Dataset(spark, data_dir)
    return find_orphans(
        dataset.reviews(), dataset.records(BUSINESS), dataset.records(USER)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the three entities."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        profile_fields(dataset.records(entity), entity) for entity in ENTITIES
    )


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the declared counts and ratings of businesses and users against the stored reviews."""
    dataset = Dataset(spark, data_dir)
    return reconcile_counters(dataset.reviews(), dataset.businesses(), dataset.users())
