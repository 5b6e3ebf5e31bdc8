"""Individual pipeline steps, each run in isolation against a data directory.

Use these to inspect the output of a single step when debugging a row in a keyed table or the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, USER
from ratinglake.functions.text import FRIEND_SEPARATOR, friends_count, split_list
from ratinglake.functions.times import snapshot_label
from ratinglake.operators.cleaning import REJECT_REASON, clean_rows
from ratinglake.operators.dedup import count_duplicates, latest_per_key
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import IS_OBJECT, decode_records, encode_record
from ratinglake.operators.shaping import (
    explode_categories,
    filter_geolocated,
    transform_records,
    with_decimals,
    with_state_names,
)
from ratinglake.operators.typed_json import decode_items, encode_item
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.topics import POSITION


def encoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each review record as a JSON message."""
    message = encode_record(REVIEW.fields).cast("string").alias("message")
    return Dataset(spark, data_dir).records(REVIEW).select("seq", message)


def decoded_business_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivery on the business topic and flag whether its payload is a JSON object."""
    decoded = decode_records(
        Dataset(spark, data_dir).messages(BUSINESS), "payload", BUSINESS.schema
    )
    return decoded.select(*POSITION, IS_OBJECT, *BUSINESS.fields)


def flat_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivery on the reviews topic into columns. Integer fields accept only integer literals."""
    decoded = decode_records(
        Dataset(spark, data_dir).messages(REVIEW),
        "payload",
        REVIEW.schema,
        strict_ints=True,
    )
    return decoded.select(*POSITION, *REVIEW.fields)


def stored_user_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every user record that has an id onto the user_table schema."""
    return transform_records(Dataset(spark, data_dir).records(USER), USER).select(
        "seq", *USER.stored_schema.names
    )


def located_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business records that have a latitude."""
    return filter_geolocated(Dataset(spark, data_dir).records(BUSINESS)).select(
        "seq", "business_id", "latitude"
    )


def listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business record's category list into one row per category."""
    exploded = explode_categories(Dataset(spark, data_dir).records(BUSINESS))
    return exploded.select("seq", "business_id", "list_position", "category")


def friend_list_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each user record's friend list into one row per untrimmed token."""
    tokens = posexplode(split_list("friends", FRIEND_SEPARATOR)).alias(
        "list_position", "piece"
    )
    return Dataset(spark, data_dir).records(USER).select("seq", tokens)


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the friends in each user record, both with and without blanks and placeholders."""
    counts = friends_count("friends").alias("friends_count"), friends_count(
        "friends", True
    ).alias("raw_count")
    return Dataset(spark, data_dir).records(USER).select("seq", "user_id", *counts)


def business_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each business record's coordinates and stars to the decimal types of business_table."""
    converted = with_decimals(Dataset(spark, data_dir).records(BUSINESS), BUSINESS)
    return converted.select("seq", "latitude", "longitude", "stars")


def named_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business record's state code and the state name stored for it."""
    dataset = Dataset(spark, data_dir)
    enriched = with_state_names(
        dataset.records(BUSINESS).withColumn("code", col("state")),
        dataset.state_names(),
    )
    return enriched.select("seq", "code", "state").toDF("seq", "state", "name")


def latest_business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each business id. Null ids are treated as a single key."""
    latest = latest_per_key(
        Dataset(spark, data_dir).records(BUSINESS), ["business_id"], ["seq"]
    )
    return latest.select("business_id", "seq", "name")


def repeated_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user records and their distinct ids."""
    return count_duplicates(Dataset(spark, data_dir).records(USER), USER.key)


def change_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each change event's timestamp as a snapshot label, so it can be ordered relative to snapshots."""
    label = snapshot_label(col("changed_at")).alias("label")
    return (
        Dataset(spark, data_dir)
        .table_changes()
        .select("change_seq", "source_table", label)
    )


def review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each current review as the typed-attribute item used in exports."""
    return (
        Dataset(spark, data_dir)
        .reviews()
        .select("review_id", encode_item(REVIEW.schema).alias("item"))
    )


def changed_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event in the business_table change feed into a typed row."""
    changes = (
        Dataset(spark, data_dir)
        .table_changes()
        .where(col("source_table") == BUSINESS.table)
    )
    decoded = decode_items(changes, "new_item", BUSINESS.stored_schema)
    return decoded.select("change_seq", "event_name", *BUSINESS.stored_schema.names)


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that daily cleaning accepts and rejects, by entity and reject reason."""
    dataset = Dataset(spark, data_dir)
    outcomes = union_all(
        clean_rows(dataset.records(entity), entity).select(
            lit(entity.name).alias("entity"), REJECT_REASON
        )
        for entity in ENTITIES
    )
    return outcomes.groupBy("entity", REJECT_REASON).agg(count("*").alias("records"))
