"""Producers that publish each source file record as a JSON message to the entity's topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ratinglake.entities import BUSINESS, REVIEW, USER, Entity
from ratinglake.functions.times import normalize_timestamp_text
from ratinglake.operators.json_records import decode_records, encode_record
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.files import MALFORMED, PARSED, STATUS, parse_lines
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table
from ratinglake.sources.topics import FolderTopic, Topic

MALFORMED_LINE_SCHEMA = "file_name string, line_id bigint, line string"


def publish_lines(
    lines: DataFrame, entity: Entity, topic: Topic, quarantine_path: str
) -> None:
    """Publish one message per record, keyed by its id, and append malformed lines to ``quarantine_path``.

    Blank lines are skipped. Duplicate lines and null ids are published, as validation is left to consumers.
    """
    records = parse_lines(lines, entity)
    if entity == REVIEW:
        records = records.withColumn("date", normalize_timestamp_text(col("date")))
    is_parsed = col(STATUS) == PARSED
    is_malformed = col(STATUS) == MALFORMED
    results = records.select(
        STATUS,
        "file_name",
        "line_id",
        col(entity.key).alias("key"),
        when(is_parsed, encode_record(entity.fields)).alias("payload"),
        when(is_malformed, col("line")).alias("line"),
    )
    with cached(results):
        Table(lines.sparkSession, quarantine_path, MALFORMED_LINE_SCHEMA).append(
            results.where(is_malformed)
        )
        topic.publish(
            results.where(is_parsed).select(
                "key", "payload", col("line_id").alias("sequence")
            )
        )


def publish_to_lake(lines: DataFrame, entity: Entity, lake: Lake) -> FolderTopic:
    """Publish to the entity's topic folder in ``lake``, and return that topic."""
    topic = FolderTopic(lake.spark, lake.topic(entity))
    publish_lines(lines, entity, topic, lake.quarantine(f"{entity.name}_lines"))
    return topic


def _publish_and_read(
    spark: SparkSession, data_dir: str, entity: Entity, root: str | None
) -> DataFrame:
    topic = publish_to_lake(
        Dataset(spark, data_dir).lines(entity), entity, Lake.at(spark, root)
    )
    return decode_records(topic.read(), "payload", entity.schema).select(*entity.fields)


def business_file_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the business CSV records and return the topic's decoded records."""
    return _publish_and_read(spark, data_dir, BUSINESS, root)


def review_file_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the review JSON lines with normalized dates and return the topic's decoded records."""
    return _publish_and_read(spark, data_dir, REVIEW, root)


def user_file_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the user CSV records and return the topic's decoded records."""
    return _publish_and_read(spark, data_dir, USER, root)
