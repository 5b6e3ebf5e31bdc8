"""Topics backed by Kafka or by a folder. Both return messages with the same envelope schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, pmod
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from ratinglake.functions.times import as_utc, timestamp_literal
from ratinglake.sources.folders import exists, is_file, make_folder

ENVELOPE = StructType(
    [
        StructField("topic_offset", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("sent_at", TimestampType()),
        StructField("batch_id", LongType()),
        StructField("payload", BinaryType()),
    ]
)

# Rows with the same partition and offset are duplicate deliveries of one message.
POSITION = ("topic_partition", "topic_offset")
# Sort key that orders messages for the same record from oldest to newest.
MESSAGE_ORDER = ("sent_at", *POSITION)

BATCH_BYTES_SETTING = "spark.ratinglake.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 500 * 2**30


def batch_size_limit(spark: SparkSession) -> dict[str, str]:
    """Return the file stream option that splits a backlog into separately cached and committed micro-batches."""
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
    }


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, or stream a single file."""
    if is_file(spark, path):
        # The file stream source rejects a file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. ``options``, such as ``maxFilesPerTrigger``, are passed to the file stream."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 64

    def publish(self, messages: DataFrame) -> None:
        """Append ``(key, payload, sequence)`` rows as one delivery batch.

        Messages with the same key go to the same partition. Offsets follow the unique ``sequence``,
        including its gaps, and are greater than all existing offsets.
        """
        offset_shift, batch_id = 0, 0
        if exists(self.spark, self.path):
            last_offset, last_batch_id = (
                self.read().agg(F.max("topic_offset"), F.max("batch_id")).first()
            )
            if last_offset is not None:
                offset_shift = (
                    last_offset + 1 - (messages.agg(F.min("sequence")).first()[0] or 0)
                )
                batch_id = last_batch_id + 1
        enveloped = messages.select(
            (col("sequence").cast("bigint") + offset_shift).alias("topic_offset"),
            pmod(F.hash("key"), lit(self.partitions)).alias("topic_partition"),
            current_timestamp().alias("sent_at"),
            lit(batch_id).alias("batch_id"),
            "payload",
        )
        self.replay(enveloped)

    def replay(self, messages: DataFrame) -> None:
        """Append messages that already have the envelope schema, such as archived messages."""
        messages.to(ENVELOPE).write.mode("append").parquet(self.path)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the currently available messages, optionally only those sent at or after ``since``."""
        messages = self.spark.read.schema(ENVELOPE).parquet(self.path)
        return (
            messages
            if since is None
            else messages.where(col("sent_at") >= timestamp_literal(since))
        )

    def subscribe(self) -> DataFrame:
        """Stream all existing and future messages. A consumer may start before the producer."""
        if not exists(self.spark, self.path):
            make_folder(self.spark, self.path)
        limit_options = (
            {} if "maxFilesPerTrigger" in self.options else batch_size_limit(self.spark)
        )
        return stream_parquet(
            self.spark, self.path, ENVELOPE, {**limit_options, **self.options}
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, which must be on the classpath.

    A new stream starts at the earliest offset and fails on data loss. ``options`` are passed to the
    connector and can override both (``startingOffsets``, ``failOnDataLoss``) or set ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        """Publish ``(key, payload, sequence)`` rows, preserving ``sequence`` order within each key."""
        to_kafka_rows(messages).write.format("kafka").options(
            **self.settings(topic=self.name)
        ).save()

    def read(self, since: datetime | None = None) -> DataFrame:
        start_options = {}
        if since is not None:
            millis = int(as_utc(since).timestamp() * 1000)
            start_options = {
                "startingTimestamp": str(millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        settings = self.settings(subscribe=self.name, **start_options)
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**settings).load()
        )

    def subscribe(self) -> DataFrame:
        settings = self.settings(
            subscribe=self.name, startingOffsets="earliest", failOnDataLoss="true"
        )
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**settings).load()
        )

    def settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink's schema.

    Kafka guarantees ordering only per producer and partition, so each key is sent by a single task. Messages
    with a null key need no ordering and are distributed across all tasks.
    """
    partition_key = coalesce(col("key").cast("string"), col("sequence").cast("string"))
    ordered = messages.repartition(partition_key).sortWithinPartitions("sequence")
    return ordered.select(col("key").cast("string"), col("payload").alias("value"))


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the envelope schema. Kafka has no delivery batches, so ``batch_id`` is null."""
    return rows.select(
        col("offset").alias("topic_offset"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("sent_at"),
        lit(None).cast("bigint").alias("batch_id"),
        col("value").alias("payload"),
    )


def open_topic(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for other locations."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), options or {})
    return FolderTopic(spark, location, options or {})
