"""Hourly topic health metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ratinglake.entities import ENTITIES
from ratinglake.functions.numbers import or_zero
from ratinglake.functions.times import utc_hour
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import IS_OBJECT, decode_records
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table, AggregateTable
from ratinglake.sources.topics import POSITION
from ratinglake.streaming.live import StreamingReport

METRICS = {
    "deliveries": F.sum,
    "messages": F.sum,
    "payload_bytes": F.sum,
    "max_payload_bytes": F.max,
    "undecodable": F.sum,
}


class TopicHealth(StreamingReport):
    """Tracks traffic, redeliveries and undecodable messages per topic and ``sent_at`` hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        offset_schema = (
            "topic string, hour bigint, topic_partition int, topic_offset bigint"
        )
        self.seen = Table(spark, f"{path}/seen", offset_schema)
        metrics_schema = ", ".join(
            [
                "topic string",
                "hour_start timestamp",
                *(f"{name} bigint" for name in METRICS),
            ]
        )
        self.hours = AggregateTable(spark, f"{path}/hours", metrics_schema, METRICS)
        super().__init__(path, self.seen, self.hours)

    @staticmethod
    def combine(topics: Mapping[str, DataFrame]) -> DataFrame:
        """Union the message streams into the report's input stream, tagging each row with its topic name."""
        return union_all(
            messages.withColumn("topic", lit(name)) for name, messages in topics.items()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_records(stream, "payload", []).select(
            "topic",
            unix_seconds(utc_hour("sent_at")).alias("hour"),
            *POSITION,
            or_zero(length("payload")).alias("bytes"),
            IS_OBJECT,
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        # Redeliveries keep the original timestamp, so Parquet predicate pushdown can skip offsets from other hours.
        in_range = col("hour").between(
            *batch_df.agg(F.min("hour"), F.max("hour")).first()
        )
        seen_offsets = (
            self.seen.read(before=batch_id)
            .where(in_range)
            .withColumn("seen", lit(True))
        )
        is_new = col("seen").isNull()
        messages = (
            batch_df.groupBy(*batch_df.columns)
            .count()
            .join(seen_offsets, self.seen.schema.names, "left")
        )
        with cached(messages):
            metric_cols = {
                "hour_start": timestamp_seconds("hour"),
                "deliveries": col("count"),
                "messages": is_new.cast("int"),
                "payload_bytes": when(is_new, col("bytes")).otherwise(0),
                "max_payload_bytes": col("bytes"),
                "undecodable": (is_new & ~col(IS_OBJECT)).cast("int"),
            }
            self.hours.append(messages.withColumns(metric_cols), batch_id)
            self.seen.append(messages.where(is_new), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


def stream_topic_health(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor hourly traffic, redeliveries and undecodable messages for the three topics."""
    dataset = Dataset(spark, data_dir)
    messages = TopicHealth.combine(
        {entity.topic: dataset.message_stream(entity) for entity in ENTITIES}
    )
    return TopicHealth(spark, Lake.at(spark, root).stream("topic_health")).run(
        messages, interval
    )
