"""Streaming ingestion from the archived topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag
from pyspark.sql.streaming import StreamingQuery

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, USER, Entity
from ratinglake.functions.times import period_conditions, utc
from ratinglake.operators.frames import count_rows
from ratinglake.operators.shaping import ShapingRules
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.topics import FolderTopic, Topic
from ratinglake.streaming.consumers import BatchRejectingConsumer, Consumer
from ratinglake.streaming.runner import await_all

RESTART_TEST_TIMES = (utc("2024-01-08"),)


def create_lake_consumer(
    lake: Lake,
    entity: Entity,
    rules: ShapingRules = ShapingRules(),
    kind: type[Consumer] = Consumer,
    with_receipts: bool = False,
) -> Consumer:
    """Create a consumer that writes to the entity's default paths in ``lake``."""
    receipts_path = lake.table(f"{entity.name}_receipts") if with_receipts else None
    quarantine_path = lake.quarantine(f"{entity.name}_messages")
    return kind(
        lake.spark,
        entity,
        lake.table(entity.table),
        quarantine_path,
        rules,
        receipts_path,
    )


def consume(lake: Lake, consumer: Consumer, messages: DataFrame) -> DataFrame:
    """Run a consumer until it has processed all available messages, and return its table."""
    await_all(consumer.start(messages, lake.checkpoint(consumer.entity.table)))
    return consumer.table.current()


def start_consumers(
    lake: Lake, topics: Mapping[Consumer, Topic], interval: str | None = None
) -> list[StreamingQuery]:
    """Start the consumers concurrently, each with its own topic and checkpoint."""
    return [
        consumer.start(
            topic.subscribe(), lake.checkpoint(consumer.entity.table), interval
        )
        for consumer, topic in topics.items()
    ]


def business_stream_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest businesses that have a location into business_table, with their state name and first category."""
    data = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)
    consumer = create_lake_consumer(
        lake, BUSINESS, ShapingRules(state_names=data.state_names())
    )
    return consume(lake, consumer, data.message_stream(BUSINESS))


def review_stream_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the latest message for each review into review_table, without cleaning."""
    lake = Lake.at(spark, root)
    return consume(
        lake,
        create_lake_consumer(lake, REVIEW),
        Dataset(spark, data_dir).message_stream(REVIEW),
    )


def user_stream_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest users into user_table, rejecting any delivery batch that contains a duplicate user."""
    lake = Lake.at(spark, root)
    consumer = create_lake_consumer(lake, USER, kind=BatchRejectingConsumer)
    return consume(lake, consumer, Dataset(spark, data_dir).message_stream(USER))


def user_stream_keep_latest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest users into user_table without rejecting batches, counting only valid friend entries."""
    lake = Lake.at(spark, root)
    consumer = create_lake_consumer(lake, USER, ShapingRules(raw_friend_tokens=False))
    return consume(lake, consumer, Dataset(spark, data_dir).message_stream(USER))


def all_topics_ingest_restart(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pauses: Sequence[datetime] = RESTART_TEST_TIMES,
) -> DataFrame:
    """Test checkpoint recovery by replaying the three topics in stages and counting what each run consumed.

    The consumers are stopped at each of ``pauses`` and at the end of the archive, then restarted once
    more with no new messages. Returns, per run and topic, the number of messages read and quarantined in
    that run and the table's row count after it.
    """
    data = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)
    consumers = [
        create_lake_consumer(lake, entity, with_receipts=True) for entity in ENTITIES
    ]
    topics = {
        consumer: FolderTopic(spark, lake.topic(consumer.entity))
        for consumer in consumers
    }

    def replay_stage(in_stage: Column) -> None:
        parallel_map(
            spark,
            lambda c: topics[c].replay(data.messages(c.entity).where(in_stage)),
            consumers,
        )

    run_outputs = {}
    for run_no, in_stage in enumerate(
        [*period_conditions("sent_at", pauses), None], start=1
    ):
        if in_stage is not None:
            replay_stage(in_stage)
        await_all(*start_consumers(lake, topics))
        for consumer in consumers:
            run_outputs[run_no, consumer.entity.topic] = {
                "messages_read": consumer.receipts.read(),
                "quarantined": consumer.quarantine.read(),
                "table_rows": consumer.table.read(),
            }
    window = Window.partitionBy("topic").orderBy("run_no")
    deltas = {
        name: col(name) - lag(name, default=0).over(window)
        for name in ("messages_read", "quarantined")
    }
    return count_rows(run_outputs, ["run_no", "topic"]).withColumns(deltas)
