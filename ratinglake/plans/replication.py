"""Ingestion with change data capture (CDC), and replication of each table from its change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, struct, when

from ratinglake.entities import ENTITIES, Entity
from ratinglake.functions.times import period_conditions, utc
from ratinglake.operators.changes import differing_fields
from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.frames import union_all
from ratinglake.operators.shaping import ShapingRules
from ratinglake.operators.typed_json import decode_items
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.topics import FolderTopic
from ratinglake.streaming.replication import CapturingConsumer, Replica
from ratinglake.streaming.runner import await_all

REPLICATION_PAUSES = (utc("2024-01-05"), utc("2024-01-10"))


def replicate(
    consumer: CapturingConsumer, messages: DataFrame, checkpoint: str, replica: Replica
) -> None:
    """Consume the available messages, apply the change feed to the replica, and verify it matches the source."""
    await_all(consumer.start(messages, checkpoint))
    replica.catch_up(consumer.feed.read(), consumer.last_change_seq())
    replica.verify(consumer.table)


def compute_net_changes(
    feed: DataFrame, entity: Entity, run_starts: Sequence[int]
) -> DataFrame:
    """Compute the net changes per run from a table's change feed and the first ``change_seq`` of each run."""
    run_no = sum((col("change_seq") >= start).cast("int") for start in run_starts)
    # The first category is derived from the category list, so it isn't reported as a separate change.
    fields = [field for field in entity.full_schema[1:] if field.name != "category"]
    field_names = [field.name for field in fields]
    old, new = col("old"), col("new")
    events = decode_items(feed, "new_item", fields).select(
        "source_table",
        "item_key",
        "change_seq",
        run_no.alias("run_no"),
        struct(*field_names).alias("new"),
    )
    # Both windows share this shuffle and one sort. There is no skew, as a key has at most one event per micro-batch.
    return (
        latest_per_key(
            events.repartition("item_key"), ["item_key", "run_no"], ["change_seq"]
        )
        .withColumn(
            "old", lag(new).over(Window.partitionBy("item_key").orderBy("run_no"))
        )
        .where(~old.eqNullSafe(new))
        .select(
            "run_no",
            "source_table",
            "item_key",
            when(old.isNull(), "INSERT").otherwise("MODIFY").alias("event_name"),
            when(old.isNotNull(), differing_fields(old, new, field_names)).alias(
                "changed_fields"
            ),
        )
    )


def live_table_replication(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    pauses: Sequence[datetime] = REPLICATION_PAUSES,
) -> DataFrame:
    """Replay the topics in runs, replicate each keyed table from its change feed, and list each run's net changes."""
    data = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)
    rules = ShapingRules(data.state_names(), raw_friend_tokens=False)

    def replicate_entity(entity: Entity) -> DataFrame:
        topic = FolderTopic(spark, lake.topic(entity))
        replica = Replica(spark, lake.replica(entity), entity)
        quarantine_path = lake.quarantine(f"{entity.name}_messages")
        consumer = CapturingConsumer(
            spark,
            entity,
            lake.table(entity.table),
            quarantine_path,
            lake.feed(entity),
            rules,
        )
        run_starts = []
        for in_run in period_conditions("sent_at", pauses):
            run_starts.append(consumer.table.next_batch())
            topic.replay(data.messages(entity).where(in_run))
            replicate(
                consumer, topic.subscribe(), lake.checkpoint(entity.table), replica
            )
        return compute_net_changes(consumer.feed.read(), entity, run_starts)

    return union_all(parallel_map(spark, replicate_entity, ENTITIES))
