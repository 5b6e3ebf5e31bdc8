"""Jobs that archive topics and backfill topics, tables and snapshots from the archive."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, USER, Entity
from ratinglake.functions.times import period_conditions, parse_snapshot_label, utc
from ratinglake.operators.changes import apply_changes, capture_changes
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import decode_records, encode_record
from ratinglake.operators.shaping import ShapingRules, transform_records
from ratinglake.plans.exports import rebuild_table_as_of
from ratinglake.plans.ingest import consume, create_lake_consumer
from ratinglake.plans.loads import LOAD_TIME, load_snapshot
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset, record_schema
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import (
    FORMATS,
    MissingSnapshotError,
    SnapshotArchive,
    SnapshotFolder,
)
from ratinglake.sources.tables import KeyedTable, Table, store
from ratinglake.sources.topics import ENVELOPE, POSITION, FolderTopic
from ratinglake.streaming.consumers import REASON, BatchRejectingConsumer
from ratinglake.streaming.live import StreamAppender

YEAR_STARTS = (utc("2022-01-01"), utc("2023-01-01"))


def upsert_in_increments(
    records: DataFrame, entity: Entity, path: str, cutoffs: Sequence[datetime]
) -> KeyedTable:
    """Upsert records into a keyed table in batches, split by arrival time at ``cutoffs``."""
    table = KeyedTable(
        records.sparkSession, path, record_schema(entity), [entity.key], ["seq"]
    )
    for in_period in period_conditions("arrived_at", cutoffs):
        table.upsert(records.where(col(entity.key).isNotNull() & in_period))
    return table


def republish_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the reviews topic with the archived records, in arrival order, and read it back."""
    topic = FolderTopic(spark, Lake.at(spark, root).topic(REVIEW))
    records = Dataset(spark, data_dir).records(REVIEW)
    topic.publish(
        records.select("review_id", encode_record(REVIEW.fields), "seq").toDF(
            "key", "payload", "sequence"
        )
    )
    return decode_records(topic.read(), "payload", REVIEW.schema).select(
        "topic_offset", *REVIEW.fields
    )


def archive_review_topic(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Archive every message delivered on the reviews topic to a table that outlives the topic's retention period."""
    appender = StreamAppender(
        spark, Lake.at(spark, root).stream("review_archive"), ENVELOPE
    )
    archived = appender.run(Dataset(spark, data_dir).message_stream(REVIEW), interval)
    return archived.select(
        *POSITION, "sent_at", "batch_id", length("payload").alias("payload_bytes")
    )


def log_business_rows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a transformed row for each valid business message, keeping every version of each business."""

    def transform_messages(messages: DataFrame) -> DataFrame:
        transformed = transform_records(
            decode_records(messages, "payload", BUSINESS.schema), BUSINESS, rules
        )
        return transformed.select(
            *POSITION, "business_id", "state", "stars", "category"
        )

    dataset = Dataset(spark, data_dir)
    rules = ShapingRules(state_names=dataset.state_names())
    schema = transform_messages(dataset.messages(BUSINESS)).schema
    appender = StreamAppender(
        spark, Lake.at(spark, root).stream("business_log"), schema, transform_messages
    )
    return appender.run(dataset.message_stream(BUSINESS), interval).distinct()


def quarantined_user_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Consume user messages, rejecting batches with duplicates, and return the quarantined messages with reasons."""
    lake = Lake.at(spark, root)
    consumer = create_lake_consumer(lake, USER, kind=BatchRejectingConsumer)
    consume(lake, consumer, Dataset(spark, data_dir).message_stream(USER))
    return consumer.quarantine.read().select(*POSITION, "batch_id", REASON)


def backfill_review_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill a keyed review table from the archive in yearly batches and return its rows."""
    path = Lake.at(spark, root).table(f"backfilled/{REVIEW.table}")
    table = upsert_in_increments(
        Dataset(spark, data_dir).records(REVIEW), REVIEW, path, YEAR_STARTS
    )
    return table.read().select(*REVIEW.fields)


def compacted_user_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill a keyed user table from the archive, compact it and return its rows."""
    path = Lake.at(spark, root).table(f"backfilled/{USER.table}")
    table = upsert_in_increments(
        Dataset(spark, data_dir).records(USER), USER, path, YEAR_STARTS
    )
    table.compact()
    return table.read().select(*USER.fields)


def export_businesses_in_all_formats(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    taken_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Export business_table as JSON, Parquet and CSV, and read each snapshot back."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)
    businesses = rebuild_table_as_of(
        transform_records(
            dataset.records(BUSINESS), BUSINESS, ShapingRules(state_names={})
        ),
        BUSINESS,
        taken_at,
    )

    def export_and_read(file_format: str) -> DataFrame:
        snapshots = SnapshotFolder(
            spark,
            lake.snapshots(BUSINESS, file_format),
            BUSINESS.stored_schema,
            file_format,
        )
        snapshots.export(businesses, taken_at)
        return snapshots.latest(taken_at).rows.select(
            lit(file_format).alias("format"), "*"
        )

    return union_all(parallel_map(spark, export_and_read, FORMATS))


def entries_at_load_time(
    spark: SparkSession, data_dir: str, as_of: datetime = LOAD_TIME
) -> DataFrame:
    """Return the entries of each table's latest snapshot at load time ``as_of``."""
    entries = Dataset(spark, data_dir).snapshot_entries()
    latest_snapshots = [entries.limit(0)]
    for entity in ENTITIES:
        with suppress(MissingSnapshotError):
            df = SnapshotArchive(entries, entity).latest(as_of).entries
            latest_snapshots.append(
                df.withColumns(
                    {"source_table": lit(entity.table), "item_key": col(entity.key)}
                )
            )
    return union_all(
        df.select("source_table", "snapshot_label", "item_key", "item")
        for df in latest_snapshots
    )


def append_review_snapshots(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append every review snapshot, oldest first, to the history table review_dest."""
    lake = Lake.at(spark, root)
    archive = SnapshotArchive(Dataset(spark, data_dir).snapshot_entries(), REVIEW)
    target = Table(spark, lake.warehouse("review_dest"), REVIEW.stored_schema)
    for label in archive.labels():
        load_snapshot(
            archive,
            target,
            parse_snapshot_label(label),
            lake.quarantine("review_items"),
            append=True,
        )
    return target.read()


def business_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = YEAR_STARTS[-1],
) -> DataFrame:
    """Capture and store business changes relative to the state at ``since``, and return the changed fields."""
    return _capture_business_changes(spark, data_dir, root, since)[1].select(
        "business_id", "op", "changed_fields"
    )


def roll_businesses_forward(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = YEAR_STARTS[-1],
) -> DataFrame:
    """Apply captured changes to the business snapshot at ``since`` to bring it up to date."""
    return apply_changes(
        *_capture_business_changes(spark, data_dir, root, since), [BUSINESS.key]
    )


def _capture_business_changes(
    spark: SparkSession, data_dir: str, root: str | None, since: datetime
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    baseline = rebuild_table_as_of(dataset.records(BUSINESS), BUSINESS, since).select(
        *BUSINESS.fields
    )
    changes = capture_changes(
        baseline, dataset.businesses().select(*BUSINESS.fields), [BUSINESS.key]
    )
    return baseline, store(changes, Lake.at(spark, root).table("business_changes"))
