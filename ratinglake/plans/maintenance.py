"""Rebuild, merge and restore jobs for the keyed tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, struct, when

from ratinglake.entities import BUSINESS, REVIEW, Entity
from ratinglake.functions.text import category_list
from ratinglake.functions.times import timestamp_literal, parse_snapshot_label, utc
from ratinglake.operators.dedup import get_current_records
from ratinglake.operators.json_records import decode_records
from ratinglake.operators.shaping import ShapingRules, transform_records
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.entity_tables import EntityTable
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import (
    MissingSnapshotError,
    SnapshotArchive,
    SnapshotSource,
)
from ratinglake.sources.tables import KeyedTable, store
from ratinglake.sources.topics import MESSAGE_ORDER, FolderTopic, Topic

MERGE_CUTOFF = utc("2023-12-01")


def rebuild_businesses(
    records: DataFrame, state_names: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Return each business's latest version that has a location, with its full category list, if any."""
    transformed = transform_records(
        records, BUSINESS, ShapingRules(state_names, require_category=False)
    )
    return get_current_records(transformed, BUSINESS.key).select(
        *BUSINESS.stored_schema.names,
        "categories",
        coalesce(array_size(category_list("categories")), lit(0)).alias(
            "category_count"
        ),
    )


def merge_records(table: KeyedTable, records: DataFrame, entity: Entity) -> DataFrame:
    """Upsert the latest of ``records`` per key, and return the table with the ``outcome`` for each key.

    The outcome is ``inserted``, ``updated``, ``unchanged`` (identical values) or ``untouched`` (not in ``records``).
    """
    key, *value_columns = entity.fields
    batch_id = table.next_batch()
    table.upsert(get_current_records(records, key), batch_id)

    existing = table.read(before=batch_id).select(
        key, struct(*value_columns).alias("old")
    )
    upserted = table.written_in(batch_id).select(
        key, struct(*value_columns).alias("new")
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
    )
    return (
        existing.join(upserted, key, "full")
        .withColumn("row", coalesce(new, old))
        .select(key, "row.*", outcome.otherwise("updated").alias("outcome"))
    )


def restore_table(
    snapshots: SnapshotSource,
    topic: Topic,
    table: EntityTable,
    rules: ShapingRules = ShapingRules(),
) -> None:
    """Restore ``table`` from its latest snapshot plus later messages, or from all messages if there is no snapshot.

    Snapshot rows have the snapshot's timestamp and no offset, so replayed messages always take precedence. A
    consumer with a new checkpoint can resume from the restored table.
    """
    entity = table.entity
    try:
        snapshot = snapshots.latest()
    except MissingSnapshotError:
        snapshot = None
    taken_at = parse_snapshot_label(snapshot.label) if snapshot else None
    rows = transform_records(
        decode_records(topic.read(since=taken_at), "payload", entity.schema),
        entity,
        rules,
    )
    rows = rows.select(*entity.full_schema.names, *MESSAGE_ORDER)
    if snapshot:
        snapshot_rows = snapshot.salvaged.where(col(entity.key).isNotNull()).withColumn(
            "sent_at", timestamp_literal(taken_at)
        )
        rows = rows.unionByName(snapshot_rows, allowMissingColumns=True)
    table.replace(rows)


def business_table_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild business_table in batch from the archived records."""
    data = Dataset(spark, data_dir)
    rebuilt = rebuild_businesses(data.records(BUSINESS), data.state_names())
    return store(rebuilt, Lake.at(spark, root).table(f"rebuilt/{BUSINESS.table}"))


def review_table_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = MERGE_CUTOFF,
) -> DataFrame:
    """Store the reviews that arrived before ``cutoff``, upsert the rest and report each key's outcome."""
    records = Dataset(spark, data_dir).records(REVIEW)
    table = KeyedTable(
        spark,
        Lake.at(spark, root).table(f"merged/{REVIEW.table}"),
        REVIEW.schema,
        [REVIEW.key],
    )
    is_before_cutoff = col("arrived_at") < timestamp_literal(cutoff)
    if not table.is_written():
        table.replace(get_current_records(records.where(is_before_cutoff), REVIEW.key))
    return merge_records(table, records.where(~is_before_cutoff), REVIEW)


def review_table_restore(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Restore review_table from its latest snapshot and a topic replay, with each row's source in ``origin``."""
    data = Dataset(spark, data_dir)
    table = EntityTable(spark, Lake.at(spark, root).table(REVIEW.table), REVIEW)
    topic = FolderTopic(spark, data.path("review_messages"))
    restore_table(SnapshotArchive(data.snapshot_entries(), REVIEW), topic, table)
    origin = when(col("topic_offset").isNull(), "snapshot").otherwise("replay")
    return table.read().select(*REVIEW.fields, origin.alias("origin"))
