"""Change data capture: diffing snapshots and merging the change feed into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    count,
    datediff,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from ratinglake.functions.times import parse_label, utc_date
from ratinglake.operators.changes import UPDATE, classify_change
from ratinglake.operators.skew import skew_join
from ratinglake.operators.typed_json import with_attributes
from ratinglake.scratch import materialize
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable, Table

SNAPSHOT = ["source_table", "snapshot_label"]
FEED_EVENTS = ("INSERT", "MODIFY", "REMOVE")
ITEM_TABLE_SCHEMA = (
    "source_table string, item_key string, item string, last_change_seq bigint"
)


def catalog_snapshots(entries: DataFrame) -> DataFrame:
    """Return each snapshot's entry count, validity period and number of days missed since the previous one.

    Snapshots whose label isn't a valid timestamp are listed but excluded from the ordering.
    """
    taken_at = col("taken_at")
    has_timestamp = taken_at.isNotNull()
    window = Window.partitionBy("source_table", has_timestamp).orderBy("taken_at")
    days_since_previous = datediff(
        utc_date(taken_at), utc_date(lag(taken_at).over(window))
    )
    return (
        entries.groupBy(*SNAPSHOT)
        .agg(count("*").alias("entries"))
        .withColumn("taken_at", parse_label(col("snapshot_label")))
        .select(
            *SNAPSHOT,
            "taken_at",
            lead(taken_at).over(window).alias("superseded_at"),
            "entries",
            when(has_timestamp, col("entries") - lag("entries").over(window)).alias(
                "entry_change"
            ),
            when(days_since_previous == 0, 0)
            .otherwise(days_since_previous - 1)
            .alias("missed_days"),
        )
    )


def diff_snapshots(entries: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of each table.

    Items are compared by attribute value, ignoring attribute order, JSON whitespace and the difference
    between null and missing attributes. All snapshot pairs are compared in a single shuffle.
    """
    window = Window.partitionBy("source_table").orderBy("snapshot_label")
    adjacent_snapshots = materialize(
        entries.select(*SNAPSHOT)
        .distinct()
        .withColumn("has_previous", row_number().over(window) > 1)
        .withColumn("next_label", lead("snapshot_label").over(window))
    )
    # Each entry is the new value in its own snapshot's diff and the old value in the next snapshot's diff.
    diff_labels = array(when(col("has_previous"), col("snapshot_label")), "next_label")
    changed_pairs = (
        skew_join(entries, adjacent_snapshots, SNAPSHOT, ["item_key"], "inner")
        .select(
            "source_table",
            "item_key",
            "item",
            posexplode(diff_labels).alias("side", "snapshot_label"),
        )
        .where(col("snapshot_label").isNotNull())
        .groupBy(*SNAPSHOT, "item_key")
        .agg(
            F.max(when(col("side") == 1, col("item"))).alias("old_item"),
            F.max(when(col("side") == 0, col("item"))).alias("new_item"),
        )
        .where(~col("old_item").eqNullSafe(col("new_item")))
    )
    changed_fields = concat(array_except("old", "new"), array_except("new", "old"))[
        "key"
    ]
    is_update = col("op") == UPDATE
    return (
        with_attributes(
            with_attributes(changed_pairs, "old_item", "old"), "new_item", "new"
        )
        .withColumn("op", classify_change(col("old_item"), col("new_item")))
        .withColumn("names", sort_array(array_distinct(changed_fields)))
        .where(~is_update | (array_size("names") > 0))
        .withColumn("changed_fields", when(is_update, array_join("names", ",")))
        .select(*SNAPSHOT, "item_key", "op", "changed_fields", "old_item", "new_item")
    )


def get_latest_snapshot_items(entries: DataFrame) -> DataFrame:
    """Return the entries of each table's latest snapshot."""
    latest_labels = materialize(
        entries.groupBy("source_table").agg(
            F.max("snapshot_label").alias("snapshot_label")
        )
    )
    return skew_join(entries, latest_labels, SNAPSHOT, ["item_key"], "left_semi")


def open_item_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the replica of the keyed tables that is maintained from the change feed.

    The highest ``last_change_seq`` takes precedence and deletes leave tombstones, so applying changes is
    idempotent and order-independent.
    """
    return KeyedTable(
        spark,
        path,
        ITEM_TABLE_SCHEMA,
        ["source_table", "item_key"],
        ["last_change_seq"],
    )


def apply_change_feed(table: KeyedTable, feed: DataFrame) -> None:
    """Merge a change feed's inserts, updates and deletes into a table returned by ``open_item_table``."""
    changes = feed.where(col("event_name").isin(*FEED_EVENTS))
    changes = changes.withColumnsRenamed(
        {"new_item": "item", "change_seq": "last_change_seq"}
    )
    table.upsert(changes, delete_if=col("event_name") == "REMOVE")


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot with its entry count, validity period and the export days missed before it."""
    return catalog_snapshots(Dataset(spark, data_dir).snapshot_entries())


def snapshot_change_capture(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the changes between consecutive snapshots, partitioned by table and snapshot."""
    changes = diff_snapshots(Dataset(spark, data_dir).snapshot_entries())
    # Partition paths don't distinguish empty strings from nulls, so keep the original columns in the data files.
    output_df = changes.withColumns(
        {"table": col("source_table"), "snapshot": col("snapshot_label")}
    )
    path = Lake.at(spark, root).table("snapshot_changes")
    table = Table(spark, path, output_df.schema, partition_by=["table", "snapshot"])
    table.replace(output_df)
    return table.read().select(*changes.columns)


def change_feed_apply(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Bootstrap each table from its latest snapshot and merge the change feed into it, including deletes."""
    dataset = Dataset(spark, data_dir)
    table = open_item_table(spark, Lake.at(spark, root).table("items"))
    if not table.is_written():
        table.replace(
            get_latest_snapshot_items(dataset.snapshot_entries()).withColumn(
                "last_change_seq", lit(None).cast("bigint")
            )
        )
    apply_change_feed(table, dataset.table_changes())
    return table.read()
