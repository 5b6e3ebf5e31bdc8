"""Erasure of deleted users and their reviews from the stored snapshots and the change feed.

A user is erased if their latest change is a delete, and a review if any of its versions references such a user.
Only their delete events stay in the feed, as tombstones without an item, so consumers still drop those keys.

Erased rows are hidden from readers immediately, but no files are deleted here. The old files remain in the folders
listed by ``Erasure.superseded_folders``, and erasure is complete only after a retention job has expired them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    schema_of_variant,
    when,
)

from ratinglake.entities import REVIEW, USER
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import with_json_object
from ratinglake.operators.skew import skew_join
from ratinglake.plans.change_capture import FEED_EVENTS, SNAPSHOT
from ratinglake.scratch import materialize, scratch_scope
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import CHANGE_SCHEMA, ENTRY_SCHEMA, Dataset
from ratinglake.sources.folders import list_child_names
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table

DELETION_SCHEMA = "run bigint, store string, source_table string, snapshot_label string, deleted_rows bigint, blanked_rows bigint"
_PENDING_SCHEMA = "source_table string, item_key string, through_seq bigint"
_ITEM_KEYS = ["source_table", "item_key"]


@dataclass(frozen=True)
class SnapshotStore:
    """Stores each archived snapshot as its own table, so it can be replaced independently and atomically."""

    spark: SparkSession
    path: str

    def table(self, source_table: str, label: str) -> Table:
        # Labels are arbitrary strings, so use a hash as the folder name.
        digest = sha256(json.dumps([source_table, label]).encode()).hexdigest()[:32]
        return Table(self.spark, f"{self.path}/{digest}", ENTRY_SCHEMA)

    def tables(self) -> list[Table]:
        return [
            Table(self.spark, f"{self.path}/{name}", ENTRY_SCHEMA)
            for name in list_child_names(self.spark, self.path)
        ]

    def add(self, entries: DataFrame) -> None:
        """Write the snapshots in ``entries``, skipping any that already exist."""

        def write_if_missing(snapshot: Row) -> None:
            table = self.table(*snapshot)
            if not table.is_written():
                table_entries = entries.where(
                    col("source_table") == snapshot.source_table
                )
                table.replace(
                    table_entries.where(
                        col("snapshot_label") == snapshot.snapshot_label
                    )
                )

        parallel_map(
            self.spark, write_if_missing, entries.select(*SNAPSHOT).distinct().collect()
        )

    def read(self) -> DataFrame:
        """Return the entries of all snapshots."""
        tables = self.tables() or [Table(self.spark, self.path, ENTRY_SCHEMA)]
        return union_all(table.read() for table in tables)


def find_items_to_erase(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(source_table, item_key)`` for users whose latest change is a delete, and for all their reviews."""
    user_changes = changes.where(
        (col("source_table") == USER.table) & col("event_name").isin(*FEED_EVENTS)
    )
    is_deleted = F.max("change_seq") == F.max(when(_is_removal(), col("change_seq")))
    deleted_users = materialize(
        user_changes.groupBy(*_ITEM_KEYS)
        .agg(is_deleted.alias("is_gone"))
        .where("is_gone")
        .select(*_ITEM_KEYS)
    )

    versions = entries.select(*_ITEM_KEYS, "item").union(
        changes.select(*_ITEM_KEYS, "new_item")
    )
    review_versions = versions.where(col("source_table") == REVIEW.table)
    parsed = with_json_object(
        review_versions, "item", "attributes", {"user_id": "struct<S: variant>"}
    )
    user_id = col("attributes.user_id.S")
    review_authors = parsed.where(schema_of_variant(user_id) == "STRING").withColumn(
        "user_id", user_id.cast("string")
    )
    deleted_user_ids = deleted_users.select(col("item_key").alias("user_id"))
    reviews = skew_join(
        review_authors.select(*_ITEM_KEYS, "user_id").distinct(),
        deleted_user_ids,
        ["user_id"],
        _ITEM_KEYS,
        "left_semi",
    )
    return deleted_users.union(reviews.select(*_ITEM_KEYS).distinct())


class Erasure:
    """Erases deleted users' data from the ``SnapshotStore`` at ``snapshots`` and the change feed table at ``feed``.

    The ``deletions`` audit table under ``outcomes`` counts the rows each run erased from each snapshot and the feed.
    """

    def __init__(
        self, spark: SparkSession, snapshots: str, feed: str, outcomes: str
    ) -> None:
        self.spark = spark
        self.snapshots = SnapshotStore(spark, snapshots)
        self.feed = Table(spark, feed, CHANGE_SCHEMA)
        self.deletions = Table(spark, f"{outcomes}/deletions", DELETION_SCHEMA)
        self._pending = Table(spark, f"{outcomes}/pending", _PENDING_SCHEMA)

    def run(self) -> None:
        """Resume any interrupted run, then erase all currently deleted users. A rerun rewrites no data.

        The keys are persisted first, because rewriting a snapshot may remove the only record of a review's author.
        """
        if not self.feed.is_written():
            raise FileNotFoundError(
                f"No change feed has been written to {self.feed.path}."
            )
        with scratch_scope():
            if not self._pending.read().isEmpty():
                self._erase_pending()
            changes = self.feed.read()
            max_seq = lit(changes.agg(F.max("change_seq")).first()[0])
            self._pending.replace(
                find_items_to_erase(self.snapshots.read(), changes).withColumn(
                    "through_seq", max_seq
                )
            )
            self._erase_pending()

    def remaining(self) -> DataFrame:
        """Return the remaining snapshot entries and change events, with ``store`` set to ``snapshot`` or ``feed``."""
        entries = self.snapshots.read().withColumn("store", lit("snapshot"))
        changes = (
            self.feed.read()
            .withColumnRenamed("new_item", "item")
            .withColumn("store", lit("feed"))
        )
        combined = entries.unionByName(changes, allowMissingColumns=True)
        return combined.select(
            "store", *_ITEM_KEYS, "snapshot_label", "change_seq", "event_name", "item"
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that readers no longer use and that may still contain erased rows."""
        tables = [*self.snapshots.tables(), self.feed, self._pending]
        return [folder for table in tables for folder in table.superseded_folders()]

    def _erase_pending(self) -> None:
        pending_keys = self._pending.read()
        entries = self.snapshots.read().join(pending_keys, _ITEM_KEYS, "left")
        changes = skew_join(self.feed.read(), pending_keys, _ITEM_KEYS, ["change_seq"])
        # A user may have been recreated since the keys were persisted, so defer later changes to the next pass.
        is_erased = (col("change_seq") <= col("through_seq")).eqNullSafe(True)
        is_deleted = is_erased & ~_is_removal()
        is_blanked = is_erased & _is_removal() & isnotnull("new_item")

        snapshot_counts = entries.groupBy(*SNAPSHOT).agg(
            lit("snapshot").alias("store"), count("through_seq").alias("deleted_rows")
        )
        feed_counts = changes.agg(
            lit("feed").alias("store"),
            count_if(is_deleted).alias("deleted_rows"),
            count_if(is_blanked).alias("blanked_rows"),
        )
        counts = materialize(
            snapshot_counts.unionByName(feed_counts, allowMissingColumns=True).fillna(
                {"blanked_rows": 0}
            )
        )

        def rewrite_table(target: Row) -> None:
            if target.store == "feed":
                redacted_item = when(~is_erased, col("new_item"))
                self.feed.replace(
                    changes.where(~is_deleted).withColumn("new_item", redacted_item)
                )
            else:
                table = self.snapshots.table(target.source_table, target.snapshot_label)
                table.replace(table.read().join(pending_keys, _ITEM_KEYS, "left_anti"))

        if affected_tables := counts.where(
            col("deleted_rows") + col("blanked_rows") > 0
        ).collect():
            # The write id comes from the pending keys' batch, so a resumed run keeps its pre-rewrite counts.
            run_counts = counts.withColumn("run", lit(self.deletions.next_batch()))
            self.deletions.append(run_counts, f"keys-{self._pending.next_batch()}")
            parallel_map(self.spark, rewrite_table, affected_tables)
        self._pending.replace(pending_keys.limit(0))


def _is_removal() -> Column:
    return col("event_name").eqNullSafe("REMOVE")


def user_erasure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the archived snapshots and change feed, and erase deleted users and their reviews from both."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, root)
    erasure = Erasure(
        spark, *map(lake.table, ("snapshot_entries", "table_changes", "erasure"))
    )
    if not erasure.feed.is_written():
        erasure.snapshots.add(dataset.snapshot_entries())
        erasure.feed.replace(dataset.table_changes().distinct())
    erasure.run()
    return erasure.remaining()
