"""Change data capture (CDC) for a consumer's keyed table, and replicas maintained from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ratinglake.entities import Entity
from ratinglake.operators.changes import capture_changes
from ratinglake.operators.shaping import ShapingRules
from ratinglake.operators.typed_json import decode_items, encode_item
from ratinglake.sources.dataset import CHANGE_SCHEMA
from ratinglake.sources.entity_tables import EntityTable
from ratinglake.sources.tables import ShuffledTable, Table
from ratinglake.sources.topics import MESSAGE_ORDER
from ratinglake.streaming.consumers import REASON, Consumer


class ReplicaMismatchError(RuntimeError):
    """Raised when a caught-up replica differs from its source table."""


class CdcTable(EntityTable, ShuffledTable):
    """The entity table used by ``CapturingConsumer``. It is fully scanned only to verify a replica."""


class CapturingConsumer(Consumer):
    """A consumer that also appends an INSERT or MODIFY event, with the full new row, for each row it changes.

    The feed uses the ``table_changes`` schema. A micro-batch emits at most one event per key, and its events share
    a ``change_seq`` that increases with each batch. ``changed_at`` is the ``sent_at`` of the applied message.
    """

    def __init__(
        self,
        spark: SparkSession,
        entity: Entity,
        table: str,
        quarantine: str,
        feed: str,
        rules: ShapingRules = ShapingRules(),
    ) -> None:
        super().__init__(spark, entity, table, quarantine, rules)
        self.table = CdcTable(spark, table, entity, clustered=True)
        self.feed = Table(spark, feed, CHANGE_SCHEMA)

    def last_change_seq(self) -> int | None:
        """Return the ``change_seq`` of the feed's latest batch, or None if it can't be derived from directory names."""
        batch_id = self.feed.last_name()
        return (
            self.table.number_of(batch_id)
            if batch_id and self.table.has_write(batch_id)
            else None
        )

    def _tables(self) -> list[Table]:
        return [*super()._tables(), self.feed]

    def _write_batch(self, decoded: DataFrame, batch_id: str) -> None:
        super()._write_batch(decoded, batch_id)
        key = self.entity.key
        version = struct(
            struct(*MESSAGE_ORDER).alias("order"),
            encode_item(self.entity.full_schema).alias("item"),
        )
        written = self.table.written_in(batch_id).select(key, version.alias("new"))
        # The lookup scans its keys twice, so take them from the micro-batch, which is already cached.
        batch_keys = decoded.where(col(REASON).isNull()).select(key)
        stored = self.table.lookup(batch_keys, before=batch_id).select(
            key, version.alias("old")
        )
        is_new = col("old").isNull()
        is_modified = (col("new.order") > col("old.order")) & (
            col("new.item") != col("old.item")
        )
        changed = written.join(stored, key, "left").where(is_new | is_modified)
        events = changed.select(
            lit(self.table.number_of(batch_id)).alias("change_seq"),
            col("new.order.sent_at").alias("changed_at"),
            lit(self.entity.table).alias("source_table"),
            when(is_new, "INSERT").otherwise("MODIFY").alias("event_name"),
            col(key).alias("item_key"),
            col("new.item").alias("new_item"),
        )
        self.feed.append(events, batch_id)


class Replica(ShuffledTable):
    """A replica of an entity's keyed table, maintained solely from its change feed."""

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        super().__init__(
            spark,
            path,
            entity.full_schema.add("change_seq", "long"),
            [entity.key],
            ["change_seq"],
        )
        self.entity = entity

    def catch_up(self, feed: DataFrame, latest_seq: int | None = None) -> None:
        """Apply pending change events. Each write is named after the highest ``change_seq`` it applies.

        Pass the feed's ``latest_seq``, if known, to avoid an extra scan of the new events.
        """
        applied_seq = int(self.last_name() or -1)
        events = feed.where(
            (col("source_table") == self.entity.table)
            & (col("change_seq") > applied_seq)
        )
        if latest_seq is None or latest_seq <= applied_seq:
            latest_seq = events.agg(F.max("change_seq")).first()[0]
        if latest_seq is not None:
            self.upsert(
                decode_items(events, "new_item", self.entity.full_schema),
                str(latest_seq),
            )
            self.compact_recent()

    def verify(self, table: EntityTable) -> None:
        """Raise ``ReplicaMismatchError`` unless the replica has exactly the same rows as ``table``."""
        key = self.entity.key
        columns = self.entity.full_schema.names
        # Reading multiple directories leaves both sides sorted by key, so the join can merge without another sort.
        changes = capture_changes(
            table.full_rows(), self.read().select(*columns), [key]
        )
        unmatched = changes.select(key, coalesce("old", "new")).orderBy(key).take(3)
        # Null keys never join, so a null-key row present on both sides appears twice. A third row is a real mismatch.
        if mismatch := next(
            (row for row in unmatched if unmatched.count(row) == 1), None
        ):
            raise ReplicaMismatchError(
                f"{self.path} differs from {table.path} at {mismatch[0]!r}."
            )
