"""Readers for a data directory, which holds each stage's archived input as ``NAME.parquet`` files or folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from ratinglake.entities import BUSINESS, REVIEW, USER, Entity
from ratinglake.operators.dedup import get_current_records
from ratinglake.sources.topics import ENVELOPE, batch_size_limit, stream_parquet

LINE_SCHEMAS = {
    "csv": "line_id bigint, file_name string, header string, line string",
    "jsonl": "line_id bigint, file_name string, line string",
}
ENTRY_SCHEMA = (
    "item_key string, source_table string, snapshot_label string, item string"
)
CHANGE_SCHEMA = (
    "change_seq bigint, changed_at timestamp, source_table string, event_name string, "
    "item_key string, new_item string"
)
REPAIR_SCHEMA = "repair_seq bigint, repaired_at timestamp, topic string, topic_offset bigint, topic_partition int, payload binary"
VERDICT_SCHEMA = (
    "verdict_seq bigint, decided_at timestamp, user_id string, verdict string"
)
STATE_SCHEMA = "state string, state_name string"


def record_schema(entity: Entity) -> StructType:
    """Return the archived record schema: a unique arrival sequence number, arrival time and the entity's fields."""
    arrival_fields = [
        StructField("seq", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
    return StructType([*arrival_fields, *entity.schema])


@dataclass(frozen=True)
class Dataset:
    """The tables in a data directory, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def lines(self, entity: Entity) -> DataFrame:
        """Read the records of the entity's source files as raw text."""
        return self._read(
            f"{entity.name}_{entity.file_format}", LINE_SCHEMAS[entity.file_format]
        )

    def messages(self, entity: Entity) -> DataFrame:
        """Read every delivery on the entity's topic."""
        return self._read(f"{entity.name}_messages", ENVELOPE)

    def message_stream(self, entity: Entity) -> DataFrame:
        return stream_parquet(
            self.spark,
            self.path(f"{entity.name}_messages"),
            ENVELOPE,
            batch_size_limit(self.spark),
        )

    def records(self, entity: Entity) -> DataFrame:
        """Read every received version of the entity's records, typed but not validated."""
        return self._read(f"{entity.name}_records", record_schema(entity))

    def record_stream(self, entity: Entity, in_seq_order: bool = False) -> DataFrame:
        """Read the entity's records as a stream.

        Stored files are unordered. With ``in_seq_order``, each micro-batch therefore reads all available
        files, so that none of its rows are older than those of the previous batch. The stream runner
        then commits the batch one range at a time.
        """
        options = {} if in_seq_order else batch_size_limit(self.spark)
        return stream_parquet(
            self.spark,
            self.path(f"{entity.name}_records"),
            record_schema(entity),
            options,
        )

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest version of every record that has an id."""
        return get_current_records(self.records(entity), entity.key)

    def businesses(self) -> DataFrame:
        return self.current(BUSINESS)

    def reviews(self) -> DataFrame:
        return self.current(REVIEW)

    def users(self) -> DataFrame:
        return self.current(USER)

    def held_reviews(self) -> DataFrame:
        """Return the latest version of every review that a filter held for moderation."""
        return get_current_records(
            self._read("held_reviews", record_schema(REVIEW)), REVIEW.key
        )

    def account_verdicts(self) -> DataFrame:
        """Read all moderation decisions on users with held reviews."""
        return self._read("account_verdicts", VERDICT_SCHEMA)

    def snapshot_entries(self) -> DataFrame:
        """Read the items from all archived exports of the keyed tables."""
        return self._read("snapshot_entries", ENTRY_SCHEMA)

    def table_changes(self) -> DataFrame:
        """Read the change feed of the keyed tables."""
        return self._read("table_changes", CHANGE_SCHEMA)

    def message_repairs(self) -> DataFrame:
        """Read the corrected payloads submitted by operators."""
        return self._read("message_repairs", REPAIR_SCHEMA)

    def state_names(self) -> DataFrame:
        """Read the lookup table that maps each ``state`` code to its ``state_name``."""
        return self._read("state_names", STATE_SCHEMA)
