"""Snapshots: full copies of a keyed table, each labelled with the time it was taken."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from ratinglake.entities import Entity
from ratinglake.functions.times import format_snapshot_label, parse_label
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import IS_OBJECT, NO_PARSER_LIMITS
from ratinglake.operators.typed_json import decode_items, encode_item
from ratinglake.session import cached
from ratinglake.sources.bulk_csv import read_csv, write_csv
from ratinglake.sources.folders import BULK_COMPRESSION, list_child_names, is_complete

FORMATS = ("json", "parquet", "csv")

_LABEL = r"\d{4}(?:-\d\d){5}"


class MissingSnapshotError(LookupError):
    """Raised when no complete snapshot exists at or before the requested time."""

    def __init__(self, source: str, as_of: datetime | None) -> None:
        as_of_suffix = (
            "" if as_of is None else f" at or before {format_snapshot_label(as_of)}"
        )
        super().__init__(f"{source} has no complete snapshot{as_of_suffix}.")


@dataclass(frozen=True)
class Snapshot:
    """A table snapshot. ``entries`` has the columns of ``schema`` and, for JSON, ``item`` and ``is_object``."""

    label: str
    schema: StructType
    entries: DataFrame

    @property
    def is_json(self) -> bool:
        return IS_OBJECT in self.entries.columns

    @property
    def rows(self) -> DataFrame:
        """The typed rows, excluding malformed entries."""
        valid_entries = (
            self.entries.where(col(IS_OBJECT)) if self.is_json else self.entries
        )
        return valid_entries.select(*self.schema.names)

    @property
    def salvaged(self) -> DataFrame:
        """One row per entry. A malformed entry keeps its key if the key is stored in a separate column."""
        return self.entries.select(*self.schema.names)

    @property
    def unreadable(self) -> DataFrame:
        """The key and raw text of a JSON snapshot's malformed items (those that aren't JSON objects)."""
        return self.entries.where(~col(IS_OBJECT)).select(self.schema.names[0], "item")

    @contextmanager
    def parsed_once(self) -> Iterator[Snapshot]:
        """Yield this JSON snapshot, cached for the ``with`` block. Only malformed items keep their raw text."""
        with cached(
            self.entries.withColumn("item", when(~col(IS_OBJECT), col("item")))
        ) as entries:
            yield Snapshot(self.label, self.schema, entries)


def _snapshot_from_items(label: str, items: DataFrame, schema: StructType) -> Snapshot:
    """Build a snapshot by decoding the ``item`` column, skipping fields of ``schema`` that are already columns."""
    missing_fields = [field for field in schema if field.name not in items.columns]
    return Snapshot(label, schema, decode_items(items, "item", missing_fields))


def _latest_label(labels: list[str], source: str, as_of: datetime | None) -> str:
    eligible = [
        label
        for label in labels
        if as_of is None or label <= format_snapshot_label(as_of)
    ]
    if not eligible:
        raise MissingSnapshotError(source, as_of)
    return max(eligible)


@dataclass(frozen=True)
class SnapshotFolder:
    """A table's snapshots, stored one per subfolder. The ``json`` format has one typed item per line.

    A snapshot becomes visible once Spark writes its success marker. Incomplete exports are therefore
    ignored, while a complete export of an empty table is a valid snapshot.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "json"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The snapshot format must be one of {FORMATS}, not {self.file_format!r}."
            )

    def export(self, rows: DataFrame, taken_at: datetime) -> str:
        """Write ``rows`` as a snapshot labelled with ``taken_at`` and return the label.

        An earlier export with the same label is superseded, but only once the new one is complete.
        """
        label = format_snapshot_label(taken_at)
        attempt = max(
            (
                number + 1
                for existing_label, number in self._attempts()
                if existing_label == label
            ),
            default=1,
        )
        folder = self._folder(label, attempt)
        rows = rows.select(*self.schema.names)
        if self.file_format == "json":
            rows.select(encode_item(self.schema)).write.text(folder)
        elif self.file_format == "csv":
            write_csv(rows, folder)
        else:
            rows.write.option("compression", BULK_COMPRESSION).parquet(folder)
        return label

    def folders(self) -> dict[str, str]:
        """Map the label of each complete snapshot to its folder, oldest first."""
        folders = (
            (label, self._folder(label, attempt)) for label, attempt in self._attempts()
        )
        return {
            label: folder
            for label, folder in folders
            if is_complete(self.spark, folder)
        }

    def latest(self, as_of: datetime | None = None) -> Snapshot:
        """Return the latest complete snapshot at or before ``as_of``, scanning only its folder."""
        folders = self.folders()
        label = _latest_label(list(folders), self.path, as_of)
        rows = self._scan(folders[label])
        if self.file_format == "json":
            return _snapshot_from_items(label, rows, self.schema)
        return Snapshot(label, self.schema, rows)

    def all_rows(self) -> DataFrame:
        """Return the valid rows of every complete snapshot, with ``snapshot_label`` as the first column."""
        scans = [
            self._scan(folder).withColumn("snapshot_label", lit(label))
            for label, folder in self.folders().items()
        ]
        if not scans:
            raise MissingSnapshotError(self.path, None)
        rows = union_all(scans)
        if self.file_format == "json":
            rows = decode_items(rows, "item", self.schema).where(col(IS_OBJECT))
        return rows.select("snapshot_label", *self.schema.names)

    def _folder(self, label: str, attempt: int) -> str:
        return f"{self.path}/snapshot-{label}.{attempt}"

    def _attempts(self) -> list[tuple[str, int]]:
        matches = (
            re.fullmatch(rf"snapshot-({_LABEL})\.(\d+)", name)
            for name in list_child_names(self.spark, self.path)
        )
        return sorted((match[1], int(match[2])) for match in matches if match)

    def _scan(self, folder: str) -> DataFrame:
        if self.file_format == "json":
            return self.spark.read.text(folder, lineSep="\n").toDF("item")
        if self.file_format == "csv":
            return read_csv(self.spark, folder, self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)


@dataclass(frozen=True)
class SnapshotFiles:
    """Snapshots exported by other tools, each a single ``<any prefix><label>.json`` file holding one JSON array.

    A JSON array isn't splittable, so each file is read by one task. New exports use ``SnapshotFolder``.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def latest(self, as_of: datetime | None = None) -> Snapshot:
        matches = (
            re.fullmatch(rf".*({_LABEL})\.json", name)
            for name in list_child_names(self.spark, self.path)
        )
        file_names = {match[1]: match[0] for match in matches if match}
        label = _latest_label(list(file_names), self.path, as_of)
        variant_schema = ", ".join(f"`{name}` variant" for name in self.schema.names)
        reader = self.spark.read.options(**NO_PARSER_LIMITS)
        items = reader.json(
            f"{self.path}/{file_names[label]}",
            variant_schema,
            multiLine=True,
            mode="FAILFAST",
        )
        return _snapshot_from_items(
            label, items.select(to_json(struct("*")).alias("item")), self.schema
        )


@dataclass(frozen=True)
class SnapshotArchive:
    """An entity's snapshots, stored in a table of ``(item_key, source_table, snapshot_label, item)`` entries."""

    entries: DataFrame
    entity: Entity

    def _items(self) -> DataFrame:
        entity_entries = self.entries.where(col("source_table") == self.entity.table)
        return entity_entries.select(
            "snapshot_label", col("item_key").alias(self.entity.key), "item"
        )

    def labels(self) -> list[str]:
        """Return the labels that are valid timestamps, oldest first. There is one per export."""
        df = self._items().select("snapshot_label").distinct()
        return sorted(
            label
            for label, is_valid in df.select(
                "*", parse_label(df[0]).isNotNull()
            ).collect()
            if is_valid
        )

    def latest(self, as_of: datetime | None = None) -> Snapshot:
        """Return the latest snapshot whose label is a valid timestamp at or before ``as_of``."""
        label = _latest_label(self.labels(), self.entity.table, as_of)
        return _snapshot_from_items(
            label,
            self._items().where(col("snapshot_label") == label),
            self.entity.stored_schema,
        )

    def all_rows(self) -> DataFrame:
        """Return the valid rows of every snapshot, with ``snapshot_label`` first. Labels aren't validated."""
        schema = self.entity.stored_schema
        decoded = decode_items(self._items(), "item", schema[1:])
        return decoded.where(col(IS_OBJECT)).select("snapshot_label", *schema.names)


SnapshotSource = SnapshotFolder | SnapshotFiles | SnapshotArchive
