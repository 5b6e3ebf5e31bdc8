"""Merge-on-read tables: one Parquet folder per write, combined by a Spark query at read time.

Each write has a batch number, and a folder ``batches-A-B-<attempt>`` holds the result of batches A to B.
A folder is committed once Spark writes its success marker, and then supersedes the folders within its range.
Files are never modified or deleted, so writes are atomic and don't affect concurrent readers.

A retryable write also has a name, which is appended to its folder name. The name identifies the write across
retries, even if other writes are committed between attempts. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    size,
    trunc,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.frames import filter_matching, union_all
from ratinglake.operators.skew import fits_broadcast
from ratinglake.sources.clustering import read_clusters, write_clustered
from ratinglake.sources.folders import BULK_COMPRESSION, list_child_names, is_complete

MAX_FOLDERS = 32

# A write is identified by its batch number or by its name, which may contain letters, digits and hyphens.
WriteId = int | str

_FOLDER_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+(?:-([\w-]+))?")
_BATCH, _DELETED = "_batch", "_deleted"


class _BatchRange(NamedTuple):
    first: int
    last: int
    folder: str
    name: str | None


def _write_partitioned(
    rows: DataFrame, folder: str, partition_cols: Sequence[str], gather: bool
) -> None:
    # Rebalancing keeps the file count per partition low, but still splits partitions too large for one task.
    output_rows = rows.hint("rebalance", *partition_cols) if gather else rows
    output_rows.write.option("compression", BULK_COMPRESSION).partitionBy(
        *partition_cols
    ).parquet(folder)
    if not any("=" in name for name in list_child_names(rows.sparkSession, folder)):
        # An empty partitioned write produces no data files, and readers need one to infer the schema.
        rows.limit(0).write.mode("append").parquet(folder)


class Table:
    """A table that supports appends and full overwrites.

    If ``schema`` is omitted, it is inferred from the data, so the table can't be read before its first write.
    ``cluster_by`` names the key columns passed to ``lookup``. With ``gather=False``, a partitioned write
    skips the rebalance shuffle, but each task writes one file for every partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.spark = spark
        self.path = path
        self.schema = None if schema is None else schema.toNullable()
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self.gather = gather

    def read(self, before: WriteId | None = None) -> DataFrame:
        """Read the table as it was ``before`` a write, or its current state if that write is omitted or uncommitted."""
        return self._from_stored(self._combined(self._spans(before)))

    def lookup(
        self, lookup_keys: DataFrame, before: WriteId | None = None
    ) -> DataFrame:
        """Return the rows matching ``lookup_keys``, whose columns are some or all of the table's keys.

        Rows are filtered before the folders are merged, so the table isn't shuffled when ``lookup_keys`` is small.
        For a clustered table, only the Parquet pages that may contain matches are read.
        """
        spans = self._spans(before)
        if spans and self.cluster_by:
            rows = read_clusters(
                [span.folder for span in spans],
                self.schema,
                lookup_keys.select(*self.cluster_by),
            )
        else:
            rows = self._scan(spans)
        rows = filter_matching(rows, lookup_keys)
        return self._from_stored(self._fold(rows) if len(spans) > 1 else rows)

    def written_in(self, batch: WriteId) -> DataFrame:
        """Return the rows added by a single write."""
        return self._from_stored(self._scan(self._own_folder(batch)))

    def is_written(self, before: WriteId | None = None) -> bool:
        return bool(self._spans(before))

    def has_write(self, name: str) -> bool:
        return bool(self._own_folder(name))

    def last_name(self) -> str | None:
        """Return the name of the latest committed write that has one."""
        named_spans = sorted(
            (span for span in self._listed() if span.name), key=lambda span: -span.last
        )
        return next(
            (span.name for span in named_spans if is_complete(self.spark, span.folder)),
            None,
        )

    def next_batch(self) -> int:
        """Return the batch number of the next write."""
        spans = self._spans()
        return spans[-1].last + 1 if spans else 0

    def number_of(self, batch: WriteId | None) -> int:
        """Resolve a write id to its batch number. ``None`` or an uncommitted name resolves to the next number."""
        if isinstance(batch, int):
            return batch
        committed = self._own_folder(batch) if batch else []
        return committed[0].last if committed else self.next_batch()

    def append(self, rows: DataFrame, batch: WriteId | None = None) -> None:
        """Append rows. This is a no-op if ``batch`` is already committed, which makes retries idempotent."""
        number = self.number_of(batch)
        if number >= self.next_batch():
            self._write(
                self._to_stored(rows, number),
                number,
                number,
                batch if isinstance(batch, str) else None,
            )

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Atomically overwrite the table with ``rows``. If the write fails, the existing data is unchanged."""
        batch = self.next_batch()
        self._write(self._to_stored(rows, batch), 0, batch, name)

    def compact(self) -> None:
        """Compact the table into one folder so that it can be read without a shuffle."""
        self._merge(self._spans())

    def compact_recent(self, max_folders: int = MAX_FOLDERS) -> None:
        """Compact the recent folders once the number of active folders exceeds ``max_folders``.

        The first folder, often a large initial load, is skipped. So are the next ones, as long as each holds more
        batches than all later ones combined, which keeps write amplification logarithmic.
        """
        spans = self._spans()
        if len(spans) > max_folders:
            last_batch = spans[-1].last
            self._merge(
                list(
                    dropwhile(
                        lambda span: span.last - span.first >= last_batch - span.last,
                        spans[1:],
                    )
                )
            )

    def superseded_folders(self) -> list[str]:
        """Return the folders that the current table state no longer uses, for a retention job to expire."""
        active_spans = self._spans()
        next_batch = self.next_batch()
        return [
            span.folder
            for span in self._listed()
            if span.last < next_batch and span not in active_spans
        ]

    def _to_stored(self, rows: DataFrame, batch: int) -> DataFrame:
        """Convert the rows of one write to their storage representation."""
        return rows

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        """Convert stored rows to the representation returned to readers."""
        return rows

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple folders into their compacted form."""
        return rows

    def _listed(self) -> list[_BatchRange]:
        matches = map(_FOLDER_NAME.fullmatch, list_child_names(self.spark, self.path))
        return [
            _BatchRange(
                int(match[1]), int(match[2]), f"{self.path}/{match[0]}", match[3]
            )
            for match in matches
            if match
        ]

    def _own_folder(self, batch: WriteId) -> list[_BatchRange]:
        """Return the batch range of a committed write, even if superseded, or an empty list if uncommitted."""
        attempts = [
            span
            for span in self._listed()
            if batch == span.name or batch == span.first == span.last
        ]
        return [span for span in attempts if is_complete(self.spark, span.folder)][-1:]

    def _spans(self, before: WriteId | None = None) -> list[_BatchRange]:
        """Return the active (committed and not superseded) batch ranges, oldest first."""
        if isinstance(before, str):
            before = next((span.last for span in self._own_folder(before)), None)
        spans = []
        for span in sorted(self._listed(), key=lambda span: (-span.last, span.first)):
            if (before is None or span.last < before) and is_complete(
                self.spark, span.folder
            ):
                spans.append(span)
                before = span.first
        return spans[::-1]

    def _combined(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return self._fold(self._scan(spans)) if len(spans) > 1 else self._scan(spans)

    def _scan(self, spans: Sequence[_BatchRange]) -> DataFrame:
        if not spans:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        folders = [span.folder for span in spans]
        # Spark's partition discovery supports only one root folder per scan.
        return (
            union_all(map(reader.parquet, folders))
            if self.partition_by
            else reader.parquet(*folders)
        )

    def _merge(self, spans: Sequence[_BatchRange]) -> None:
        if len(spans) > 1:
            self._write(self._combined(spans), spans[0].first, spans[-1].last)

    def _write(
        self, rows: DataFrame, first: int, last: int, name: str | None = None
    ) -> None:
        if self.schema is not None:
            types = {field.name: field.dataType.simpleString() for field in self.schema}
            rows = rows.selectExpr(
                *(
                    f"CAST(`{column}` AS {dtype}) AS `{column}`"
                    for column, dtype in types.items()
                )
            )
        folder = (
            f"{self.path}/batches-{first:09d}-{last:09d}-{uuid.uuid4().hex[:12]}"
            + (f"-{name}" if name else "")
        )
        if self.partition_by:
            _write_partitioned(rows, folder, self.partition_by, self.gather)
        elif self.cluster_by:
            write_clustered(rows, folder, self.cluster_by)
        else:
            rows.write.parquet(folder)
        if not is_complete(self.spark, folder):
            raise RuntimeError(
                "Tables need mapreduce.fileoutputcommitter.marksuccessfuljobs to be true."
            )


class KeyedTable(Table):
    """A table with one row per key, where an upsert replaces the entire stored row, even with null values.

    With ``order``, the row with the greatest values in those columns is kept, regardless of write order.
    Otherwise the last write wins, and keys must be unique within each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, cluster_by=cluster_by)
        metadata_fields = [
            StructField(_BATCH, LongType()),
            StructField(_DELETED, BooleanType()),
        ]
        self.schema = StructType([*self.schema, *metadata_fields])
        self.keys = keys
        self.order = order

    def upsert(
        self,
        rows: DataFrame,
        batch: WriteId | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Insert or replace rows. Rows matching ``delete_if`` are written as tombstones that delete their key."""
        self.append(
            (
                rows
                if delete_if is None
                else rows.withColumn(_DELETED, delete_if.eqNullSafe(True))
            ),
            batch,
        )

    def read_each(self, write_ids: Sequence[WriteId], ids_col: str) -> DataFrame:
        """Read the table as it was before each of ``write_ids``, using a single shuffle.

        Each row is returned once, and ``ids_col`` lists the 1-based ids of the reads that contain it.
        """
        read_ids_by_span = defaultdict(list)
        for read_id, before in enumerate(write_ids, start=1):
            for span in self._spans(before):
                read_ids_by_span[span].append(read_id)
        scans = [
            self._scan([span]).withColumn(ids_col, lit(read_ids))
            for span, read_ids in read_ids_by_span.items()
        ]
        rows = union_all(
            scans or [self._scan([]).withColumn(ids_col, array().cast("array<int>"))]
        )
        latest_first = Window.partitionBy(*self.keys).orderBy(
            *map(desc, [*self.order, _BATCH])
        )
        superseded_in = flatten(
            collect_list(ids_col).over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        return self._from_stored(
            rows.withColumn(ids_col, array_except(ids_col, superseded_in)).where(
                size(ids_col) > 0
            )
        )

    def versions(self) -> DataFrame:
        """Return the stored rows without a shuffle, including superseded versions not yet removed by compaction."""
        return self._from_stored(self._scan(self._spans()))

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        return rows.where(~col(_DELETED)).drop(_BATCH, _DELETED)

    def _to_stored(self, rows: DataFrame, batch: int) -> DataFrame:
        if _DELETED not in rows.columns:
            rows = rows.withColumn(_DELETED, lit(False))
        if self.order:
            rows = latest_per_key(rows, self.keys, self.order)
        return rows.withColumn(_BATCH, lit(batch))

    def _fold(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, [*self.order, _BATCH])

    def _combined(self, spans: Sequence[_BatchRange]) -> DataFrame:
        """Merge the folders. If the changed keys can be broadcast, the first folder's unchanged rows skip the shuffle."""
        if len(spans) < 2 or not fits_broadcast(
            changed_keys := self._scan(spans[1:]).select(*self.keys)
        ):
            return super()._combined(spans)
        base = self._scan(spans[:1])
        rows_to_merge = filter_matching(base, changed_keys).unionByName(
            self._scan(spans[1:])
        )
        return filter_matching(base, changed_keys, "left_anti").unionByName(
            self._fold(rows_to_merge)
        )


class ShuffledTable(KeyedTable):
    """A keyed table for downstream queries that join or group all its rows by key.

    Those queries shuffle the first folder anyway, so this skips the extra scan ``KeyedTable`` uses to avoid that.
    """

    def _combined(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return Table._combined(self, spans)


class AggregateTable(Table):
    """A table of sums, minima or maxima per key. Appended rows are aggregated into the row for their key.

    ``aggregations`` maps each non-key column to its aggregate function, such as ``{"reviews": F.sum}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        aggregations: Mapping[str, Callable[[str], Column]],
        cluster_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, cluster_by=cluster_by)
        self.totals = aggregations

    def _to_stored(self, rows: DataFrame, batch: int) -> DataFrame:
        return self._fold(rows)

    def _fold(self, rows: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name not in self.totals]
        return rows.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.totals.items())
        )


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    name: str | None = None,
    gather: bool = True,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by, gather=gather)
    table.replace(rows, name)
    return table.read()


def store_by_month(
    rows: DataFrame, path: str, name: str | None = None, gather: bool = True
) -> DataFrame:
    """Like ``store``, but if ``rows`` has ``review_date``, partition by ``review_month`` for partition pruning."""
    if "review_date" not in rows.columns:
        return store(rows, path, name=name)
    return store(
        rows.withColumn("review_month", trunc("review_date", "month")),
        path,
        ["review_month"],
        name,
        gather,
    )
