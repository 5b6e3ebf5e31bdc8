"""Daily exports of each keyed table as a labelled snapshot in typed-attribute JSON."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, struct, when

from ratinglake.entities import BUSINESS, REVIEW, USER, Entity
from ratinglake.functions.times import as_utc, timestamp_literal, utc
from ratinglake.operators.dedup import get_current_records
from ratinglake.operators.shaping import ShapingRules, transform_records
from ratinglake.scratch import materialize, scratch_scope
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import SnapshotFolder

YEAR_END_EXPORTS = (
    utc("2020-12-31 02:00"),
    utc("2022-12-31 02:00"),
    utc("2023-12-31 02:00"),
)

# Maximum number of as-of timestamps per archive scan. Each adds a column as wide as a full record.
_TIMESTAMPS_PER_PASS = 8


def rebuild_table_as_of(
    records: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Rebuild the entity's keyed table at the ``as_of`` timestamp from the archived records."""
    return get_current_records(
        records.where(col("arrived_at") <= timestamp_literal(as_of)), entity.key
    )


def rebuild_tables_as_of(
    records: DataFrame, entity: Entity, times: Sequence[datetime]
) -> dict[datetime, DataFrame]:
    """Rebuild the table as of each of ``times``, without ``arrived_at``, avoiding a shuffle per timestamp."""
    times, tables = sorted(set(times), key=as_utc), {}
    for start in range(0, len(times), _TIMESTAMPS_PER_PASS):
        chunk = times[start : start + _TIMESTAMPS_PER_PASS]
        tables.update(zip(chunk, _rebuild_tables_in_one_pass(records, entity, chunk)))
    return tables


def _rebuild_tables_in_one_pass(
    records: DataFrame, entity: Entity, times: Sequence[datetime]
) -> list[DataFrame]:
    """Find the latest record per key in each interval of ``times``, then build each table as a running maximum."""
    columns = records.drop("arrived_at").columns
    if len(times) == 1:
        return [rebuild_table_as_of(records, entity, times[0]).select(*columns)]
    arrived = [
        lit(False),
        *(col("arrived_at") <= timestamp_literal(as_of) for as_of in times),
    ]
    record = struct(
        "seq", *(name for name in columns if name not in ("seq", entity.key))
    )
    latest = [
        F.max(when(curr & ~prev, record)).alias(f"_{n}")
        for n, (prev, curr) in enumerate(pairwise(arrived))
    ]
    versions = materialize(
        records.where(arrived[-1] & isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(*latest)
    )
    return [
        versions.select(entity.key, current.alias("_record"))
        .where(isnotnull("_record"))
        .select(entity.key, "_record.*")
        .select(*columns)
        for current in accumulate(map(col, versions.columns[1:]), greatest)
    ]


def backfill_snapshots(
    records: DataFrame, entity: Entity, folder: str, times: Sequence[datetime]
) -> DataFrame:
    """Export a snapshot as of each of ``times``, and return the rows of all snapshots in ``folder``."""
    spark = records.sparkSession
    snapshots = SnapshotFolder(spark, folder, entity.stored_schema)
    transformed = transform_records(records, entity, ShapingRules(state_names={}))
    with scratch_scope():
        tables = rebuild_tables_as_of(transformed, entity, times)
        parallel_map(
            spark, lambda as_of: snapshots.export(tables[as_of], as_of), tables
        )
    return snapshots.all_rows()


def _backfill(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    root: str | None,
    times: Sequence[datetime],
) -> DataFrame:
    records = Dataset(spark, data_dir).records(entity)
    return backfill_snapshots(
        records, entity, Lake.at(spark, root).snapshots(entity), times
    )


def business_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    times: Sequence[datetime] = YEAR_END_EXPORTS,
) -> DataFrame:
    """Export business_table as of three year ends and read the snapshots back."""
    return _backfill(spark, data_dir, BUSINESS, root, times)


def review_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    times: Sequence[datetime] = YEAR_END_EXPORTS,
) -> DataFrame:
    """Export review_table as of three year ends and read the snapshots back."""
    return _backfill(spark, data_dir, REVIEW, root, times)


def user_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    times: Sequence[datetime] = YEAR_END_EXPORTS,
) -> DataFrame:
    """Export user_table as of three year ends and read the snapshots back."""
    return _backfill(spark, data_dir, USER, root, times)
