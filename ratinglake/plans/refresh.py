"""Daily batch refresh: export each keyed table, clean its snapshot and overwrite its warehouse table."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratinglake.entities import ENTITIES, ENTITY_BY_NAME, Entity
from ratinglake.functions.times import format_snapshot_label, utc
from ratinglake.operators.cleaning import filter_accepted, clean_rows, rejected
from ratinglake.operators.frames import count_rows
from ratinglake.plans.exports import rebuild_tables_as_of
from ratinglake.scratch import scratch_scope
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.entity_tables import open_entity_table
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import SnapshotFolder
from ratinglake.sources.tables import Table, store, store_by_month

REFRESH_RUN_TIMES = (utc("2023-12-30"), utc("2023-12-31"), utc("2024-01-01"))


class RefreshResult(NamedTuple):
    """The rows exported, quarantined and loaded into the warehouse by one daily refresh."""

    exported: DataFrame
    rejected: DataFrame
    loaded: DataFrame


def refresh_entity(
    table: DataFrame,
    entity: Entity,
    lake: Lake,
    run_time: datetime,
    roll_back: bool = False,
) -> RefreshResult:
    """Refresh the entity's warehouse table from ``table``, the rows of its keyed table at ``run_time``.

    An existing snapshot for ``run_time`` is reused, so a retry completes a run that failed between export and
    load. Rerunning the currently loaded day, or an earlier one, is idempotent and returns the same rows as
    before. The warehouse only reverts to that day if ``roll_back`` is set.
    """
    snapshots = SnapshotFolder(
        lake.spark, lake.snapshots(entity, "parquet"), table.schema, "parquet"
    )
    if format_snapshot_label(run_time) not in snapshots.folders():
        snapshots.export(table, run_time)
    snapshot = snapshots.latest(run_time)
    cleaned = clean_rows(snapshot.rows, entity)
    quarantine_path = lake.quarantine(f"{entity.warehouse_table}/{snapshot.label}")
    warehouse_path = lake.warehouse(entity.warehouse_table)
    rejected_rows = rejected(cleaned)
    accepted_rows = filter_accepted(cleaned)
    if not Table(lake.spark, quarantine_path).is_written():
        rejected_rows = store(rejected_rows, quarantine_path)
    # Each write is named after its snapshot label, so the last write identifies the currently loaded day.
    if roll_back or snapshot.label > (
        Table(lake.spark, warehouse_path).last_name() or ""
    ):
        accepted_rows = store_by_month(
            accepted_rows, warehouse_path, snapshot.label, gather=False
        )
    return RefreshResult(
        exported=snapshot.rows, rejected=rejected_rows, loaded=accepted_rows
    )


def refresh_days(
    lake: Lake,
    run_times: Sequence[datetime],
    get_table: Callable[[Entity, datetime], DataFrame],
    **options: bool,
) -> DataFrame:
    """Refresh the three entities in parallel, each in date order, and return the row counts of each refresh."""

    def refresh_each_day(entity: Entity) -> dict[tuple, dict]:
        results = {
            day: refresh_entity(get_table(entity, day), entity, lake, day, **options)
            for day in sorted(run_times)
        }
        return {
            (format_snapshot_label(day), entity.warehouse_table): result._asdict()
            for day, result in results.items()
        }

    run_outputs = ChainMap(*parallel_map(lake.spark, refresh_each_day, ENTITIES))
    return count_rows(run_outputs, ["snapshot_label", "warehouse_table"])


def refresh_lake(lake: Lake, run_time: datetime, roll_back: bool = False) -> DataFrame:
    """Run the daily batch on the keyed tables populated by the lake's consumers."""

    def read_live_table(entity: Entity, _: datetime) -> DataFrame:
        return open_entity_table(
            lake.spark, lake.table(entity.table), entity
        ).full_rows()

    return refresh_days(lake, [run_time], read_live_table, roll_back=roll_back)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_times: Sequence[datetime] = REFRESH_RUN_TIMES,
) -> DataFrame:
    """Backfill the daily batch from the archive, and count the rows exported, rejected and loaded."""
    data = Dataset(spark, data_dir)

    @cache
    def rebuild_historical_tables(name: str) -> dict[datetime, DataFrame]:
        return rebuild_tables_as_of(
            data.records(ENTITY_BY_NAME[name]), ENTITY_BY_NAME[name], run_times
        )

    def get_historical_table(entity: Entity, run_time: datetime) -> DataFrame:
        return rebuild_historical_tables(entity.name)[run_time].select(*entity.fields)

    with scratch_scope():
        return refresh_days(Lake.at(spark, root), run_times, get_historical_table)
