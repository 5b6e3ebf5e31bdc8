"""Daily loads from snapshots into warehouse tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from ratinglake.entities import BUSINESS, REVIEW, USER, Entity
from ratinglake.functions.times import utc
from ratinglake.scratch import new_folder
from ratinglake.sources.bulk_csv import read_csv, write_csv
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.folders import list_child_names
from ratinglake.sources.lake import Lake
from ratinglake.sources.snapshots import (
    MissingSnapshotError,
    SnapshotArchive,
    SnapshotSource,
)
from ratinglake.sources.tables import Table
from ratinglake.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)

LOAD_TIME = utc("2024-01-03 12:00")
BUSINESS_HISTORY_TABLE = "business_dest"


def load_snapshot(
    snapshots: SnapshotSource,
    target: WarehouseTable,
    as_of: datetime,
    quarantine_path: str,
    append: bool = False,
) -> str:
    """Overwrite or ``append`` to ``target`` with the latest snapshot at or before ``as_of``, and return its label.

    Items that aren't JSON objects are written to a table under ``quarantine_path`` named after the label. If
    there is no snapshot, ``MissingSnapshotError`` is raised before anything is written.
    """
    snapshot = snapshots.latest(as_of)
    write = target.append if append else target.replace
    if snapshot.is_json:
        with snapshot.parsed_once() as parsed:
            Table(target.spark, f"{quarantine_path}/{snapshot.label}").replace(
                parsed.unreadable
            )
            write(parsed.rows)
    else:
        write(snapshot.rows)
    return snapshot.label


def load_if_present(
    snapshots: SnapshotSource,
    target: WarehouseTable,
    as_of: datetime,
    quarantine_path: str,
    append: bool = False,
) -> None:
    """Run ``load_snapshot``, logging a warning instead of raising if the snapshot is missing."""
    try:
        load_snapshot(snapshots, target, as_of, quarantine_path, append)
    except MissingSnapshotError as error:
        log.warning("%s The target is left as it is.", error)


def append_through_csv(
    df: DataFrame, staging_path: str, target: WarehouseTable
) -> None:
    """Stage the snapshots in ``df`` as CSV files, then bulk-append them to ``target``, one load per snapshot."""
    spark = df.sparkSession
    # Labels are free text, so partition by their hash to get safe directory names.
    write_csv(
        df.withColumn("load", md5("snapshot_label")),
        staging_path,
        partition_by=["load"],
    )
    for name in list_child_names(spark, staging_path):
        if name.startswith("load="):
            target.append(read_csv(spark, f"{staging_path}/{name}", df.schema))


def _load(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    root: str | None,
    as_of: datetime,
) -> DataFrame:
    lake = Lake.at(spark, root)
    archive = SnapshotArchive(Dataset(spark, data_dir).snapshot_entries(), entity)
    target = Table(spark, lake.warehouse(entity.warehouse_table), entity.stored_schema)
    load_if_present(archive, target, as_of, lake.quarantine(f"{entity.name}_items"))
    return target.read()


def business_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = LOAD_TIME,
) -> DataFrame:
    """Load dim_business from the latest business snapshot at the load time."""
    return _load(spark, data_dir, BUSINESS, root, as_of)


def review_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = LOAD_TIME,
) -> DataFrame:
    """Load fact_review from the latest review snapshot at the load time."""
    return _load(spark, data_dir, REVIEW, root, as_of)


def user_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = LOAD_TIME,
) -> DataFrame:
    """Load dim_user from the latest user snapshot at the load time."""
    return _load(spark, data_dir, USER, root, as_of)


def warehouse_csv_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append every business snapshot to the history table business_dest via staged CSV files."""
    df = SnapshotArchive(
        Dataset(spark, data_dir).snapshot_entries(), BUSINESS
    ).all_rows()
    target = Table(
        spark, Lake.at(spark, root).warehouse(BUSINESS_HISTORY_TABLE), df.schema
    )
    append_through_csv(df, new_folder(spark, "staging"), target)
    return target.read()
