"""Tests for tables, snapshots, warehouse targets and scratch storage."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, raise_error, when
from pyspark.sql.types import StructType

from ratinglake.entities import BUSINESS
from ratinglake.functions.times import utc
from ratinglake.plans.loads import load_snapshot
from ratinglake.scratch import Scratch, materialize, new_folder, scratch_scope
from ratinglake.session import parallel_map
from ratinglake.sources.snapshots import (
    FORMATS,
    MissingSnapshotError,
    SnapshotFiles,
    SnapshotFolder,
)
from ratinglake.sources.tables import KeyedTable, Table, AggregateTable, store_by_month
from ratinglake.sources.warehouse import (
    JdbcTable,
    build_id_range_predicates,
    open_warehouse_table,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = "user_id string, fans int"
FIRST_SNAPSHOT_ROWS = [("u1", 1), ("u2", 2), ("u3", None)]
SECOND_SNAPSHOT_ROWS = [("u1", None), ("u3", None), ("u4", 4)]


def failing(spark):
    """Return a DataFrame that raises an error partway through a write."""
    fans = when(col("id") == 5, raise_error(lit("lost"))).cast("int")
    return spark.range(6).select(
        col("id").cast("string").alias("user_id"), fans.alias("fans")
    )


def sum_plan_metric(df, node_name: str, metric: str) -> int:
    """Sum a metric over executed plan nodes whose names start with `node_name`. Collect `df` first."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    assert total > 0
    return total


def write_two_snapshots(
    spark, base_dir: Path, file_format: str = "json"
) -> SnapshotFolder:
    snapshots = SnapshotFolder(
        spark, str(base_dir / "snapshots"), StructType.fromDDL(SCHEMA), file_format
    )
    snapshots.export(make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA), utc("2024-01-01"))
    snapshots.export(make_df(spark, SECOND_SNAPSHOT_ROWS, SCHEMA), utc("2024-01-02"))
    return snapshots


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), SCHEMA).read().dtypes == [
        ("user_id", "string"),
        ("fans", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_across_batch_retries(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    with pytest.raises(Exception, match="lost"):
        table.append(failing(spark), batch=0)
    for _ in range(2):
        table.append(make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA), batch=0)
    assert_same_rows(table.read(), FIRST_SNAPSHOT_ROWS)


def test_replace_is_atomic_and_isolates_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing(spark))
    before_replace_df = table.read()
    table.replace(make_df(spark, SECOND_SNAPSHOT_ROWS, SCHEMA))
    assert_same_rows(before_replace_df, FIRST_SNAPSHOT_ROWS)
    assert_same_rows(table.read(), SECOND_SNAPSHOT_ROWS)
    assert len(table.superseded_folders()) == 2


def test_upsert_replaces_whole_rows_and_applies_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["user_id"])
    table.upsert(make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA))
    table.upsert(
        make_df(spark, SECOND_SNAPSHOT_ROWS, SCHEMA), delete_if=col("user_id") == "u3"
    )
    assert_same_rows(table.read(), [("u1", None), ("u2", 2), ("u4", 4)])
    assert_same_rows(table.read(before=1), FIRST_SNAPSHOT_ROWS)


def test_read_after_small_upsert_avoids_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["user_id"])
    table.upsert(
        spark.range(50_000).select(col("id").alias("user_id"), lit(1).alias("fans"))
    )
    table.upsert(make_df(spark, [("7", 2), (None, 3)], SCHEMA))
    result_df = table.read()
    assert len(result_df.collect()) == 50_001
    assert sum_plan_metric(result_df, "Exchange", "shuffleRecordsWritten") < 20


def test_lookup_prunes_parquet_pages_by_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["user_id"], cluster_by=["user_id"]
    )
    KeyedTable(spark, str(tmp_path), SCHEMA, ["user_id"]).upsert(
        make_df(spark, [("unclustered", 0)], SCHEMA)
    )
    table.upsert(
        spark.range(400_000).select(col("id").alias("user_id"), lit(1).alias("fans"))
    )
    table.upsert(make_df(spark, [("7", 2), (None, 3)], SCHEMA))
    expected = [
        ("unclustered", 0),
        (None, 3),
        *((str(key), 1 + (key == 7)) for key in range(25)),
    ]
    result_df = table.lookup(make_df(spark, expected, SCHEMA).select("user_id"))
    assert_same_rows(result_df.collect(), expected)
    assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < 20_000


def test_stale_upsert_does_not_restore_deleted_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["user_id"], order=["fans"])
    table.upsert(make_df(spark, [("u1", 1), ("u2", 2), ("u2", 3)], SCHEMA))
    table.upsert(make_df(spark, [("u1", 9)], SCHEMA), delete_if=lit(True))
    table.compact()
    table.upsert(make_df(spark, [("u1", 5), ("u2", 1)], SCHEMA))
    assert_same_rows(table.read(), [("u2", 3)])


def test_compaction_limits_folder_count_without_double_counting(spark, tmp_path):
    table = AggregateTable(
        spark, str(tmp_path), "user_id string, fans bigint", {"fans": F.sum}
    )
    for fans in range(7):
        table.append(make_df(spark, [("u1", fans)], SCHEMA))
        table.compact_recent(max_folders=3)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read(), [("u1", 21)])
    assert_same_rows(table.read(before=3), [("u1", 3)])


@pytest.mark.parametrize("file_format", FORMATS)
def test_latest_snapshot_is_selected_even_if_empty(spark, tmp_path, file_format):
    snapshots = write_two_snapshots(spark, tmp_path, file_format)
    snapshots.export(make_df(spark, [], SCHEMA), utc("2024-01-03"))
    as_of_noon_df = snapshots.latest(utc("2024-01-01 12:00")).rows
    assert_same_rows(as_of_noon_df, FIRST_SNAPSHOT_ROWS)
    assert all("2024-01-01-00-00-00" in file for file in as_of_noon_df.inputFiles())
    assert_same_rows(snapshots.latest(utc("2024-01-02")).rows, SECOND_SNAPSHOT_ROWS)
    assert snapshots.latest().rows.isEmpty()
    with pytest.raises(MissingSnapshotError):
        snapshots.latest(utc("2023-12-31 23:59:59"))


def test_export_is_atomic_and_overwrites_only_matching_label(spark, tmp_path):
    snapshots = write_two_snapshots(spark, tmp_path)
    for day in ("2024-01-02", "2024-01-03"):
        with pytest.raises(Exception, match="lost"):
            snapshots.export(failing(spark), utc(day))
    assert_same_rows(snapshots.latest().rows, SECOND_SNAPSHOT_ROWS)
    snapshots.export(make_df(spark, [("u9", 9)], SCHEMA), utc("2024-01-02"))
    assert_same_rows(
        snapshots.all_rows().drop("snapshot_label"), [*FIRST_SNAPSHOT_ROWS, ("u9", 9)]
    )


def test_reads_snapshots_from_json_array_files(spark, tmp_path):
    item = {
        "business_id": {"S": "b1"},
        "stars": {"S": "4.5"},
        "is_open": {"N": "1"},
        "city": {"NULL": True},
    }
    (tmp_path / "backup-2024-01-01-00-00-00.json").write_text(
        json.dumps([item, {"business_id": {"S": "b2"}}])
    )
    (tmp_path / "backup-2024-01-02-00-00-00.json").write_text("[]")
    snapshots = SnapshotFiles(spark, str(tmp_path), BUSINESS.stored_schema)
    result_df = snapshots.latest(utc("2024-01-01")).rows.select(
        "business_id", "stars", "is_open", "city"
    )
    assert_same_rows(
        result_df, [("b1", Decimal("4.5"), 1, None), ("b2", None, None, None)]
    )
    assert snapshots.latest().rows.isEmpty()


@pytest.mark.parametrize("append", [False, True])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_load_snapshot_replaces_or_appends(spark, tmp_path, append, in_catalog):
    snapshots = write_two_snapshots(spark, tmp_path)
    target = open_warehouse_table(
        spark,
        f"catalog:dim_user_{append}" if in_catalog else str(tmp_path / "dim_user"),
    )
    for day in ("2024-01-01", "2024-01-02"):
        load_snapshot(snapshots, target, utc(day), str(tmp_path / "aside"), append)
    with pytest.raises(MissingSnapshotError):
        load_snapshot(
            snapshots, target, utc("2023-01-01"), str(tmp_path / "aside"), append
        )
    assert_same_rows(
        target.read(),
        FIRST_SNAPSHOT_ROWS + SECOND_SNAPSHOT_ROWS if append else SECOND_SNAPSHOT_ROWS,
    )


def test_failed_catalog_replace_preserves_existing_rows(spark):
    target = open_warehouse_table(spark, "catalog:dim_user_replaced")
    target.replace(make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA))
    with pytest.raises(Exception, match="lost"):
        target.replace(failing(spark))
    assert_same_rows(target.read(), FIRST_SNAPSHOT_ROWS)
    target.replace(target.read().where("fans = 1"))
    target.append(make_df(spark, SECOND_SNAPSHOT_ROWS, SCHEMA))
    assert_same_rows(target.read(), [FIRST_SNAPSHOT_ROWS[0], *SECOND_SNAPSHOT_ROWS])


def test_jdbc_replace_uses_single_transaction(spark, monkeypatch):
    connection = Mock()
    monkeypatch.setattr(DataFrameWriter, "jdbc", Mock())
    monkeypatch.setattr(JdbcTable, "_connect", lambda _: connection)
    execute = connection.createStatement.return_value.executeUpdate
    execute.side_effect = [0, OSError("made-up failure")]
    with pytest.raises(OSError):
        JdbcTable(spark, "jdbc:x://host/db", "dim_user").replace(
            make_df(spark, FIRST_SNAPSHOT_ROWS, SCHEMA)
        )
    assert [call.args[0].split()[0] for call in execute.call_args_list] == [
        "DELETE",
        "INSERT",
    ]
    assert connection.rollback.called and not connection.commit.called


def test_each_id_matches_exactly_one_jdbc_partition_predicate(spark):
    ids_df = make_df(
        spark, zip([None, "", "-a", "_", "0", "9z", "Ab", "az", "z", "é"]), "id string"
    )
    match_count = sum(
        expr(predicate).eqNullSafe(True).cast("int")
        for predicate in build_id_range_predicates("id")
    )
    assert_same_rows(ids_df.select(match_count).distinct(), [(1,)])


def test_malformed_records_are_quarantined(spark, tmp_path):
    snapshots = write_two_snapshots(spark, tmp_path)
    # Simulate a corrupt file with truncated JSON.
    Path(snapshots.folders()["2024-01-02-00-00-00"], "part-damaged.txt").write_text(
        '{"user_id": {"S"\n'
    )
    target = Table(spark, str(tmp_path / "dim_user"))
    label = load_snapshot(snapshots, target, utc("2024-01-02"), str(tmp_path / "aside"))
    assert_same_rows(target.read(), SECOND_SNAPSHOT_ROWS)
    assert_same_rows(
        Table(spark, str(tmp_path / "aside" / label)).read(),
        [(None, '{"user_id": {"S"')],
    )


def test_jdbc_location_requires_table_name(spark):
    assert open_warehouse_table(spark, "jdbc:x://host/db#dim_user") == JdbcTable(
        spark, "jdbc:x://host/db", "dim_user"
    )
    with pytest.raises(ValueError):
        open_warehouse_table(spark, "jdbc:x://host/db")


def test_scratch_uses_checkpoint_dir_and_releases_only_owned_results(spark):
    scratch = Scratch()
    owned_df = scratch.save(spark.range(3))
    other_df = Scratch().save(spark.range(3))
    owned_file = Path(owned_df.inputFiles()[0].removeprefix("file://"))
    assert owned_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    scratch.release(owned_df, other_df)
    assert not owned_file.exists() and other_df.count() == 3


def test_scratch_scope_releases_worker_thread_results_but_keeps_exports(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope():
        with scratch_scope() as inner_scope:
            intermediate_dfs = parallel_map(
                spark, materialize, [spark.range(2), spark.range(3)]
            )
            exported_df = inner_scope.export(
                intermediate_dfs[0].union(intermediate_dfs[1])
            )
        assert (
            not any(map(exists_on_disk, intermediate_dfs)) and exported_df.count() == 5
        )
    assert not exists_on_disk(exported_df)


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_facts_are_partitioned_by_month_and_readable_when_empty(spark, tmp_path):
    facts_df = make_df(
        spark,
        [(date(2023, 1, 31), 1), (date(2023, 2, 1), 2)],
        "review_date date, stars int",
    )
    february_df = store_by_month(facts_df, str(tmp_path)).where(
        "review_month = '2023-02-01'"
    )
    assert_same_rows(
        february_df.select(
            "stars", input_file_name().contains("review_month=2023-02-01")
        ),
        [(2, True)],
    )
    store_by_month(facts_df.where("stars > 5"), str(tmp_path))
    assert Table(spark, str(tmp_path)).read().columns == [
        "review_date",
        "stars",
        "review_month",
    ]
