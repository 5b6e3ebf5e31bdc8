"""Tests for batch job idempotency, crash recovery, and the resulting state of the lake."""

from __future__ import annotations

import pytest

from ratinglake.entities import USER
from ratinglake.functions.times import utc
from ratinglake.jobs import JOBS
from ratinglake.plans import refresh
from ratinglake.plans.aggregates import (
    daily_aggregate,
    daily_aggregate_incremental,
    daily_totals,
)
from ratinglake.plans.change_capture import snapshot_change_capture
from ratinglake.plans.maintenance import review_table_merge
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table
from tests.builders import records
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "name",
    [
        "files_to_dashboard",
        "change_feed_apply",
        "user_warehouse_load",
        "review_snapshot_export",
        "live_warehouse_reports",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    first_run = collect_sorted_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
    assert first_run
    assert_same_rows(JOBS[name](spark, awkward_dir, str(tmp_path)), first_run)


def test_merge_rerun_reports_no_changes(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        review_table_merge(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))
    assert_same_rows(
        second_run.select("outcome").distinct(), [("unchanged",), ("untouched",)]
    )


def test_incremental_aggregate_is_idempotent_and_matches_full_aggregate(
    spark, awkward_dir, tmp_path
):
    assert not daily_aggregate_incremental(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert daily_aggregate_incremental(spark, awkward_dir, str(tmp_path)).isEmpty()
    stored = daily_totals(
        spark, Lake(spark, str(tmp_path)).warehouse("daily_totals")
    ).totals.read()
    assert_same_rows(
        stored, daily_aggregate(spark, awkward_dir).select(*stored.columns)
    )


def test_interrupted_refresh_resumes_from_existing_export(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    day = utc("2024-01-01")
    users = records(
        spark, USER, [{"user_id": " u1 ", "average_stars": 4.0}, {"user_id": "u2"}]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh, "store", None)
        refresh.refresh_entity(users, USER, lake, day)

    resumed = refresh.refresh_entity(users.limit(0), USER, lake, day)
    assert_same_rows(resumed.loaded.select("user_id"), [("u1",)])
    assert_same_rows(
        resumed.rejected.select("user_id", "reject_reason"), [("u2", "bad_stars")]
    )


def test_rerunning_earlier_day_rolls_back_only_when_requested(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))

    def refresh_and_count_users(day: int, **options) -> int:
        users = records(spark, USER, [{"average_stars": 4.0}] * day)
        assert (
            refresh.refresh_entity(
                users, USER, lake, utc(f"2024-01-0{day}"), **options
            ).loaded.count()
            == day
        )
        return Table(spark, lake.warehouse(USER.warehouse_table)).read().count()

    assert [
        refresh_and_count_users(1),
        refresh_and_count_users(3),
        refresh_and_count_users(1),
    ] == [1, 3, 3]
    assert [refresh_and_count_users(1, roll_back=True), refresh_and_count_users(3)] == [
        1,
        3,
    ]


def test_changes_are_partitioned_by_table_and_snapshot(spark, awkward_dir, tmp_path):
    changes = snapshot_change_capture(spark, awkward_dir, str(tmp_path))
    partition_dirs = list(tmp_path.glob("tables/snapshot_changes/*/table=*/snapshot=*"))
    assert (
        len(partition_dirs)
        == changes.select("source_table", "snapshot_label").distinct().count()
    )
