"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from ratinglake.entities import REVIEW
from ratinglake.functions.times import utc
from ratinglake.jobs import JOBS
from ratinglake.quality.topics import find_invalid_messages
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.snapshots import SnapshotArchive
from ratinglake.sources.topics import FolderTopic


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_sentiment_prunes_columns_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["customer_sentiment"](spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "seq:bigint,business_id:string,state:string",
        "seq:bigint,review_id:string,business_id:string,stars:int",
    ]
    assert plan.count("row_number(), 1, Partial") == 2


def test_payload_is_parsed_once_regardless_of_filters(spark, sample_dir, plan_of):
    plan = plan_of(
        find_invalid_messages(Dataset(spark, sample_dir).messages(REVIEW), REVIEW)
    )
    # The second from_json is the syntax check, which runs only on payloads where the first hit a parse error.
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == ["items", "error"]


def test_time_and_snapshot_filters_are_pushed_down(spark, sample_dir, plan_of):
    data = Dataset(spark, sample_dir)
    replay = FolderTopic(spark, data.path("review_messages")).read(
        since=utc("2024-01-04")
    )
    assert "GreaterThanOrEqual(sent_at" in plan_of(replay)
    snapshot = SnapshotArchive(data.snapshot_entries(), REVIEW).latest()
    assert f"EqualTo(snapshot_label,{snapshot.label})" in plan_of(snapshot.rows)


def test_large_dimensions_are_salted_and_never_broadcast(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(JOBS["star_join"](spark, awkward_dir))
    assert "_salt" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_category_audience_overlap",
        "category_pairs",
        "nearby_competitors",
        "review_business_as_of",
        "source_file_audit",
    ],
)
def test_no_cross_joins_or_python_workers(
    spark, awkward_dir, as_if_large, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(JOBS[name](spark, awkward_dir))
    )
