"""Tests for multi-day backfills from the archive."""

from __future__ import annotations

import random
from datetime import timedelta

from ratinglake.entities import BUSINESS, REVIEW, USER
from ratinglake.functions.times import utc
from ratinglake.plans import exports
from ratinglake.plans.refresh import daily_refresh
from tests.builders import START_TIME, records
from tests.comparing import assert_same_rows
from tests.metering import metered


def test_three_day_refresh_shuffles_each_review_once(spark, tmp_path):
    review = {
        "arrived_at": utc("2023-01-01"),
        "stars": 4,
        "date": "2023-01-01 00:00:00",
    }
    for entity, rows in ((REVIEW, [review] * 2_000), (BUSINESS, [{}]), (USER, [{}])):
        records(spark, entity, rows).write.parquet(
            f"{tmp_path}/{entity.name}_records.parquet"
        )
    with metered(spark, tmp_path / "log") as metrics:
        counts = daily_refresh(spark, str(tmp_path)).where(
            "warehouse_table = 'fact_review'"
        )
    assert_same_rows(
        counts.select("exported", "rejected", "loaded"), [(2_000, 0, 2_000)] * 3
    )
    assert 0 < metrics.shuffled_rows < 2 * 2_000


def test_as_of_tables_follow_seq_regardless_of_arrival_order(spark):
    rng = random.Random(2)
    days = [START_TIME + timedelta(days=day) for day in range(10)]
    rows = [
        {"review_id": rng.choice([None, *"abcdef"]), "arrived_at": rng.choice(days)}
        for _ in range(60)
    ]
    archive = records(spark, REVIEW, rows)
    tables = exports.rebuild_tables_as_of(archive, REVIEW, days[8::-1])
    for day in days[:9]:
        assert_same_rows(
            tables[day],
            exports.rebuild_table_as_of(archive, REVIEW, day).drop("arrived_at"),
        )
