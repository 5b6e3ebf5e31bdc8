"""Tests for the shuffle volume and partitioning of the dashboard's review cube."""

from __future__ import annotations

import re

from ratinglake.analytics.star import build_review_cube
from ratinglake.entities import BUSINESS, REVIEW
from tests.builders import records
from tests.comparing import assert_same_rows
from tests.metering import metered


def make_review_cube(spark, size: int, sizing_df=None):
    reviews = [
        {
            "user_id": f"u{n}",
            "business_id": "b",
            "stars": 4,
            "date": "2023-01-01 00:00:00",
        }
        for n in range(size)
    ]
    businesses_df = records(spark, BUSINESS, [{"business_id": "b", "state": "AZ"}])
    return build_review_cube(records(spark, REVIEW, reviews), businesses_df, sizing_df)


def test_reviewers_are_not_reshuffled_per_grouping_set(spark, tmp_path):
    with metered(spark, tmp_path / "log") as metrics:
        assert_same_rows(
            make_review_cube(spark, 1_000).select("reviews", "reviewers", "businesses"),
            [(1_000, 1_000, 1)] * 8,
        )
    assert 0 < metrics.shuffled_rows < 3_000


def test_partition_count_scales_with_review_count(spark, capsys):
    def get_partition_count(num_reviews: int) -> int:
        make_review_cube(
            spark, 1, spark.range(num_reviews).selectExpr("'b' AS business_id")
        ).explain()
        return max(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*member#\d+, (\d+)\)",
                    capsys.readouterr().out,
                ),
            )
        )

    assert get_partition_count(10_000_000) >= 9 * get_partition_count(1_000_000)
