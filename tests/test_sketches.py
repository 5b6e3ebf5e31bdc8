"""Tests that compare sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ratinglake.analytics import sketches
from ratinglake.entities import REVIEW
from ratinglake.operators.reviews import filter_dated
from ratinglake.sources.dataset import Dataset
from tests.builders import START_TIME
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data(request, spark) -> Dataset:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return Dataset(spark, request.getfixturevalue(request.param))


def test_approx_distinct_reviewers_are_within_tolerance_at_every_grain(data):
    states = dict(collect_sorted_rows(data.businesses().select("business_id", "state")))
    exact = defaultdict(set)
    for user, business, day in collect_sorted_rows(
        filter_dated(data.reviews()).select("user_id", "business_id", "review_date")
    ):
        state = states.get(business)
        month = day.replace(day=1)
        if user is not None:
            exact["state_month", state, month].add(user)
            exact["state", state, None].add(user)
            exact["month", None, month].add(user)
            exact["total", None, None].add(user)
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            sketches.approx_distinct_reviewers(data.spark, data.folder)
        )
    }
    assert estimates == {
        group: pytest.approx(len(users), rel=0.04) for group, users in exact.items()
    }


def test_lag_quantiles_are_within_rank_error_bound(data):
    first_seqs = (
        data.records(REVIEW)
        .dropna(subset="review_id")
        .groupBy("review_id")
        .agg(F.min("seq").alias("seq"))
    )
    lags = defaultdict(list)
    first_versions = filter_dated(data.records(REVIEW)).join(first_seqs, "seq")
    for arrived_at, review_ts in collect_sorted_rows(
        first_versions.select("arrived_at", "review_ts")
    ):
        lags[arrived_at.date().replace(day=1)].append(
            (arrived_at - review_ts).total_seconds() // 1
        )

    estimates = collect_sorted_rows(
        sketches.approx_arrival_lag_quantiles(data.spark, data.folder)
    )
    assert [row[0] for row in estimates] == sorted(lags)
    for month, count, *quantiles, max_lag in estimates:
        exact = sorted(lags[month])
        assert (count, max_lag) == (len(exact), exact[-1])
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in exact
            assert bisect_left(exact, lag) <= (probability + 0.002) * count
            assert bisect_right(exact, lag) >= (probability - 0.002) * count


def assert_heavy_hitters(records) -> None:
    rows = collect_sorted_rows(
        records.dropna(subset="business_id").select("arrived_at", "business_id")
    )
    exact = Counter((arrived_at.year, business) for arrived_at, business in rows)
    totals = Counter(arrived_at.year for arrived_at, _ in rows)
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.find_heavy_hitter_businesses(records))
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * totals[key[0]]
    } <= reported.keys()
    for key, (estimate, total) in reported.items():
        assert total == totals[key[0]]
        assert (
            exact[key] >= 0.004 * total and abs(estimate - exact[key]) <= 0.001 * total
        )


def test_finds_heavy_hitter_businesses(data):
    assert_heavy_hitters(data.records(REVIEW))


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    business = (
        when(row_id % 200 < 20, row_id % 200).otherwise(row_id + 200).cast("string")
    )
    assert_heavy_hitters(
        spark.range(200_000).select(
            lit(START_TIME).alias("arrived_at"), business.alias("business_id")
        )
    )


def test_audience_overlap_approximates_jaccard_for_all_category_pairs(data):
    categories_by_business = dict(
        collect_sorted_rows(data.businesses().select("business_id", "categories"))
    )
    audiences = defaultdict(set)
    for user, business in collect_sorted_rows(
        data.reviews().select("user_id", "business_id").dropna()
    ):
        for category in filter(
            None, (categories_by_business.get(business) or "").split(", ")
        ):
            audiences[category].add(user)
    exact = {
        (left, right): len(audiences[left] & audiences[right])
        / len(audiences[left] | audiences[right])
        for left, right in combinations(sorted(audiences), 2)
    }
    estimates = collect_sorted_rows(
        sketches.approx_category_audience_overlap(data.spark, data.folder)
    )
    assert len(estimates) == len(exact)
    assert {row[:2]: row[2] for row in estimates} == pytest.approx(exact, abs=0.05)
