"""Test audience similarity against brute force, including skew from users who review nearly every business."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, format_string

from ratinglake.analytics.audiences import find_similar_audiences
from ratinglake.operators.skew import HOT_KEY_ROWS_SETTING
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.metering import metered


def brute_force_audiences(reviews: list[tuple[str, str]], places: int) -> list[tuple]:
    audiences = defaultdict(set)
    for business_id, user_id in reviews:
        audiences[business_id].add(user_id)
    rows = []
    for business_id, users in audiences.items():
        candidates = [
            (
                -len(users & other_users) / len(users | other_users),
                -len(users & other_users),
                other_id,
            )
            for other_id, other_users in audiences.items()
            if other_id != business_id and len(users & other_users) >= 3
        ]
        top_matches = enumerate(sorted(candidates)[:places], start=1)
        rows += [
            (business_id, rank, other_id, -neg_shared, -neg_similarity)
            for rank, (neg_similarity, neg_shared, other_id) in top_matches
        ]
    return rows


# These thresholds treat no users, five users and most users as hot keys, respectively.
@pytest.mark.parametrize("hot_key_rows", [100_000, 100, 1])
def test_top_matches_are_exact(spark, hot_key_rows):
    rng = random.Random(4)
    review_counts = [
        110,
        100,
        90,
        80,
        60,
        30,
        20,
        *rng.choices([1, 2, 5, 5, 6, 9], k=120),
    ]
    reviews = [
        (f"b{n}", f"u{user}")
        for user, count in enumerate(review_counts)
        for n in rng.sample(range(120), count)
    ]
    reviews_df = make_df(
        spark,
        [*reviews, *reviews[:50], (None, "u1"), ("b1", None)],
        "business_id string, user_id string",
    )
    spark.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
    try:
        assert_same_rows(
            find_similar_audiences(reviews_df, places=4),
            brute_force_audiences(reviews, places=4),
        )
    finally:
        spark.conf.unset(HOT_KEY_ROWS_SETTING)


def test_pairs_with_too_few_shared_users_are_not_shuffled(spark, tmp_path):
    # Each user reviews one line of a 31x31 grid, and two lines intersect at most once. Three more users share a pair.
    lines = [(slope, intercept) for slope in range(16) for intercept in range(31)]
    reviews = [
        (f"b{x}-{(slope * x + intercept) % 31}", f"u{slope}-{intercept}")
        for slope, intercept in lines
        for x in range(31)
    ]
    reviews += [
        (business_id, user_id) for business_id in ("b0-0", "b1-1") for user_id in "xyz"
    ]
    with metered(spark, tmp_path / "log") as metrics:
        matches_df = find_similar_audiences(
            make_df(spark, reviews, "business_id string, user_id string")
        )
        assert_same_rows(matches_df, brute_force_audiences(reviews, places=10))
    assert 0 < metrics.shuffled_rows < 6 * len(reviews)


def test_avoids_pair_explosion_with_hundreds_of_hot_users(spark):
    # Each of the 200 users has two million pairs of businesses.
    business_id = format_string("b%04d", floor(col("id") / 200)).alias("business_id")
    reviews_df = spark.range(400_000).select(
        business_id, (col("id") % 200).cast("string").alias("user_id")
    )
    match_counts_df = (
        find_similar_audiences(reviews_df, places=1)
        .groupBy("other_business_id", "shared_reviewers")
        .count()
    )
    assert_same_rows(match_counts_df, [("b0000", 200, 1_999), ("b0001", 200, 1)])


def test_avoids_pair_explosion_when_a_few_users_review_every_business(spark):
    # Generating all pairs of these businesses would produce more than a billion rows.
    business_id = format_string("b%05d", floor(col("id") / 4)).alias("business_id")
    reviews_df = spark.range(200_000).select(
        business_id, (col("id") % 4).cast("string").alias("user_id")
    )
    match_counts_df = (
        find_similar_audiences(reviews_df, places=1)
        .groupBy("other_business_id", "shared_reviewers", "similarity")
        .count()
    )
    assert_same_rows(
        match_counts_df, [("b00000", 4, 1.0, 49_999), ("b00001", 4, 1.0, 1)]
    )
