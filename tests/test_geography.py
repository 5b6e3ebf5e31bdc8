"""Tests for competitor statistics in dense clusters, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np

from ratinglake.analytics.geography import compute_competitor_stats
from ratinglake.entities import BUSINESS
from tests.builders import records
from tests.comparing import assert_same_rows


def test_dense_cluster_competitor_stats_match_brute_force(spark, at_both_sizes):
    rng, count = np.random.default_rng(8), 2_000
    # Round to four decimal places so that some businesses have identical coordinates.
    coordinates = rng.normal([-33.0, 151.0], 0.002, (count, 2)).round(4)
    category_lists = rng.choice(
        ["A", "A, B", "B", "C", ""], count, p=[0.7, 0.1, 0.1, 0.05, 0.05]
    )
    stars = rng.choice([0.0, 1.0, 3.5, 5.0], count)

    latitude, longitude = np.radians(coordinates).T
    haversine = np.sin((latitude - latitude[:, None]) / 2) ** 2
    haversine += (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude - longitude[:, None]) / 2) ** 2
    )
    distance_metres = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine))
    has_category = np.array(
        [
            [category in categories for category in "ABC"]
            for categories in category_lists
        ]
    )
    is_competitor = (
        (distance_metres <= 500)
        & (has_category @ has_category.T)
        & ~np.eye(count, dtype=bool)
    )

    def build_expected_row(n: int) -> tuple:
        distances = distance_metres[n, is_competitor[n]].tolist()
        ratings = stars[is_competitor[n] & (stars >= 1)].tolist()
        return (
            f"id{n}",
            len(distances),
            min(distances, default=None),
            sum(ratings) / len(ratings) if ratings else None,
        )

    businesses = [
        {
            "latitude": point[0],
            "longitude": point[1],
            "categories": categories,
            "stars": rating,
            "is_open": 1,
        }
        for point, categories, rating in zip(
            coordinates.tolist(), category_lists.tolist(), stars.tolist()
        )
    ]
    assert_same_rows(
        compute_competitor_stats(records(spark, BUSINESS, businesses)),
        map(build_expected_row, range(count)),
    )


def test_dense_cluster_without_shared_categories_generates_no_pairs(spark):
    # A pairwise comparison of these businesses would evaluate ten billion pairs.
    businesses_df = spark.range(100_000).selectExpr(
        "string(id) AS business_id",
        "string(id) AS categories",
        "10 + id / 1e8 AS latitude",
        "20D AS longitude",
        "3D AS stars",
        "1 AS is_open",
    )
    assert_same_rows(
        compute_competitor_stats(businesses_df).groupBy("competitors").count(),
        [(0, 100_000)],
    )
