"""Model tests: holdout accuracy, data leakage, and valid output on edge-case rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, datediff, explode, lit, when

from ratinglake.entities import BUSINESS, REVIEW, USER
from ratinglake.functions.text import category_set
from ratinglake.models.closure import predict_closure_risk
from ratinglake.models.fake_accounts import fake_account_model
from ratinglake.models.forecast import FORECAST_START, forecast_volumes
from ratinglake.models.ratings import compute_adjusted_ratings, predict_ratings
from ratinglake.models.recommendations import recommend
from ratinglake.models.segments import MEASURES, segment_users
from ratinglake.models.suspicion import compute_suspicion_scores
from ratinglake.models.training import TRAINING_CUTOFF, split_by_time
from ratinglake.models.usefulness import predict_usefulness
from ratinglake.network.links import FriendNetwork
from ratinglake.operators.reviews import filter_dated, filter_rated
from ratinglake.sources.dataset import Dataset
from tests.builders import records
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def sample(spark, large_sample_dir) -> Dataset:
    return Dataset(spark, large_sample_dir)


@pytest.fixture
def awkward(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def overwrite_column_since(reviews, start_date: date, column: str, value):
    return reviews.withColumn(
        column, when(col("date") >= str(start_date), value).otherwise(col(column))
    )


def test_adjusted_ratings_match_closed_form_ridge_solution(awkward, at_both_sizes):
    reviews = (
        filter_rated(awkward.reviews())
        .select("user_id", "business_id", "stars")
        .dropna()
        .toPandas()
    )
    businesses = pd.get_dummies(reviews.business_id)
    design = np.hstack([businesses, pd.get_dummies(reviews.user_id)]).astype(float)
    mean = reviews.stars.mean()
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (reviews.stars - mean),
    )
    raw_stars = reviews.groupby("business_id").stars
    expected = zip(
        businesses.columns,
        raw_stars.size().tolist(),
        raw_stars.mean().tolist(),
        (mean + biases).tolist(),
    )
    assert_same_rows(
        compute_adjusted_ratings(awkward.reviews()), expected, tolerance=5e-4
    )


def test_predicted_ratings_outperform_training_mean_baseline(sample):
    mean = (
        split_by_time(sample.reviews(), TRAINING_CUTOFF)[0].agg(avg("stars")).first()[0]
    )
    result = predict_ratings(sample.reviews()).toPandas()
    assert result.predicted_stars.between(1, 5).all()
    assert np.linalg.norm(result.predicted_stars - result.stars) < 0.9 * np.linalg.norm(
        mean - result.stars
    )


def test_holdout_stars_do_not_leak_into_predicted_ratings(awkward):
    flipped = overwrite_column_since(
        awkward.reviews(), TRAINING_CUTOFF, "stars", 6 - col("stars")
    )
    assert_same_rows(
        predict_ratings(flipped).drop("stars"),
        predict_ratings(awkward.reviews()).drop("stars"),
    )


def test_predicted_rating_defaults_to_three_stars_without_training_data(spark):
    reviews = records(spark, REVIEW, [{"stars": 5, "date": "2023-08-01 00:00:00"}])
    assert_same_rows(predict_ratings(reviews).select("predicted_stars"), [(3.0,)])


def test_useful_reviews_score_higher(sample):
    result = predict_usefulness(sample.reviews()).toPandas()
    assert result.probability.between(0, 1).all()
    assert compute_roc_auc(result.was_useful, result.probability) > 0.66


def test_holdout_votes_do_not_leak_into_predicted_usefulness(awkward):
    original = predict_usefulness(awkward.reviews()).drop("was_useful")
    perturbed = predict_usefulness(
        overwrite_column_since(awkward.reviews(), TRAINING_CUTOFF, "useful", 9)
    ).drop("was_useful")
    assert_same_rows(perturbed, original)
    assert original.toPandas().probability.between(0, 1).all()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_closed_businesses_have_higher_risk(spark, request, folder):
    data = Dataset(spark, request.getfixturevalue(folder))
    result = predict_closure_risk(data.reviews(), data.businesses()).toPandas()
    assert compute_roc_auc(result.closed, result.risk) > 0.75


def test_own_label_does_not_leak_into_closure_risk(awkward):
    def predict_with_status(is_open: int) -> float:
        status = when(col("business_id") == "hot", is_open).otherwise(col("is_open"))
        result = predict_closure_risk(
            awkward.reviews(), awkward.businesses().withColumn("is_open", status)
        ).toPandas()
        assert result.risk.between(0, 1).all()
        return result.set_index("business_id").risk["hot"]

    assert predict_with_status(0) == pytest.approx(predict_with_status(1))


def get_visits_by_user(reviews) -> dict[str, set]:
    visits = defaultdict(set)
    for user, business in collect_sorted_rows(
        reviews.dropna(subset="user_id").select("user_id", "business_id")
    ):
        visits[user].add(business)
    return visits


def get_open_business_ids(data: Dataset) -> set[str]:
    return {row.business_id for row in data.businesses().where("is_open = 1").collect()}


def test_recommendations_outperform_popularity_baseline(sample):
    train_df, holdout_df = split_by_time(sample.reviews(), TRAINING_CUTOFF)
    past = get_visits_by_user(train_df)
    future = get_visits_by_user(holdout_df)
    counts = Counter(
        business for (business,) in collect_sorted_rows(train_df.select("business_id"))
    )
    by_popularity = sorted(
        get_open_business_ids(sample),
        key=lambda business: (-counts[business], business),
    )
    baseline_hits = sum(
        len(
            future[user].intersection(
                islice(
                    (business for business in by_popularity if business not in seen), 10
                )
            )
        )
        for user, seen in past.items()
    )
    recommended = collect_sorted_rows(recommend(sample.reviews(), sample.businesses()))
    assert (
        sum(business in future[user] for user, _, business, _ in recommended)
        > 1.2 * baseline_hits
    )


def test_recommends_up_to_k_unvisited_open_businesses_per_user(awkward, at_both_sizes):
    past = get_visits_by_user(split_by_time(awkward.reviews(), TRAINING_CUTOFF)[0])
    eligible = get_open_business_ids(awkward)
    result = (
        recommend(awkward.reviews(), awkward.businesses(), places=5)
        .toPandas()
        .sort_values("place")
    )
    assert set(result.user_id) <= past.keys()
    for user, seen in past.items():
        user_recs = result[result.user_id == user]
        assert list(user_recs.place) == list(range(1, min(5, len(eligible - seen)) + 1))
        assert (
            user_recs.business_id.is_unique
            and set(user_recs.business_id) <= eligible - seen
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_segments_are_compact_and_centroid_distances_are_exact(sample):
    users = sample.users().join(segment_users(sample.users()), "user_id").toPandas()
    features = np.log1p(users[list(MEASURES)].fillna(0).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    distances = np.linalg.norm(features.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert users.distance.values == pytest.approx(distances[users.index, users.segment])
    assert (distances.argmin(axis=1) == users.segment).mean() > 0.95
    assert (users.distance**2).mean() < 1.5


@pytest.mark.parametrize("fans", [[None], [None, -1, 0], [0, 0, 5]])
def test_users_with_equal_features_share_a_segment(spark, fans):
    result = segment_users(
        records(spark, USER, [{"fans": count, "useful": 2} for count in fans])
    ).toPandas()
    assert len(result) == len(fans) and result.distance.values == pytest.approx(
        0, abs=1e-9
    )


def test_forecast_outperforms_prior_year_mean_baseline(sample):
    prior_year = filter_dated(sample.reviews()).where(
        datediff(lit(FORECAST_START), "review_date").between(1, 364)
    )
    categories = prior_year.join(sample.businesses(), "business_id").select(
        explode(category_set("categories"))
    )
    result = forecast_volumes(sample.reviews(), sample.businesses()).toPandas()
    baseline = (
        result.category.map(
            Counter(category for (category,) in collect_sorted_rows(categories))
        )
        / 364
    )
    errors = [
        ((predicted - result.actual_reviews) ** 2).sum()
        for predicted in (result.forecast_reviews, baseline)
    ]
    assert errors[0] < 0.85 * errors[1]


def test_forecast_covers_full_horizon_without_leakage(spark):
    businesses = records(
        spark, BUSINESS, [{"categories": "Old, Old, "}, {"categories": "New"}]
    )
    past = [
        {"business_id": "id0", "date": f"{day} 23:59:59"}
        for day in ("1970-01-01", "2023-12-03")
    ]
    future = [
        {"business_id": business, "date": "2023-12-04 00:00:00"}
        for business in ("id0", "id0", "id1", None)
    ]
    result = forecast_volumes(records(spark, REVIEW, past + future), businesses)
    expected = [
        ("Old", FORECAST_START + timedelta(day), 0 if day else 2) for day in range(28)
    ]
    assert_same_rows(result.drop("forecast_reviews"), expected)
    past_only_result = forecast_volumes(records(spark, REVIEW, past), businesses)
    assert_same_rows(
        result.drop("actual_reviews"), past_only_result.drop("actual_reviews")
    )


def test_synthetic_fraud_ring_has_highest_suspicion_scores(spark, at_both_sizes):
    # Synthetic data: genuine users, plus a fraud ring of friends who give the same businesses 5 stars on the same days.
    rng = random.Random(1)
    genuine = [f"h{n}" for n in range(60)]
    ring = [f"ring{n}" for n in range(6)]
    visits = [
        (
            rng.choice([*genuine, None]),
            rng.randrange(30),
            rng.randrange(700),
            rng.randint(1, 5),
        )
        for _ in range(600)
    ]
    visits += [
        (user, target, 100 * target, 5) for user in ring for target in range(3)
    ] + [("one_off", 1, 3, 1)]
    reviews = [
        {
            "user_id": user,
            "business_id": f"id{business}",
            "date": f"{date(2022, 1, 1) + timedelta(day)} 12:00:00",
            "stars": stars,
        }
        for user, business, day, stars in visits
    ]
    users = [
        {"user_id": user, "friends": ",".join(rng.sample(group, 4))}
        for group in (genuine, ring)
        for user in group
    ]
    network = FriendNetwork.of(records(spark, USER, users))
    businesses = records(spark, BUSINESS, [{"state": "PA"}] * 25)
    scores = compute_suspicion_scores(
        records(spark, REVIEW, reviews), businesses, network
    )

    result = scores.toPandas().sort_values("score", ascending=False)
    assert (
        set(result.user_id) == {*genuine, *ring, "one_off"}
        and result.score.between(0, 1).all()
    )
    assert set(result.user_id[:6]) == set(ring)
    assert set(result.main_signal[:6]) <= {"in_burst", "with_friends"}


def test_detects_fake_accounts_without_label_leakage(spark, large_sample_dir):
    scores = fake_account_model(spark, large_sample_dir).toPandas()
    assert (
        scores.user_id.is_unique
        and scores.score.between(0, 1).all()
        and scores.verdict.isna().any()
    )
    labeled = scores[scores.verdict.isin(["fake", "genuine"])]
    assert ((labeled.score > 0.5) == (labeled.verdict == "fake")).mean() > 0.88
    assert compute_roc_auc(labeled.verdict == "fake", labeled.score) > 0.92
