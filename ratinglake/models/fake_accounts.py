"""Fake account detection for users with held reviews, trained on moderator verdicts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    size,
    stddev_pop,
    unix_date,
    xxhash64,
    zeroifnull,
)

from ratinglake.functions.ratings import is_extreme, sentiment
from ratinglake.models.training import fit_logistic_regression
from ratinglake.operators.dedup import latest_per_key
from ratinglake.operators.frames import union_all
from ratinglake.operators.reviews import (
    mean_stars,
    filter_rated,
    filter_rated_and_dated,
    aggregate_stars,
)
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.session import parallel_map
from ratinglake.sources.dataset import Dataset

# Reviews of one business with the same sentiment may belong to one campaign if they are at most this many days apart.
CAMPAIGN_DAYS = 3
REG_PARAM = 0.01


def compute_account_signals(
    held: DataFrame, published: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute features for each user with a rated, dated review in ``held``.

    The features measure rating extremity, burstiness, geographic spread and coordination with other reviews.
    """
    reviews = (
        filter_rated_and_dated(held)
        .where(col("user_id").isNotNull())
        .withColumn("leaning", sentiment())
    )
    reviews = materialize(
        reviews.select(
            "review_id", "user_id", "business_id", "stars", "leaning", "review_date"
        )
    )
    business_stats = aggregate_stars(filter_rated(published), "business_id").select(
        "business_id", "reviews", mean_stars()
    )
    business_stats = materialize(
        business_stats.join(
            businesses.select("business_id", "state"), "business_id", "full"
        )
    )

    # Pre-aggregate by day so that each window partition has at most one row per date.
    burst_keys = ["business_id", "leaning", "review_date"]
    date_window = Window.partitionBy(*burst_keys[:2]).orderBy(unix_date("review_date"))
    nearby_review_count = (
        F.sum("count").over(date_window.rangeBetween(-CAMPAIGN_DAYS, CAMPAIGN_DAYS)) - 1
    )
    bursts = materialize(
        reviews.groupBy(*burst_keys)
        .count()
        .select(*burst_keys, nearby_review_count.alias("company"))
    )

    enriched = skew_join(reviews, business_stats, ["business_id"], ["review_id"])
    enriched = skew_join(enriched, bursts, burst_keys, ["review_id"], count_in=reviews)
    popularity = log1p(zeroifnull("reviews"))
    review_count = count("*")
    signals = {
        "volume": log(review_count),
        "extreme": count_if(is_extreme()) / review_count,
        "contrary": avg(F.abs(col("stars") - col("mean_stars"))),
        "spread": stddev_pop("stars"),
        "days": size(collect_set("review_date")) / review_count,
        "states": count_distinct("state") / review_count,
        "fame": avg(popularity),
        "in_company": count_if(col("company") > 1) / review_count,
        "odd_company": avg(log1p("company") / (1 + popularity)),
    }
    return enriched.groupBy("user_id").agg(
        *(zeroifnull(signal).alias(name) for name, signal in signals.items())
    )


def score_fake_accounts(
    signals: DataFrame, verdicts: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return ``(user_id, verdict, score)``: the latest verdict, if any, and the predicted probability of ``fake``.

    Scores are out-of-fold predictions, so a high score for a ``genuine`` user may indicate a mislabelled account.
    """
    latest_verdicts = latest_per_key(verdicts, ["user_id"], ["verdict_seq"]).select(
        "user_id", "verdict"
    )
    features = VectorAssembler(
        inputCols=signals.columns[1:], outputCol="features"
    ).transform(signals)
    examples = materialize(
        features.join(latest_verdicts, "user_id", "left").withColumns(
            {
                "label": col("verdict") == "fake",
                "fold": pmod(xxhash64("user_id"), lit(n_folds)),
            }
        )
    )
    labelled = examples.where(col("verdict").isin("fake", "genuine"))

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        return fit_logistic_regression(labelled.where(~in_fold), REG_PARAM)(
            examples.where(in_fold)
        )

    scored = union_all(parallel_map(examples.sparkSession, score_fold, range(n_folds)))
    return scored.select("user_id", "verdict", col("probability").alias("score"))


def fake_account_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with held reviews by how likely moderators are to label them fake."""
    data = Dataset(spark, data_dir)
    signals = compute_account_signals(
        data.held_reviews(), data.reviews(), data.businesses()
    )
    return score_fake_accounts(signals, data.account_verdicts())
