"""Streaming rating aggregates: ratings per business and daily sentiment per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ratinglake.entities import REVIEW
from ratinglake.functions.ratings import SENTIMENTS, has_sentiment, is_rating
from ratinglake.functions.times import SECONDS_PER_DAY, utc_date, is_within_seconds
from ratinglake.operators.reviews import mean_stars, filter_rated_and_dated
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.review_totals import COUNTED, ReviewTotals
from ratinglake.sources.tables import AggregateTable
from ratinglake.streaming.arrivals import is_new, with_batch_time
from ratinglake.streaming.live import StreamingReport


class LiveBusinessRating(StreamingReport):
    """Maintains each business's review count and average rating over the latest version of each review.

    Handles new reviews, edits and reviews reassigned to another business.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ratings = ReviewTotals(
            spark, path, {"business_id": "string"}, ["star_sum", "negative"]
        )
        super().__init__(path, self.ratings.versions, self.ratings.totals)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "review_id",
            "seq",
            "business_id",
            (is_rating() & col("business_id").isNotNull()).alias(COUNTED),
            col("stars").alias("star_sum"),
            has_sentiment("negative").cast("int").alias("negative"),
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self.ratings.fold(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.ratings.totals.read().select(
            "business_id", "reviews", "star_sum", mean_stars(), "negative"
        )


class DailySentiment(StreamingReport):
    """Counts ratings by sentiment per review date and state. Those delayed over ``grace_seconds`` count as late.

    Duplicate ratings count once. If an on-time duplicate is processed after a late one, the rating is
    retracted from ``late``, so the result is independent of processing order.
    """

    COUNTS = (*SENTIMENTS, "late")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        businesses: DataFrame,
        grace_seconds: int = 2 * SECONDS_PER_DAY,
    ) -> None:
        self.states = businesses.select("business_id", "state")
        self.grace_seconds = grace_seconds
        schema = ", ".join(
            [
                "review_date date",
                "state string",
                *(f"{name} bigint" for name in self.COUNTS),
            ]
        )
        self.days = AggregateTable(
            spark, f"{path}/days", schema, dict.fromkeys(self.COUNTS, F.sum)
        )
        super().__init__(path, self.days)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_on_time = is_within_seconds("review_ts", "arrived_at", self.grace_seconds)
        return (
            filter_rated_and_dated(stream.where(col("review_id").isNotNull()))
            .transform(with_batch_time)
            .groupBy("review_id", "business_id", "stars", "review_ts")
            .agg(
                is_new().alias("first_seen"), is_new(is_on_time).alias("first_on_time")
            )
            .where(col("first_seen") | col("first_on_time"))
            .drop("review_id")
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        is_on_time = col("first_on_time")
        business_counts = batch_df.groupBy(
            "business_id", utc_date("review_ts").alias("review_date")
        ).agg(
            *(
                count_if(is_on_time & has_sentiment(name)).alias(name)
                for name in SENTIMENTS
            ),
            (count_if("first_seen") - count_if(is_on_time)).alias("late"),
        )
        self.days.append(
            business_counts.join(self.states, "business_id", "left"), batch_id
        )

    def read(self) -> DataFrame:
        return self.days.read()


def stream_live_business_rating(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each business's review count and rating as reviews are added, edited or reassigned."""
    report = LiveBusinessRating(
        spark, Lake.at(spark, root).stream("live_business_rating")
    )
    return report.run(Dataset(spark, data_dir).record_stream(REVIEW), interval)


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate sentiment by state and review date, counting ratings more than two days late separately."""
    dataset = Dataset(spark, data_dir)
    path = Lake.at(spark, root).stream("daily_sentiment")
    with cached(dataset.businesses().select("business_id", "state")) as businesses:
        return DailySentiment(spark, path, businesses).run(
            dataset.record_stream(REVIEW), interval
        )
