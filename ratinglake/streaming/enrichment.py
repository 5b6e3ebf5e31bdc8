"""Enrichment of the review stream with business and user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ratinglake.analytics.star import join_dimensions
from ratinglake.entities import BUSINESS, REVIEW
from ratinglake.functions.ratings import sentiment
from ratinglake.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    is_within_seconds,
)
from ratinglake.operators.json_records import decode_records
from ratinglake.operators.skew import skew_join
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable, Table, AggregateTable
from ratinglake.sources.topics import POSITION
from ratinglake.streaming.arrivals import deduplicate_stream
from ratinglake.streaming.live import StreamingReport

ENRICHED_SCHEMA = (
    "topic_partition int, topic_offset bigint, review_id string, business_id string, user_id string, "
    "stars int, sentiment string, business_name string, city string, state string, user_name string, fans int"
)
MATCH_SCHEMA = "seq bigint, review_id string, business_id string, arrived_at timestamp, status string, wait_seconds bigint"


class ReviewEnrichment(StreamingReport):
    """Deduplicates review messages and joins them with static business and user dimension tables."""

    def __init__(
        self, spark: SparkSession, path: str, businesses: DataFrame, users: DataFrame
    ) -> None:
        self.businesses, self.users = businesses, users
        self.enriched = Table(spark, f"{path}/enriched", ENRICHED_SCHEMA)
        super().__init__(path, self.enriched)

    def prepare(self, stream: DataFrame) -> DataFrame:
        schema = REVIEW.schema[:4]
        reviews = decode_records(stream, "payload", schema).where(
            col("review_id").isNotNull()
        )
        return deduplicate_stream(reviews.select(*POSITION, *schema.names))

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        enriched = join_dimensions(batch_df, self.businesses, self.users, POSITION)
        self.enriched.append(enriched.withColumn("sentiment", sentiment()), batch_id)

    def read(self) -> DataFrame:
        return self.enriched.read()


class EarlyReviewMatch(StreamingReport):
    """Matches each review with its business record, which may arrive up to ``max_wait_seconds`` later.

    A stream-stream join evicts state by watermark, so its result would depend on how fast each stream is read.
    This report uses only arrival timestamps: a review stays in ``unmatched`` until a business record that
    arrived within the limit is processed, regardless of processing delay, and then moves to ``matched``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_wait_seconds: int = 7 * SECONDS_PER_DAY,
    ) -> None:
        self.patience_seconds = max_wait_seconds
        keys = ["business_id"]
        schema = "business_id string, known_since timestamp"
        self.known_since = AggregateTable(
            spark,
            f"{path}/known_since",
            schema,
            {"known_since": F.min},
            cluster_by=keys,
        )
        self.matched = KeyedTable(spark, f"{path}/matched", MATCH_SCHEMA, ["seq"])
        self.unsettled = KeyedTable(
            spark, f"{path}/unsettled", MATCH_SCHEMA, [*keys, "seq"], cluster_by=keys
        )
        super().__init__(path, self.known_since, self.matched, self.unsettled)

    @staticmethod
    def combine(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
        """Union the two record streams into the report's input stream. Business rows have a null ``review_id``."""
        reviews = reviews.where(col("review_id").isNotNull()).select(
            "seq", "review_id", "business_id", "arrived_at"
        )
        combined = reviews.unionByName(
            businesses.select("business_id", "arrived_at"), allowMissingColumns=True
        )
        return combined.where(col("business_id").isNotNull())

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        is_review = col("review_id").isNotNull()
        business_arrivals = batch_df.where(~is_review).select(
            "business_id", col("arrived_at").alias("known_since")
        )
        self.known_since.append(business_arrivals, batch_id)

        # Only "ready" is final: a business record processed later can match any other review or reduce its wait time.
        pending = self.unsettled.lookup(
            business_arrivals.select("business_id"), before=batch_id
        )
        pending = pending.select(*batch_df.columns, lit(True).alias("reopened"))
        reviews = batch_df.where(is_review).unionByName(
            pending, allowMissingColumns=True
        )
        known_since = self.known_since.lookup(batch_df.select("business_id"))

        is_final = col("status") == "ready"
        with cached(
            self._judge(skew_join(reviews, known_since, ["business_id"], ["seq"]))
        ) as classified:
            self.matched.upsert(
                classified.where(col("status") != "unmatched"), batch_id
            )
            self.unsettled.upsert(
                classified.where(~is_final | col("reopened")),
                batch_id,
                delete_if=is_final,
            )

    def _judge(self, reviews: DataFrame) -> DataFrame:
        is_ready = col("known_since") <= col("arrived_at")
        is_on_time = is_within_seconds(
            "arrived_at", "known_since", self.patience_seconds
        )
        return reviews.withColumns(
            {
                "status": when(is_ready, "ready")
                .when(is_on_time, "waited")
                .otherwise("unmatched"),
                "wait_seconds": when(is_ready, 0).when(
                    is_on_time, seconds_between("arrived_at", "known_since")
                ),
            }
        )

    def unmatched(self) -> DataFrame:
        """Return the side output: reviews for which no on-time business record has been processed yet."""
        return self.unsettled.read().where(col("status") == "unmatched")

    def read(self) -> DataFrame:
        return self.matched.read().unionByName(self.unmatched()).drop("arrived_at")


def stream_review_enrich(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming review messages with business and user attributes."""
    dataset = Dataset(spark, data_dir)
    path = Lake.at(spark, root).stream("review_enrich")
    user_dim = dataset.users().select("user_id", "name", "fans", "average_stars")
    with cached(dataset.businesses()) as businesses, cached(user_dim) as users:
        return ReviewEnrichment(spark, path, businesses, users).run(
            dataset.message_stream(REVIEW), interval
        )


def stream_early_review_match(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the review and business streams, allowing a business to arrive up to seven days after its review."""
    dataset = Dataset(spark, data_dir)
    combined = EarlyReviewMatch.combine(
        dataset.record_stream(REVIEW), dataset.record_stream(BUSINESS)
    )
    return EarlyReviewMatch(
        spark, Lake.at(spark, root).stream("early_review_match")
    ).run(combined, interval)
