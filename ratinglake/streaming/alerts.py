"""Alerts for consecutive negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from ratinglake.entities import REVIEW
from ratinglake.functions.ratings import has_sentiment
from ratinglake.operators.reviews import filter_rated
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable, Table
from ratinglake.streaming.arrivals import deduplicate_stream
from ratinglake.streaming.live import StreamingReport

ALERT_SCHEMA = "seq bigint, business_id string, review_id string, started_at timestamp, alerted_at timestamp"
STREAK_SCHEMA = "business_id string, seq bigint, length bigint, started_at timestamp"


class NegativeStreakAlerts(StreamingReport):
    """Emits one alert whenever a business's streak of negative reviews reaches ``length``. Edits are ignored.

    Micro-batches must arrive in ``seq`` order; rows within a batch may be in any order.
    """

    in_order_of = "seq"

    def __init__(self, spark: SparkSession, path: str, length: int = 3) -> None:
        self.length = length
        self.alerts = Table(spark, f"{path}/alerts", ALERT_SCHEMA)
        self.streaks = KeyedTable(
            spark,
            f"{path}/streaks",
            STREAK_SCHEMA,
            ["business_id"],
            ["seq"],
            cluster_by=["business_id"],
        )
        super().__init__(path, self.alerts, self.streaks)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_reviews = filter_rated(stream).dropna(subset=["business_id", "review_id"])
        negatives = has_sentiment("negative").cast("bigint").alias("negatives")
        reviews = valid_reviews.select(
            "business_id", "review_id", "seq", "arrived_at", negatives
        )
        return deduplicate_stream(reviews, ["business_id", "review_id"], "seq")

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        # Prepend each stored streak as a synthetic review, weighted by its length and timestamped at its start.
        stored = self.streaks.lookup(batch_df.select("business_id"), before=batch_id)
        stored = stored.withColumnsRenamed(
            {"length": "negatives", "started_at": "arrived_at"}
        )

        negatives = col("negatives")
        is_streak_start = (negatives > 0) & (zeroifnull("previous.negatives") == 0)
        length = when(
            negatives > 0, col("so_far") - col("first.so_far") + col("first.negatives")
        ).otherwise(0)
        streaks = (
            OrderedGroups.of(
                batch_df.unionByName(stored, allowMissingColumns=True),
                ["business_id"],
                ["seq"],
            )
            .with_previous("previous", "negatives")
            .with_running_sum("so_far", negatives)
            .with_last_match(
                "first", is_streak_start, "so_far", "negatives", "arrived_at"
            )
            .to_frame()
            .select(
                "seq",
                "business_id",
                "review_id",
                length.alias("length"),
                col("first.arrived_at").alias("started_at"),
                col("arrived_at").alias("alerted_at"),
            )
            .where(col("review_id").isNotNull())
        )
        with cached(streaks):
            self.alerts.append(streaks.where(col("length") == self.length), batch_id)
            self.streaks.upsert(streaks, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_negative_streak_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert as soon as a business receives three consecutive negative reviews."""
    report = NegativeStreakAlerts(
        spark, Lake.at(spark, root).stream("negative_streak_alerts")
    )
    return report.run(
        Dataset(spark, data_dir).record_stream(REVIEW, in_seq_order=True), interval
    )
