"""Event-time activity reports: trending businesses and reviewer sessions.

Reviews can arrive months late and none may be dropped, which rules out watermarked windows. Instead, reviews
are deduplicated in the state store and merged incrementally into the stored results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from ratinglake.entities import REVIEW
from ratinglake.functions.times import utc_date, is_within_seconds
from ratinglake.operators.reviews import filter_dated
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable, AggregateTable
from ratinglake.streaming.arrivals import deduplicate_stream
from ratinglake.streaming.live import StreamingReport


def _distinct_reviews(stream: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate dated reviews and return their ``key_col`` and event time."""
    return deduplicate_stream(
        filter_dated(stream).select("review_id", key_col, "review_ts").dropna()
    ).drop("review_id")


class TrendingBusinesses(StreamingReport):
    """Tracks businesses with at least ``min_reviews`` in a ``days``-day window that slides at midnight UTC."""

    def __init__(
        self, spark: SparkSession, path: str, days: int = 7, min_reviews: int = 5
    ) -> None:
        self.period_days = days
        self.min_reviews = min_reviews
        common_ddl = "business_id string, reviews bigint, last_review timestamp"
        aggs = {"reviews": F.sum, "last_review": F.max}
        self.days = AggregateTable(
            spark,
            f"{path}/days",
            f"day date, {common_ddl}",
            aggs,
            cluster_by=["business_id"],
        )
        self.periods = KeyedTable(
            spark,
            f"{path}/periods",
            f"period_start date, {common_ddl}",
            ["period_start", "business_id"],
        )
        super().__init__(path, self.days, self.periods)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _distinct_reviews(stream, "business_id").withColumn(
            "day", utc_date("review_ts")
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self.days.append(
            batch_df.withColumns({"reviews": lit(1), "last_review": col("review_ts")}),
            batch_id,
        )

        offset_days = self.period_days - 1
        affected_ranges = batch_df.groupBy("business_id").agg(
            date_sub(F.min("day"), offset_days).alias("first"),
            F.max("day").alias("last"),
        )
        period_starts = sequence(
            greatest(date_sub("day", offset_days), "first"), least("day", "last")
        )
        periods = (
            self.days.lookup(batch_df.select("business_id"))
            .join(affected_ranges, "business_id")
            .where(col("day").between(col("first"), date_add("last", offset_days)))
            .withColumn("period_start", explode(period_starts))
            .groupBy("period_start", "business_id")
            .agg(
                F.sum("reviews").alias("reviews"),
                F.max("last_review").alias("last_review"),
            )
        )
        self.periods.upsert(periods.where(col("reviews") >= self.min_reviews), batch_id)

    def read(self) -> DataFrame:
        return self.periods.read()


class ReviewerSessions(StreamingReport):
    """Sessionizes each user's reviews, splitting on gaps over ``gap_seconds``. A late review may merge two sessions."""

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = 30 * 60
    ) -> None:
        self.gap_seconds = gap_seconds
        schema = "user_id string, session_start timestamp, session_end timestamp, reviews bigint"
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            schema,
            ["user_id", "session_start"],
            cluster_by=["user_id"],
        )
        super().__init__(path, self.sessions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _distinct_reviews(stream, "user_id")

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        # Reviews in the same gap-sized time slot always share a session. Pre-aggregating to one row per user
        # and slot bounds each window partition by its time range rather than its review count.
        new_intervals = batch_df.groupBy(
            "user_id", floor(unix_seconds("review_ts") / self.gap_seconds).alias("slot")
        ).agg(
            F.min("review_ts").alias("start"),
            F.max("review_ts").alias("end"),
            count("*").alias("reviews"),
        )
        stored_sessions = self.sessions.lookup(
            batch_df.select("user_id"), before=batch_id
        )
        stored_sessions = stored_sessions.toDF("user_id", "start", "end", "reviews")
        merged = self._merge(
            new_intervals.unionByName(stored_sessions, allowMissingColumns=True)
        )

        # Upsert each merged session by its start time and delete the stored sessions it supersedes.
        session_starts = explode(array_union(array("start"), "stored_starts"))
        is_superseded = col("session_start") != col("start")
        self.sessions.upsert(
            merged.withColumn("session_start", session_starts),
            batch_id,
            delete_if=is_superseded,
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into sessions and return those with new reviews. Stored intervals have a null ``slot``."""
        window = Window.partitionBy("user_id").orderBy("start", "slot")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundary = when(
            ~is_within_seconds(prev_max_end, "start", self.gap_seconds).eqNullSafe(
                True
            ),
            col("start"),
        )
        return (
            intervals.withColumn("opens", boundary)
            .withColumn(
                "opened",
                F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy("user_id", "opened")
            .agg(
                F.max("end").alias("session_end"),
                F.sum("reviews").alias("reviews"),
                count("slot").alias("new_pieces"),
                collect_list(when(col("slot").isNull(), col("start"))).alias(
                    "stored_starts"
                ),
            )
            .where(col("new_pieces") > 0)
            .withColumnRenamed("opened", "start")
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def stream_trending_businesses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect trending businesses over seven-day windows that slide daily."""
    report = TrendingBusinesses(
        spark, Lake.at(spark, root).stream("trending_businesses")
    )
    return report.run(Dataset(spark, data_dir).record_stream(REVIEW), interval)


def stream_reviewer_sessions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group each user's reviews into sessions using a 30-minute inactivity gap."""
    report = ReviewerSessions(spark, Lake.at(spark, root).stream("reviewer_sessions"))
    return report.run(Dataset(spark, data_dir).record_stream(REVIEW), interval)
