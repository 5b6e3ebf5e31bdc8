"""Deduplication of resent reviews that preserves edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ratinglake.entities import REVIEW
from ratinglake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    is_within_seconds,
)
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.session import cached
from ratinglake.sources.dataset import Dataset, record_schema
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table
from ratinglake.streaming.live import StreamingReport


class ResendDeduplicator(StreamingReport):
    """Drops a review if an identical record, whether kept or dropped, arrived at most ``window_seconds`` before it.

    Every duplicate resets the window, which ``dropDuplicatesWithinWatermark`` can't express. Micro-batches must
    arrive in ``seq`` order; rows within a batch may be in any order.
    """

    in_order_of = "seq"

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: int = SECONDS_PER_DAY
    ) -> None:
        self.quiet_seconds = window_seconds
        self.passed = Table(spark, f"{path}/passed", record_schema(REVIEW))
        self.dropped = Table(spark, f"{path}/dropped", record_schema(REVIEW))
        super().__init__(path, self.passed, self.dropped)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("review_id").isNotNull())

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        reviews = batch_df.withColumn("is_new", lit(True))
        if self.passed.is_written(before=batch_id):
            reviews = reviews.unionByName(
                self._recent(batch_df, batch_id), allowMissingColumns=True
            )
        is_resend = is_within_seconds(
            "previous.arrived_at", "arrived_at", self.quiet_seconds
        ).eqNullSafe(True)
        flagged = (
            OrderedGroups.of(reviews, REVIEW.fields, ["seq"])
            .with_previous("previous", "arrived_at")
            .to_frame()
            .where("is_new")
            .select(*batch_df.columns, is_resend.alias("is_resend"))
        )
        with cached(flagged):
            self.passed.append(flagged.where(~col("is_resend")), batch_id)
            self.dropped.append(flagged.where("is_resend"), batch_id)

    def _recent(self, batch_df: DataFrame, batch_id: str) -> DataFrame:
        """Return the recent rows needed to deduplicate ``batch_df``. Parquet predicate pushdown skips older files."""
        history = self.passed.read(before=batch_id).unionByName(
            self.dropped.read(before=batch_id)
        )
        min_arrival_micros = batch_df.agg(F.min(unix_micros("arrived_at"))).first()[0]
        cutoff = timestamp_micros(
            lit(min_arrival_micros - self.quiet_seconds * MICROS_PER_SECOND)
        )
        min_seq = (
            history.where(col("arrived_at") >= cutoff).agg(F.min("seq")).first()[0]
        )
        return history.where(col("seq") >= lit(min_seq))

    def read(self) -> DataFrame:
        return self.passed.read().drop("arrived_at")


def stream_review_dedup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Drop duplicate reviews resent within a day while preserving edits."""
    deduplicator = ResendDeduplicator(
        spark, Lake.at(spark, root).stream("review_dedup")
    )
    return deduplicator.run(
        Dataset(spark, data_dir).record_stream(REVIEW, in_seq_order=True), interval
    )
