"""Change data capture (CDC) for a stream of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ratinglake.entities import BUSINESS, Entity
from ratinglake.operators.changes import classify_change, differing_fields
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import KeyedTable, Table
from ratinglake.streaming.live import StreamingReport


class ChangeFeed(StreamingReport):
    """Emits a change event with ``old`` and ``new`` values when a record differs from its key's previous version.

    Micro-batches must arrive in ``seq`` order; rows within a batch may be in any order.
    """

    in_order_of = "seq"

    def __init__(self, spark: SparkSession, path: str, entity: Entity) -> None:
        self.entity = entity
        row_type = entity.schema[1:].simpleString()
        common_ddl = f"seq bigint, {entity.key} string, arrived_at timestamp"
        self.latest = KeyedTable(
            spark,
            f"{path}/latest",
            f"{common_ddl}, new {row_type}",
            [entity.key],
            ["seq"],
            cluster_by=[entity.key],
        )
        schema = f"{common_ddl}, op string, previous_seq bigint, changed_fields string, old {row_type}, new {row_type}"
        self.events = Table(spark, f"{path}/events", schema)
        super().__init__(path, self.latest, self.events)

    def prepare(self, stream: DataFrame) -> DataFrame:
        key, *value_cols = self.entity.fields
        return stream.where(col(key).isNotNull()).select(
            "seq", key, "arrived_at", struct(*value_cols).alias("new")
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        key, *value_cols = self.entity.fields
        stored = self.latest.lookup(batch_df.select(key), before=batch_id)
        versions = batch_df.withColumn("is_new", lit(True)).unionByName(
            stored, allowMissingColumns=True
        )
        old, new = col("previous.new"), col("new")
        events = (
            OrderedGroups.of(versions, [key], ["seq"])
            .with_previous("previous", "new")
            .to_frame()
            .where(col("is_new") & ~old.eqNullSafe(new))
            .withColumns(
                {
                    "op": classify_change(old, new),
                    "previous_seq": col("previous.seq"),
                    "changed_fields": when(
                        old.isNotNull(), differing_fields(old, new, value_cols)
                    ),
                    "old": old,
                }
            )
        )
        self.events.append(events, batch_id)
        self.latest.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.events.read().drop("old", "new")


def stream_change_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit a change event whenever an incoming business record inserts or modifies a row in the keyed table."""
    feed = ChangeFeed(spark, Lake.at(spark, root).stream("change_feed"), BUSINESS)
    return feed.run(
        Dataset(spark, data_dir).record_stream(BUSINESS, in_seq_order=True), interval
    )
