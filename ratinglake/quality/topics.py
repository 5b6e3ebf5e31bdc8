"""Data quality checks for topics: undecodable messages, schema drift, offset gaps and batches with duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    map_entries,
    shiftright,
    struct,
    transform,
)

from ratinglake.entities import ENTITIES, USER, Entity
from ratinglake.operators.frames import union_all
from ratinglake.operators.json_records import (
    decode_records,
    json_kind,
    utf8_text,
    with_json_object,
)
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize
from ratinglake.session import default_settings
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import store
from ratinglake.sources.topics import POSITION
from ratinglake.streaming.consumers import REASON, quarantine_reason

OFFSET_BLOCK_BITS = 16


def _topic_column(entity: Entity) -> Column:
    return lit(entity.topic).alias("topic")


def find_invalid_messages(deliveries: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct messages that cannot be loaded into a keyed table, with the reason and raw payload."""
    return (
        decode_records(deliveries, "payload", entity.schema[:1])
        .select(
            _topic_column(entity),
            *POSITION,
            "sent_at",
            quarantine_reason(entity).alias(REASON),
            "payload",
        )
        .where(col(REASON).isNotNull())
        .distinct()
    )


def extract_message_fields(deliveries: DataFrame, entity: Entity) -> DataFrame:
    """Extract the top-level field names and JSON types from each message that is a JSON object."""

    def describe_field(field: Column) -> Column:
        name = field["key"]
        kind = json_kind(field["value"])
        return struct(
            name.alias("field_name"),
            kind.alias("json_kind"),
            name.isin(entity.fields).alias("declared"),
        )

    messages = deliveries.select(*POSITION, "sent_at", "payload").distinct()
    objects = with_json_object(messages, "payload", "record", None).where(
        col("record").isNotNull()
    )
    fields = array_distinct(transform(map_entries("record"), describe_field))
    return objects.select(_topic_column(entity), "sent_at", fields.alias("fields"))


def summarize_field_usage(messages: DataFrame) -> DataFrame:
    """Aggregate the output of ``extract_message_fields`` by topic, field and JSON type.

    Each row has the message count, its share of the topic, and the first and last send times.
    """
    # Append a null field to every message. Its count is the total number of messages in the topic.
    counts = (
        messages.select("topic", "sent_at", inline(array_append("fields", lit(None))))
        .groupBy("topic", "field_name", "json_kind", "declared")
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    # Materializing triggers payload parsing. A duplicate key in a nested object must not drop the message.
    with default_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        counts = materialize(counts)
    is_total = col("field_name").isNull()
    totals = counts.where(is_total).select("topic", col("messages").alias("usable"))
    return skew_join(
        counts.where(~is_total), totals, ["topic"], ["field_name"], "inner"
    ).select(
        "topic",
        "field_name",
        "json_kind",
        "declared",
        "messages",
        (col("messages") / col("usable")).alias("share"),
        "first_sent",
        "last_sent",
    )


def find_offset_gaps(
    deliveries: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find the missing offset ranges between messages in each ``topic`` and partition.

    A topic partition is too large to sort in one task. Offsets are sorted within fixed-size blocks, and only
    the first and last offsets of each consecutive run are compared across blocks.
    """
    partition_cols = ["topic", "topic_partition"]
    offset = col("topic_offset")
    block_window = Window.partitionBy(
        *partition_cols, shiftright(offset, block_bits)
    ).orderBy(offset)
    messages = deliveries.select(*partition_cols, offset, "sent_at").distinct()
    boundary_flags = {
        "starts_run": ~(offset - lag(offset).over(block_window)).eqNullSafe(1),
        "ends_run": ~(lead(offset).over(block_window) - offset).eqNullSafe(1),
    }
    boundaries = materialize(
        messages.withColumns(boundary_flags).where(col("starts_run") | col("ends_run"))
    )

    prev_offset = col("lower.topic_offset")
    lagged = (
        OrderedGroups.of(boundaries, partition_cols, ["topic_offset"])
        .with_previous("lower", "sent_at")
        .to_frame()
    )
    return lagged.where(col("starts_run") & (offset > prev_offset + 1)).select(
        *partition_cols,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("lower.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def audit_batches(deliveries: DataFrame, entity: Entity) -> DataFrame:
    """Flag delivery batches with duplicate ids. ``lost`` counts a batch's ids that are in no duplicate-free batch."""
    key = entity.key
    messages = (
        decode_records(deliveries, "payload", entity.schema[:1])
        .select(*POSITION, "batch_id", key)
        .distinct()
    )
    key_counts = materialize(messages.groupBy("batch_id", key).count())
    batches = materialize(
        key_counts.groupBy("batch_id")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_keys"))
        .withColumn("has_duplicates", col("n_rows") > col("n_keys"))
    )
    non_null_keys = key_counts.where(col(key).isNotNull())
    valid_batch_keys = skew_join(
        non_null_keys,
        batches.where(~col("has_duplicates")),
        ["batch_id"],
        [key],
        "left_semi",
    )
    lost_keys = skew_join(
        non_null_keys,
        valid_batch_keys.select(key).distinct(),
        [key],
        ["batch_id"],
        "left_anti",
    )
    lost_counts = lost_keys.groupBy("batch_id").agg(count("*").alias("lost"))
    return batches.join(lost_counts, "batch_id", "left").fillna({"lost": 0})


def message_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the messages from all topics that cannot be loaded into a keyed table, for repair and replay."""
    dataset = Dataset(spark, data_dir)
    invalid_messages = union_all(
        find_invalid_messages(dataset.messages(entity), entity) for entity in ENTITIES
    )
    quarantined = store(
        invalid_messages, Lake.at(spark, root).quarantine("all_messages")
    )
    return quarantined.withColumn("payload_text", utf8_text("payload")).drop("payload")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, and whether each field is declared in the schema."""
    dataset = Dataset(spark, data_dir)
    return summarize_field_usage(
        union_all(
            extract_message_fields(dataset.messages(entity), entity)
            for entity in ENTITIES
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic."""
    dataset = Dataset(spark, data_dir)
    return find_offset_gaps(
        union_all(
            dataset.messages(entity).select("*", _topic_column(entity))
            for entity in ENTITIES
        )
    )


def user_batch_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each user batch for duplicate ids and count the users lost if such batches are rejected."""
    return audit_batches(
        Dataset(spark, data_dir).messages(USER), USER
    ).withColumnRenamed("lost", "users_lost")
