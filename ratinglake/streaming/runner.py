"""Run a streaming query that writes to tables with exactly-once semantics."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from ratinglake.scratch import materialize, scratch_scope
from ratinglake.session import cached, default_settings
from ratinglake.sources.folders import list_child_names, make_folder
from ratinglake.sources.tables import Table

BatchHandler = Callable[[DataFrame, str], None]

MAX_ROWS_PER_COMMIT_SETTING = "spark.ratinglake.maxRowsPerCommit"
DEFAULT_MAX_ROWS_PER_COMMIT = 1_000_000_000

# Late rows are never dropped, so state grows without bound. RocksDB keeps it on disk, off the heap, and
# uploads only each batch's changelog. Values already set on the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


def start_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint_dir: str,
    tables: Sequence[Table],
    trigger_interval: str | None = None,
    order_column: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(df, write_id)`` for each non-empty micro-batch, resuming from ``checkpoint_dir``.

    ``batch_handler`` must tag its writes to ``tables`` with ``write_id`` and read each table as of just
    before that write. This makes retries idempotent: a failed batch completes its remaining writes
    without repeating any, even if a backfill has written to the tables in the meantime.

    If ``order_column`` is set, large micro-batches are processed in ascending ranges of that integer column.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    spark = stream_df.sparkSession
    # Micro-batch IDs restart at 0 for each new checkpoint, so write IDs also include a per-checkpoint ID.
    writer_id = _get_or_create_checkpoint_value(
        spark, f"{checkpoint_dir}/writer", uuid.uuid4().hex[:12]
    )

    def commit(df: DataFrame, write_id: str) -> None:
        with scratch_scope(), cached(df):
            if df.count() > 0:
                batch_handler(df, write_id)
                for table in tables:
                    table.compact_recent()

    def process_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        if order_column is None:
            return commit(batch_df, f"{writer_id}-{epoch_id}")
        with scratch_scope():
            for range_index, range_df in enumerate(
                _stage_and_split_by_range(
                    batch_df, order_column, f"{checkpoint_dir}/ranges/{epoch_id}"
                )
            ):
                write_id = f"{writer_id}-{epoch_id}-{range_index}"
                if not all(table.has_write(write_id) for table in tables):
                    commit(range_df, write_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_micro_batch)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the defaults only need to apply during that call.
    with default_settings(spark, STATE_STORE_DEFAULTS):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _get_or_create_checkpoint_value(
    spark: SparkSession, path: str, default: str
) -> str:
    """Return the value stored under ``path``, persisting ``default`` if absent so retries see the same value."""
    for name in list_child_names(spark, path):
        return name
    make_folder(spark, f"{path}/{default}")
    return default


def _stage_and_split_by_range(
    df: DataFrame, column: str, range_count_path: str
) -> Iterator[DataFrame]:
    """Stage ``df`` and yield equal-width ranges of ``column``. Files are sorted to enable data skipping."""
    spark = df.sparkSession
    staged_df = materialize(df.sortWithinPartitions(column))
    min_value, max_value, row_count = staged_df.agg(
        F.min(column), F.max(column), count("*")
    ).first()
    max_rows = int(
        spark.conf.get(MAX_ROWS_PER_COMMIT_SETTING, str(DEFAULT_MAX_ROWS_PER_COMMIT))
    )
    n_ranges = int(
        _get_or_create_checkpoint_value(
            spark, range_count_path, str(math.ceil(row_count / max_rows))
        )
    )
    for range_index in range(n_ranges):
        start, stop = (
            min_value + (max_value + 1 - min_value) * i // n_ranges
            for i in (range_index, range_index + 1)
        )
        yield staged_df.where(col(column).between(start, stop - 1))
