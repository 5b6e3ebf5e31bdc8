"""Stream deduplication and first-occurrence detection.

``dropDuplicates`` keeps an arbitrary row and shuffles all its duplicates to the same task. A streaming
aggregation avoids both problems: it combines duplicates before the shuffle and controls which row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, when

_BATCH_TIME = "_batch_time"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp column required by ``is_new``.

    In a streaming query, ``current_timestamp`` is the micro-batch timestamp, which is restored from the
    checkpoint on retry. It is used only as a batch identifier; the actual time doesn't matter.
    """
    return stream.withColumn(_BATCH_TIME, current_timestamp())


def is_new(condition: Column | None = None) -> Column:
    """Return an aggregate expression that is true if the group first appears in the current micro-batch.

    If ``condition`` is given, only matching rows are considered.
    """
    batch_time = (
        col(_BATCH_TIME) if condition is None else when(condition, col(_BATCH_TIME))
    )
    return F.min(batch_time).eqNullSafe(current_timestamp()) & F.max(
        batch_time
    ).eqNullSafe(current_timestamp())


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    With ``keys`` and ``order_by``, deduplicate by key instead, keeping that batch's row with the lowest ``order_by``.
    """
    if keys is None:
        keys, aggs = stream.columns, []
    else:
        aggs = [
            min_by(name, order_by).alias(name)
            for name in stream.columns
            if name not in keys
        ]
    aggregated = (
        with_batch_time(stream).groupBy(*keys).agg(is_new().alias("_new"), *aggs)
    )
    return aggregated.where("_new").select(*stream.columns)
