"""Deduplication by key, and duplicate count metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit inside every map task before the shuffle, so a key with billions of rows
    shuffles only ``n`` of them per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Null keys form one group."""
    return top_n_per_key(
        df, keys, [desc(column) for column in order_by], 1, "_place"
    ).drop("_place")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def get_current_records(records: DataFrame, key: str) -> DataFrame:
    """Return the current version of each record: the row with the highest ``seq`` per non-null key."""
    return latest_per_key(records.where(col(key).isNotNull()), [key], ["seq"])


def count_duplicates(
    df: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_keys`` (nulls count as one key) and ``has_duplicates``, overall or by ``group_by``."""
    return (
        df.groupBy(*group_by, key)
        .count()
        .groupBy(*group_by)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_rows"), count("*").alias("n_keys")
        )
        .withColumn("has_duplicates", col("n_rows") > col("n_keys"))
    )
