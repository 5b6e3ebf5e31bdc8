"""Clean and validate rows before loading them into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType

from ratinglake.entities import BUSINESS, REVIEW, USER, Entity
from ratinglake.functions.numbers import nan_to_null
from ratinglake.functions.ratings import rating_or_null
from ratinglake.functions.text import trim_to_null
from ratinglake.functions.times import parse_time, utc_date

REJECT_REASON = "reject_reason"

# Delimited list columns are not trimmed, because leading or trailing spaces are part of a delimiter.
_TRIMMED_FIELDS = {
    BUSINESS.name: ("business_id", "name", "city", "state"),
    REVIEW.name: ("review_id", "user_id", "business_id", "date"),
    USER.name: ("user_id", "name"),
}


def clean_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Trim strings, convert NaN to null and add ``reject_reason``, which is null for valid rows.

    The reason is the first failed check: ``null_key``, ``bad_stars`` (no rating from 1 to 5) or, for reviews,
    ``bad_date``. Reviews also get ``review_ts`` and ``review_date``.
    """
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    df = df.withColumns(
        {name: trim_to_null(name) for name in _TRIMMED_FIELDS[entity.name]}
        | {name: nan_to_null(name) for name in double_cols}
    )
    reason = when(col(entity.key).isNull(), "null_key")
    reason = reason.when(rating_or_null(entity.rating).isNull(), "bad_stars")
    if entity == REVIEW:
        df = df.withColumn("review_ts", parse_time(col("date")))
        df = df.withColumn("review_date", utc_date("review_ts"))
        reason = reason.when(col("review_ts").isNull(), "bad_date")
    return df.withColumn(REJECT_REASON, reason)


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.where(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(col(REJECT_REASON).isNotNull())
