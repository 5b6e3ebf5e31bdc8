"""Casting of string columns to their schema types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
)

from ratinglake.functions.numbers import (
    finite_or_null,
    numeric_text_or_null,
    rounds_to_whole,
    to_decimal,
    to_exact_int,
)


def parse_columns(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Cast string columns to their types in ``schema``. Numbers the target type can't represent become null."""
    parsed, validated = {}, {}
    for field in schema:
        column = col(field.name)
        if isinstance(field.dataType, DecimalType):
            parsed[field.name] = to_decimal(
                numeric_text_or_null(column), field.dataType
            )
        elif isinstance(field.dataType, DoubleType):
            parsed[field.name], validated[field.name] = numeric_text_or_null(
                column
            ).try_cast("double"), finite_or_null(column)
        elif isinstance(field.dataType, IntegerType):
            is_safe_cast = (length(column) < len("1e-400")) | ~rounds_to_whole(column)
            parsed[field.name] = when(
                is_safe_cast, numeric_text_or_null(column)
            ).try_cast("double")
            validated[field.name] = to_exact_int(column)
        elif not isinstance(field.dataType, StringType):
            raise TypeError(
                f"Records can't hold a field of type {field.dataType.simpleString()}."
            )
    # Validation references its input several times, so use a separate projection to parse each string only once.
    return df.withColumns(parsed).withColumns(validated)
