"""Encoding and decoding of typed-attribute JSON, the format used by snapshots and the change feed.

An item looks like ``{"stars": {"S": "4.5"}, "is_open": {"N": "1"}, "city": {"NULL": true}}``: integers
are tagged ``N``, all other values are tagged ``S``, and both are serialized as strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    map_entries,
    struct,
    to_json,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from ratinglake.operators.json_records import IS_OBJECT, with_json_object
from ratinglake.operators.text_columns import parse_columns

_ATTRIBUTE_TYPE = "struct<S: string, N: string>"


def encode_item(schema: Iterable[StructField]) -> Column:
    """Serialize the columns in ``schema`` as a typed-attribute JSON item."""

    def encode_attribute(field: StructField) -> Column:
        value = col(field.name)
        tag = "N" if isinstance(field.dataType, IntegralType) else "S"
        tagged = struct(
            value.cast("string").alias(tag), when(value.isNull(), True).alias("NULL")
        )
        return tagged.alias(field.name)

    return to_json(struct(*map(encode_attribute, schema)), {"ignoreNullFields": "true"})


def decode_items(
    df: DataFrame, input_col: str, schema: Iterable[StructField]
) -> DataFrame:
    """Parse the item in ``input_col`` into typed columns and add an ``is_object`` flag.

    Null or missing attributes become null, as do numbers that the column's type can't represent.
    """
    fields = list(schema)
    raw_cols = {
        field.name: coalesce(f"_item.`{field.name}`.S", f"_item.`{field.name}`.N")
        for field in fields
    }
    items = with_json_object(
        df, input_col, "_item", dict.fromkeys(raw_cols, _ATTRIBUTE_TYPE)
    )
    return parse_columns(
        items.withColumns({IS_OBJECT: isnotnull("_item"), **raw_cols}).drop("_item"),
        fields,
    )


def with_attributes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the item's non-null attributes as (key, value) pairs, regardless of its schema."""

    def extract_value(_: Column, attribute: Column) -> Column:
        return coalesce(
            *(try_variant_get(attribute, f"$.{tag}", "string") for tag in "SN")
        )

    attributes = transform_values(output_col, extract_value)
    pairs = F.filter(map_entries(attributes), lambda pair: pair["value"].isNotNull())
    return with_json_object(df, input_col, output_col, None).withColumn(
        output_col, coalesce(pairs, array())
    )
