"""Encode and strictly decode JSON records, entirely inside the JVM.

``from_json`` with the record's schema is too lenient in some cases and too strict in others: it coerces
the number 42 to the string "42", accepts anything after the closing brace, and drops the integer 5.0.
String fields are therefore parsed as variants, which preserve the JSON type, and integers as doubles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnan,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ratinglake.functions.json_depth import MAX_VARIANT_DEPTH, truncate_deep_json
from ratinglake.functions.numbers import finite_or_null, rounds_to_whole, to_exact_int
from ratinglake.operators.frames import computed_once

IS_OBJECT = "is_object"

# By default the parser reports long strings, long numbers and deep nesting as syntax errors.
NO_PARSER_LIMITS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

# Allowing NaN also allows INF and Infinity. No other token has a capital I outside a string.
_BARE_INFINITY = r'\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
# Parsing as a double can round a fraction to an integer only if it has a run of nines or zeros, or an exponent.
_MAY_ROUND = r":\s*+-?[0-9]++(?:\.0000|\.9999|[.0-9]*+[eE])"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|([-0-9][-+.0-9eE]*+)'

_SENTINEL_FIELD = "_seal"
_OPTIONS = {
    **NO_PARSER_LIMITS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "error",
}
# Maps the prefix of a variant's type name to its JSON type. DOUBLE is omitted because it may be NaN.
_JSON_KINDS = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def encode_record(fields: Sequence[str]) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timeZone": "UTC",
    }
    return to_json(struct(*fields), options).cast("binary")


def utf8_text(payload_col: str) -> Column:
    """Decode a binary column to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col(payload_col).cast("string"))


def with_json_object(
    rows: DataFrame, source: str, output_col: str, field_types: Mapping[str, str] | None
) -> DataFrame:
    """Parse ``source`` into ``output_col``, which is null unless the input is exactly one complete JSON object.

    ``field_types`` gives the SQL type of each field to read; type mismatches become null. If it is None, the
    object is parsed as a map of field names to variants. An unquoted NaN value is allowed.
    """
    if field_types is None:
        object_type = "map<string, variant>"
    else:
        fields_ddl = ", ".join(
            f"`{field}`: {sql_type}"
            for field, sql_type in {**field_types, _SENTINEL_FIELD: "int"}.items()
        )
        object_type = f"struct<{fields_ddl}>"

    # Wrap the input in an array, followed by a sentinel holding the input's hash. The sentinel is parsed
    # as the second element only if the input is a single complete value with no trailing content.
    sentinel = F.hash(source)
    prefix = lit('{"items":[')
    suffix = concat(lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, lit("}]}"))
    text = utf8_text(source)
    truncated = truncate_deep_json(source)
    parsed = from_json(
        concat(prefix, coalesce(truncated, text), suffix),
        f"items array<{object_type}>, error string",
        _OPTIONS | {"maxNestingDepth": str(MAX_VARIANT_DEPTH)},
    )

    # Type mismatches and syntax errors are reported alike. Parsing no fields isolates syntax errors at any depth.
    syntax_error = from_json(concat(prefix, text, suffix), "error string", _OPTIONS)[
        "error"
    ]
    is_well_formed = (
        col(f"{output_col}.error").isNull() & truncated.isNull()
    ) | syntax_error.isNull()
    items = col(f"{output_col}.items")
    is_valid = (
        (array_size(items) == 2)
        & (get(items, 1)[_SENTINEL_FIELD].try_cast("int") == sentinel)
        & is_well_formed
    )
    has_infinity = (text.contains("INF") | text.contains("Infinity")) & text.rlike(
        _BARE_INFINITY
    )
    record = when(is_valid & ~has_infinity, get(items, 0))
    return rows.withColumn(output_col, computed_once(parsed)).withColumn(
        output_col, computed_once(record)
    )


def json_kind(value: Column) -> Column:
    """Classify a variant as ``string``, ``number``, ``nan``, ``boolean``, ``null``, ``array`` or ``object``."""
    kinds = map_from_arrays(lit(list(_JSON_KINDS)), lit(list(_JSON_KINDS.values())))
    by_type = try_element_at(kinds, substring(schema_of_variant(value), 1, 3))
    by_value = (
        when(value.isNull(), "null")
        .when(isnan(value.try_cast("double")), "nan")
        .otherwise("number")
    )
    return coalesce(by_type, by_value)


def _parsed_type(field: StructField, strict_ints: bool) -> str:
    if isinstance(field.dataType, StringType):
        return "variant"
    return (
        "int" if strict_ints and isinstance(field.dataType, IntegerType) else "double"
    )


def _field_value(value: Column, field: StructField, nan_as_null: bool) -> Column:
    if isinstance(field.dataType, StringType):
        text = when(schema_of_variant(value) == "STRING", value.cast("string"))
        return text if nan_as_null else text.when(json_kind(value) == "nan", '"NaN"')
    if isinstance(field.dataType, IntegerType):
        return when(~array_contains("_rounded", field.name), to_exact_int(value))
    return finite_or_null(value) if nan_as_null else value


def _find_rounded_fields(source: str) -> Column:
    """Return the fields whose fractional values round to integers as doubles. Few records need this second parse."""
    text = col(source).cast("string")
    raw_values = from_json(
        regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"'),
        "map<string, string>",
        NO_PARSER_LIMITS,
    )
    rounded_fields = F.filter(
        map_entries(raw_values), lambda entry: rounds_to_whole(entry["value"])
    )["key"]
    return coalesce(when(text.rlike(_MAY_ROUND), rounded_fields), array())


def decode_records(
    rows: DataFrame,
    source: str,
    schema: StructType | Sequence[StructField],
    strict_ints: bool = False,
    nan_as_null: bool = True,
) -> DataFrame:
    """Parse the JSON record in ``source`` into top-level columns, and add an ``is_object`` flag.

    Names must match exactly and unknown fields are ignored. Missing, NaN and mistyped fields are null, as
    are all fields if the input isn't a single JSON object. Integers may be written as 5.0.

    Two options provide compatibility with tables populated by a plain ``from_json``: ``strict_ints`` makes
    5.0 null, and with ``nan_as_null=False`` a NaN stays NaN, or becomes ``"NaN"`` in a string field.
    """
    field_types = {field.name: _parsed_type(field, strict_ints) for field in schema}
    field_values = {
        field.name: _field_value(col(f"_record.`{field.name}`"), field, nan_as_null)
        for field in schema
    }
    if any(isinstance(field.dataType, IntegerType) for field in schema):
        rows = rows.withColumn("_rounded", _find_rounded_fields(source))
    return (
        with_json_object(rows, source, "_record", field_types)
        .withColumns({IS_OBJECT: isnotnull("_record"), **field_values})
        .drop("_record", "_rounded")
    )
