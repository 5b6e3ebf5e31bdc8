"""Parse CSV records (RFC 4180), each paired with the header of its source file.

``from_csv`` binds cells by position to one fixed schema, but the source files differ in column order,
so cells are split here and then looked up by header name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField

from ratinglake.operators.frames import computed_once
from ratinglake.operators.text_columns import parse_columns

IS_RECORD = "is_record"

# All quantifiers are possessive, so matching takes linear time and constant stack space for cells of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_BARE_TEXT = r'[^",]*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
_RECORD_START = rf'\A(?:{_CELL},)*+"{_QUOTED_TEXT}\z'
_RECORD_MIDDLE = rf'\A{_QUOTED_TEXT}(?:",(?:{_CELL},)*+"{_QUOTED_TEXT})?\z'
_RECORD_END = rf'\A{_QUOTED_TEXT}"(?:,{_CELL})*+\z'
_CELL_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?+,'


def is_well_quoted(line: Column) -> Column:
    """Return whether every quote opens a cell, closes it, or is escaped by doubling inside it."""
    return line.rlike(_RECORD)


def can_start_record(line: Column) -> Column:
    """Return whether the line could start a multiline record, ending inside a quoted cell."""
    return line.rlike(_RECORD_START)


def can_continue_record(line: Column) -> Column:
    """Return whether the line could continue a multiline record, starting and ending inside quoted cells."""
    return line.rlike(_RECORD_MIDDLE)


def can_end_record(line: Column) -> Column:
    """Return whether the line could end a multiline record, starting inside a quoted cell."""
    return line.rlike(_RECORD_END)


def split_cells(line: Column) -> Column:
    """Split a record into unquoted, unescaped cells. Return null if the quoting is malformed."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_TEXT))
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_quoted(line),
        transform(cells, lambda cell: replace(cell, lit('""'), lit('"'))),
    )


def decode_csv(
    df: DataFrame, line_col: str, header_col: str, schema: Iterable[StructField]
) -> DataFrame:
    """Parse the CSV record in ``line_col`` into one column per field, and add an ``is_record`` flag.

    Empty cells, missing trailing cells and absent columns become null; other text is unchanged. A line
    with malformed quoting or more cells than its header is invalid, and all its fields are null.
    """
    fields = list(schema)

    def get_cell(name: str) -> Column:
        return get("_cells", array_position("_names", name).cast("int") - 1)

    cells_or_null = transform("_cells", lambda cell: when(cell != "", cell))
    raw_df = (
        df.withColumn("_names", computed_once(split_cells(col(header_col))))
        .withColumn("_cells", computed_once(split_cells(col(line_col))))
        .withColumn(
            IS_RECORD,
            coalesce(array_size("_cells") <= array_size("_names"), lit(False)),
        )
        .withColumn("_cells", computed_once(when(col(IS_RECORD), cells_or_null)))
        .withColumns({field.name: get_cell(field.name) for field in fields})
        .drop("_names", "_cells")
    )
    return parse_columns(raw_df, fields)
