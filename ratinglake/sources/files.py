"""Read source files in CSV (with a header line) or JSON Lines format.

Files are first scanned into *lines*, ``(line_id, file_name, [header,] line)`` with one row per record,
which is also the form in which they are archived. Lines are then parsed against an entity's schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from ratinglake.entities import Entity
from ratinglake.operators.csv_records import (
    IS_RECORD,
    can_continue_record,
    can_end_record,
    can_start_record,
    decode_csv,
)
from ratinglake.operators.json_records import IS_OBJECT, decode_records
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import skew_join
from ratinglake.scratch import materialize

STATUS = "status"
BLANK = "blank"
MALFORMED = "malformed"
PARSED = "parsed"


def scan_lines(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read the lines of the entity's files under ``path``. ``line_id`` increases by file name and position.

    Large files are read in parallel, even CSV files with line breaks inside quoted fields.
    """
    lines = _read_physical_lines(spark, path)
    if entity.file_format == "csv":
        lines = _merge_multiline_records(lines)
    lines = lines.withColumn("line", _strip_carriage_return())
    return _with_header(lines) if entity.file_format == "csv" else lines


def parse_lines(
    lines: DataFrame,
    entity: Entity,
    schema: Iterable[StructField] | None = None,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into columns and add its ``status`` (blank, malformed or parsed).

    ``schema`` defaults to the entity's schema. Strings in ``null_values``, such as ``NA``, are read as null.
    """
    fields = list(schema or entity.schema)
    if entity.file_format == "csv":
        parsed = decode_csv(lines, "line", "header", fields)
        is_valid_col = IS_RECORD
    else:
        parsed = decode_records(lines, "line", fields)
        is_valid_col = IS_OBJECT
    if null_values:
        string_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        parsed = parsed.replace(list(null_values), None, subset=string_cols)
    is_blank = col("line").isNull() | (col("line") == "")
    status = when(is_blank, BLANK).when(col(is_valid_col), PARSED).otherwise(MALFORMED)
    return parsed.withColumn(STATUS, status).drop(is_valid_col)


def _strip_carriage_return() -> Column:
    """Return ``line`` without the trailing carriage return left by a CRLF line ending."""
    return regexp_replace("line", r"\r\z", "")


def _read_physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Split files on line feeds and assign consecutive ``line_id`` values within each file."""
    block_keys = ["file_name", "block_start"]
    # Row ids are consecutive within a file block but not stable across scans, so materialize the scan.
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )
    )
    blocks = raw_lines.groupBy(*block_keys).agg(
        F.max("row_id").alias("last_row_id"), count("*").alias("lines")
    )
    id_offsets = (
        OrderedGroups.of(blocks, [], block_keys)
        .with_running_sum("last_line_id", col("lines"))
        .to_frame()
        .select(*block_keys, (col("last_line_id") - col("last_row_id")).alias("shift"))
    )
    return skew_join(
        raw_lines, materialize(id_offsets), block_keys, ["row_id"], "inner"
    ).select((col("row_id") + col("shift")).alias("line_id"), "file_name", "line")


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line id of each candidate multiline record.

    Only those two lines have an odd number of quotes, so only such lines are sorted. Consecutive ones are
    paired greedily wherever one can start a record and the next can end it. A line with a stray quote
    stays unpaired, and pairing restarts after it.
    """
    line = _strip_carriage_return()
    odd_quote_lines = materialize(
        lines.where(regexp_count("line", lit('"')) % 2 == 1).select(
            "file_name",
            "line_id",
            can_start_record(line).alias("starts"),
            can_end_record(line).alias("ends"),
        )
    )
    can_pair_with_next = (col("starts") & col("next.ends")).eqNullSafe(True)
    return (
        OrderedGroups.of(odd_quote_lines, ["file_name"], ["line_id"])
        .with_position("place")
        .with_next("next", "ends")
        .with_last_match("misfit", ~can_pair_with_next, "place")
        .to_frame()
        .where((col("place") - zeroifnull("misfit.place")) % 2 == 1)
        .select(col("line_id").alias("first"), col("next.line_id").alias("last"))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the physical lines of each multiline record into one row. Other lines stay separate."""
    line_ids = explode(sequence("first", "last")).alias("line_id")
    span_lines = materialize(
        lines.join(
            materialize(_find_multiline_spans(lines).select("*", line_ids)), "line_id"
        )
    )
    # Two stray quotes may enclose much of a file, so validate each span line by line before aggregating it.
    is_valid_part = col("line_id").isin(
        col("first"), col("last")
    ) | can_continue_record(col("line"))
    invalid_spans = materialize(
        span_lines.where(~is_valid_part).select("first").distinct()
    )
    parts = skew_join(span_lines, invalid_spans, ["first"], ["line_id"], "left_anti")
    text = array_join(sort_array(collect_list(struct("line_id", "line")))["line"], "\n")
    records = (
        parts.groupBy("first", "file_name")
        .agg(text.alias("line"))
        .withColumnRenamed("first", "line_id")
    )
    return lines.join(parts.select("line_id"), "line_id", "left_anti").unionByName(
        records
    )


def _with_header(lines: DataFrame) -> DataFrame:
    """Move each file's first non-empty line into a ``header`` column on the lines that follow it."""
    headers = (
        lines.where(col("line") != "")
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line", "line_id").alias("header"),
        )
    )
    return (
        skew_join(lines, materialize(headers), ["file_name"], ["line_id"], "inner")
        .where(col("line_id") > col("header_id"))
        .select("line_id", "file_name", "header", "line")
    )
