"""Reading and writing web archives (WARC 1.0 and 1.1, ISO 28500), plain or gzipped, on any storage Spark can read.

Files are streamed, so memory is bounded by the largest declared record length, and at worst by the file size.
A record with an invalid length or terminator becomes a row flagged as ``damaged``, with its raw bytes as the payload;
parsing resumes at the next record.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    instr,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    trim,
)

from ratinglake.llm.workers import SLICE_BYTES, prepare_workers

# Maps column names to WARC header field names.
WARC_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "warc_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}
HEADERS_TYPE = "array<struct<name: string, value: string>>"

_MAGIC = "WARC/1."
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$"
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_RECORD_PARTS_SCHEMA = pa.schema(
    {
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "damaged": pa.bool_(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record: the ``WARC_FIELDS``, ``http_status``, ``http_headers``, ``payload`` and ``damaged``.

    Missing or unparseable fields are null. ``payload`` is the body as stored, with any content encoding intact.
    """
    prepare_workers(spark)
    chunks = spark.read.text(path, lineSep=_MAGIC, recursiveFileLookup=True).select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    # A gzipped file is read in order by one task. An uncompressed file may span partitions and must be reassembled.
    is_gzipped = col("file_path").endswith(".gz")
    numbered = chunks.where(~is_gzipped).withColumn(
        "number", monotonically_increasing_id()
    )
    reassembled = numbered.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "number"
    )
    streams = (
        chunks.where(is_gzipped)
        .unionByName(reassembled.drop("number"))
        .select("file_path", "value")
    )
    parts = streams.mapInArrow(
        _parse_record_batches,
        "warc_head string, http_head string, payload binary, damaged boolean",
    )

    fields = {
        name: _extract_header(col("warc_head"), field)
        for name, field in WARC_FIELDS.items()
    }
    fields["warc_date"] = fields["warc_date"].try_cast("timestamp")
    fields["target_uri"] = btrim(fields["target_uri"], lit("<>"))
    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})\b", 1).try_cast("int")
    return parts.select(
        *(value.alias(name) for name, value in fields.items()),
        status.alias("http_status"),
        _parse_headers(col("http_head")).alias("http_headers"),
        "payload",
        "damaged",
    )


def write_warc(records: DataFrame, path: str, gzipped: bool = True) -> None:
    """Write rows with the ``read_warc`` schema to a new directory, one file per task. Null fields are omitted."""

    def format_header(name: Column, value: Column) -> Column:
        return concat(
            name, lit(": "), regexp_replace(value, r"[\r\n]+", " "), lit("\r\n")
        )

    headers = concat_ws(
        "",
        transform(
            "http_headers",
            lambda header: format_header(header["name"], header["value"]),
        ),
    )
    http_head = concat(
        lit("HTTP/1.1 "), "http_status", lit(" \r\n"), headers, lit("\r\n")
    )
    block = concat(
        *(
            coalesce(part, lit(b""))
            for part in (http_head.cast("binary"), col("payload"))
        )
    )

    utc = convert_timezone(None, lit("UTC"), col("warc_date").cast("timestamp_ntz"))
    values = {field: col(name) for name, field in WARC_FIELDS.items()}
    values["WARC-Date"] = concat(
        replace(utc.cast("string"), lit(" "), lit("T")), lit("Z")
    )
    values["Content-Length"] = octet_length("block").cast("string")
    head = concat_ws(
        "",
        lit(f"{_MAGIC}1\r\n"),
        *(format_header(lit(field), value) for field, value in values.items()),
    )
    record = concat(head.cast("binary"), lit(b"\r\n"), "block")
    # The text writer outputs a string's bytes unchanged, even if they aren't valid UTF-8.
    writer = records.withColumn("block", block).select(record.cast("string")).write
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip" if gzipped else "none", lineSep="\r\n\r\n")


def _extract_header(head: Column, name: str) -> Column:
    return nullif(
        trim(regexp_extract(head, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)), lit("")
    )


def _parse_headers(head: Column) -> Column:
    """Parse header lines into an ordered array of ``(name, value)`` structs, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1), parse_line
    )


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (path, chunk)
        for batch in batches
        for path, chunk in zip(batch["file_path"].to_pylist(), batch["value"])
    )
    rows, size = [], 0
    for _, file_chunks in groupby(chunks, key=lambda pair: pair[0]):
        for row in _parse_file_records(chunk.as_py() for _, chunk in file_chunks):
            rows.append(row)
            size += len(row["payload"]) + len(row["warc_head"])
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_PARTS_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_PARTS_SCHEMA)


def _parse_file_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse records from a file split on ``_MAGIC``, using Content-Length to find the actual record boundaries."""
    magic = _MAGIC.encode()
    if (preamble := next(chunks)).strip():
        yield {"warc_head": "", "payload": preamble, "damaged": True}
    pushback: deque[bytes] = deque()

    def read_chunk() -> bytes | None:
        return pushback.popleft() if pushback else next(chunks, None)

    while (first_chunk := read_chunk()) is not None:
        blank_line = _BLANK_LINE_PATTERN.search(first_chunk)
        head = first_chunk[: blank_line.end()] if blank_line else b""
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        end = len(head) + int(length_match[1]) if length_match else 0
        record_chunks = [first_chunk]
        size = len(first_chunk)
        while size < end and (chunk := read_chunk()) is not None:
            record_chunks.append(chunk)
            size += len(magic) + len(chunk)
        record = magic.join(record_chunks)
        row = {"warc_head": head.decode(errors="replace")}
        if length_match and size >= end and not record[end:].strip(b"\r\n"):
            yield row | _split_block(
                record[len(head) : end], bool(_HTTP_CONTENT_TYPE_PATTERN.search(head))
            ) | {"damaged": False}
        else:
            pushback.extendleft(reversed(record_chunks[1:]))
            yield row | {"payload": magic + first_chunk, "damaged": True}


def _split_block(block: bytes, is_http: bool) -> dict:
    if not is_http or not block:
        return {"payload": block}
    head, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
    return {"http_head": head.decode(errors="replace"), "payload": b"".join(body)}
