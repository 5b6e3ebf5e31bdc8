"""Builders for small test DataFrames. All values are synthetic, including the corrupted ones."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratinglake.entities import Entity
from ratinglake.functions.times import utc
from ratinglake.sources.dataset import record_schema
from ratinglake.sources.topics import ENVELOPE

START_TIME = utc("2024-01-01")


def make_arrow_table(
    rows: Iterable[dict | tuple], schema: StructType | str
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_long_id(seed: object, length: int = 2_000) -> str:
    """Return a long, hard-to-compress ID, so a job's byte metrics show how many times it was copied."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


def records(spark: SparkSession, entity: Entity, rows: Iterable[dict]) -> DataFrame:
    """Build archived records with ``seq`` in input order. Rows that omit the entity key get a unique ID."""
    rows_with_defaults = (
        {"seq": seq, "arrived_at": START_TIME, entity.key: f"id{seq}", **row}
        for seq, row in enumerate(rows)
    )
    return make_df(spark, rows_with_defaults, record_schema(entity))


def make_message(
    offset: int,
    payload: dict | bytes | None,
    batch_id: int | None = 0,
    minute: int | None = None,
) -> dict:
    """Build a message on partition 0, sent ``minute`` (default: ``offset``) minutes after ``START_TIME``."""
    return {
        "topic_offset": offset,
        "topic_partition": 0,
        "sent_at": START_TIME + timedelta(minutes=offset if minute is None else minute),
        "batch_id": batch_id,
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
    }


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, ENVELOPE)
