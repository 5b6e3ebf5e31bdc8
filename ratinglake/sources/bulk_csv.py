"""Lossless CSV I/O for bulk loads, with one header line per file and columns mapped by position."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with nulls as empty fields and empty strings as ``""``, preserving surrounding whitespace."""
    writer = df.write.partitionBy(*partition_by).options(**_DIALECT)
    writer.csv(
        path,
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files by column position, skipping each file's header. A malformed record fails the job."""
    # Spark reads fields equal to nullValue as null, which by default includes "". With a sentinel that never
    # occurs in the data, only unquoted empty fields are null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")
