"""Parquet files clustered by key hash, so that lookups of a few keys can skip data using Parquet statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

PAGE_ROWS = 500

# Maximum number of keys to push down as a scan filter. Larger lookups find the same rows with a full scan.
MAX_PUSHED_KEYS = 2_000

# Spark pushes IN lists up to this size down to Parquet as individual comparisons, which is best for page skipping.
_MAX_IN_LIST_SIZE = 10
_CLUSTER = "_cluster"


def write_clustered(df: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Write files range-partitioned and sorted by key hash. The second range column splits hot keys across files."""
    hashed = df.withColumn(_CLUSTER, F.hash(*keys))
    clustered = hashed.repartitionByRange(
        _CLUSTER, F.hash(*df.columns)
    ).sortWithinPartitions(_CLUSTER)
    clustered.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(folder)


def read_clusters(
    folders: Sequence[str], schema: StructType, lookup_keys: DataFrame
) -> DataFrame:
    """Read a superset of the rows matching ``lookup_keys``, whose columns must be the folders' clustering columns."""
    reader = lookup_keys.sparkSession.read.schema(
        StructType([*schema, StructField(_CLUSTER, IntegerType())])
    )
    df = reader.parquet(*folders)
    key_hash = F.hash(
        *(col(name).cast(schema[name].dataType) for name in lookup_keys.columns)
    )
    hashes = [
        str(row[0])
        for row in lookup_keys.select(key_hash).distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    if len(hashes) <= MAX_PUSHED_KEYS:
        predicates = [
            f"{_CLUSTER} IN ({', '.join(hashes[i : i + _MAX_IN_LIST_SIZE])})"
            for i in range(0, len(hashes), _MAX_IN_LIST_SIZE)
        ]
        # Folders written without clustering have no hashes and are scanned in full.
        df = df.where(" OR ".join([f"{_CLUSTER} IS NULL", *predicates]))
    return df.drop(_CLUSTER)
