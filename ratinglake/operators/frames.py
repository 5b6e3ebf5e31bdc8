"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit


def computed_once(expr: Column) -> Column:
    """Wrap ``expr`` for use in ``withColumn`` so that it is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, so an expensive parse would run again
    for every reference. The optimizer can't push those filters past a generator.
    """
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_matching(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that match ``keys_df`` on all its columns (null-safe). With ``left_anti``, keep unmatched rows."""
    renamed = keys_df.distinct().toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    join_conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return df.join(renamed, join_conditions, how)


def count_rows(
    dfs_by_key: Mapping[tuple, Mapping[str, DataFrame]], key_names: Sequence[str]
) -> DataFrame:
    """Count many DataFrames in one query, returning a row per outer key and a column per inner name.

    ``key_names`` gives the column names for the elements of the key tuples.
    """
    first_group = next(iter(dfs_by_key.values()))
    spark = next(iter(first_group.values())).sparkSession
    tagged_dfs = []
    for key, dfs_by_name in dfs_by_key.items():
        key_columns = [
            lit(value).alias(key_name) for key_name, value in zip(key_names, key)
        ]
        # The placeholder row is never counted; it keeps a key in the result even if all its DataFrames are empty.
        for name, df in {**dfs_by_name, "": spark.range(1, numPartitions=1)}.items():
            tagged_dfs.append(df.select(*key_columns, lit(name).alias("_name")))
    counts = [count_if(col("_name") == name).alias(name) for name in first_group]
    return union_all(tagged_dfs).groupBy(*key_names).agg(*counts)
