"""Change data capture (CDC): diff two table snapshots and apply the changes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def classify_change(old: Column, new: Column) -> Column:
    """Classify the change from ``old`` to ``new`` as an insert, update or delete. Null means the row is absent."""
    return when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)


def differing_fields(old: Column, new: Column, field_names: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of struct fields that differ. Null-safe; NaN equals NaN."""
    return concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in sorted(field_names)),
    )


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key between two snapshots with the same columns and unique, non-null ``keys``.

    The ``old`` and ``new`` output columns are structs of the non-key columns, null where the key is absent.
    ``changed_fields`` is set only for updates.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = col("old"), col("new")
    return (
        old_df.select(*keys, struct(*value_cols).alias("old"))
        .join(
            new_df.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
        )
        .where(~before.eqNullSafe(after))
        .withColumn("op", classify_change(before, after))
        .withColumn(
            "changed_fields",
            when(col("op") == UPDATE, differing_fields(before, after, value_cols)),
        )
    )


def apply_changes(
    old_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from ``capture_changes`` to ``old_df`` and return the new snapshot."""
    upserts = changes.where(col("op") != DELETE).select(*keys, "new.*")
    return old_df.join(changes, list(keys), "left_anti").unionByName(upserts)
