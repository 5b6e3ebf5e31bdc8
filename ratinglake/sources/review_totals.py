"""Incrementally maintained totals over the latest version of each review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
)

from ratinglake.sources.tables import KeyedTable, WriteId

COUNTED = "counted"


class ReviewTotals:
    """A stored table of the ``reviews`` count and other sums per group, where an edit retracts the old version.

    ``group_types`` maps the grouping columns to their SQL types. The contribution of each review's latest
    version is stored alongside the totals so that it can be retracted later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_types: Mapping[str, str],
        sum_cols: Sequence[str],
    ) -> None:
        self.groups = list(group_types)
        self.sums = ["reviews", *sum_cols]
        types = {**group_types, **dict.fromkeys(self.sums, "bigint")}
        totals_schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        self.totals = KeyedTable(
            spark, f"{path}/totals", totals_schema, self.groups, cluster_by=self.groups
        )
        keys = ["review_id"]
        versions_schema = f"review_id string, seq bigint, {totals_schema}"
        self.versions = KeyedTable(
            spark, f"{path}/versions", versions_schema, keys, ["seq"], cluster_by=keys
        )

    def fold(self, records: DataFrame, batch: WriteId) -> DataFrame:
        """Apply review versions to the totals as the write ``batch``, tolerating duplicates and out-of-order data.

        ``records`` has ``review_id``, ``seq``, the grouping and summed columns, and ``counted``, which is
        true if the version belongs in the totals. Returns the groups that changed, with each sum as
        ``old_<name>`` and ``new_<name>``. Groups left without reviews are deleted from the table.
        """
        review_count = col(COUNTED).eqNullSafe(True).cast("bigint")
        self.versions.upsert(
            records.where(col("review_id").isNotNull()).withColumn(
                "reviews", review_count
            ),
            batch,
        )

        changes = self._changes(batch)
        totals = changes.select(
            *self.groups, *(col(f"new_{name}").alias(name) for name in self.sums)
        )
        self.totals.upsert(totals, batch, delete_if=col("reviews") == 0)
        return changes

    def _changes(self, batch: WriteId) -> DataFrame:
        deltas = self._moves(batch).where(col("reviews") > 0)
        stored = self.totals.lookup(deltas.select(*self.groups), before=batch)
        # Stored totals have a null sign. The old value is the stored total; the new one adds the signed deltas.
        is_stored = col("sign").isNull().cast("int")
        sign = coalesce("sign", lit(1))
        old_sums = {f"old_{name}": F.sum(is_stored * col(name)) for name in self.sums}
        new_sums = {f"new_{name}": F.sum(sign * col(name)) for name in self.sums}
        return (
            deltas.unionByName(stored, allowMissingColumns=True)
            .groupBy(*self.groups)
            .agg(*(total.alias(name) for name, total in (old_sums | new_sums).items()))
            .where(array(*old_sums) != array(*new_sums))
        )

    def _moves(self, batch: WriteId) -> DataFrame:
        """Return the contributions that the write adds (``sign`` 1) and retracts (``sign`` -1)."""

        def build_delta(sign: int) -> Column:
            return struct(*self.groups, *self.sums, lit(sign).alias("sign"))

        incoming = self.versions.written_in(batch).select(
            "review_id", "seq", build_delta(1).alias("coming")
        )
        stored = self.versions.lookup(incoming.select("review_id"), before=batch)
        stored = stored.select(
            "review_id", col("seq").alias("stored_seq"), build_delta(-1).alias("going")
        )
        return (
            incoming.join(stored, "review_id", "left")
            .where(col("stored_seq").isNull() | (col("stored_seq") < col("seq")))
            .select(inline(array_compact(array("coming", "going"))))
        )
