"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, large groups are range-partitioned into slices
that are windowed independently. One summary row per slice then carries state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ratinglake.operators.skew import NUM_SPLITS, HotKeys
from ratinglake.scratch import materialize
from ratinglake.session import shuffle_partitions

_SLICE, _WHOLE = "_slice", "_whole"


def _add_carry(own: Column, carried: Column) -> Column:
    return own + zeroifnull(carried)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    few_slices: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count_in: DataFrame | None = None,
    ) -> OrderedGroups:
        """Prepare ``df`` for windowing. If ``keys`` is empty, all rows form a single group.

        Hot keys are detected by counting ``df``, or ``count_in``, a cheaper DataFrame with a similar key distribution.
        """
        if not keys:
            df, keys, few_slices = (
                df.withColumns({_WHOLE: lit(0), NUM_SPLITS: lit(2)}),
                [_WHOLE],
                True,
            )
        elif hot_keys := HotKeys.find(df if count_in is None else count_in, keys):
            df, few_slices = hot_keys.mark(df, order), hot_keys.further is None
        else:
            return cls(df, keys, order, sliced=False)
        large_groups, small_groups = (
            df.where(condition).drop(NUM_SPLITS)
            for condition in (col(NUM_SPLITS) > 1, col(NUM_SPLITS) == 1)
        )
        # Range boundaries are sampled, so materialize the slices to keep them consistent for all downstream reads.
        partitioned = large_groups.repartitionByRange(
            4 * shuffle_partitions(df.sparkSession), *keys, *order
        )
        slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id() + 1))
        return cls(
            small_groups.withColumn(_SLICE, lit(0)).unionByName(slices),
            keys,
            order,
            True,
            few_slices,
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE, _WHOLE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``; subsequent window operations see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, output_col: str, *columns: str) -> OrderedGroups:
        """Add a struct of the previous row's order columns and ``columns``; null for the first row."""
        row = struct(*self.order, *columns)
        return self._add(
            output_col, lag(row).over(self._window()), F.max, row, coalesce
        )

    def with_next(self, output_col: str, *columns: str) -> OrderedGroups:
        """Add a struct of the next row's order columns and ``columns``; null for the last row."""
        row = struct(*self.order, *columns)
        return self._add(
            output_col,
            lead(row).over(self._window()),
            F.min,
            row,
            coalesce,
            look_ahead=True,
        )

    def with_position(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        row_number = F.row_number().over(self._window()).cast("bigint")
        return self._add(output_col, row_number, F.sum, lit(1), _add_carry)

    def with_running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the running sum of a non-null ``value``, including the current row."""
        return self._add(
            output_col, F.sum(value).over(self._so_far()), F.sum, value, _add_carry
        )

    def with_last_match(
        self, output_col: str, condition: Column, *columns: str
    ) -> OrderedGroups:
        """Add a struct of the order columns and ``columns`` from the last match at or before the current row."""
        row = when(condition, struct(*self.order, *columns))
        return self._add(
            output_col,
            last(row, ignorenulls=True).over(self._so_far()),
            F.max,
            row,
            coalesce,
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _add(
        self,
        output_col: str,
        window_expr: Column,
        agg_func: Callable[[Column | str], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
        look_ahead: bool = False,
    ) -> OrderedGroups:
        """Add ``combine(window_expr, agg_func(value) over the group's earlier slices)``; later if ``look_ahead``."""
        df = self.rows.withColumn(output_col, window_expr)
        if not self.sliced:
            return replace(self, rows=df)

        slice_id = struct(*self.keys, _SLICE)
        carry_window = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(_SLICE) if look_ahead else asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # At most one row per range partition plus one per hot key, so broadcast it unless there are many hot keys.
        carry_df = (
            self.rows.where(col(_SLICE) > 0)
            .groupBy(*self.keys, _SLICE)
            .agg(agg_func(value).alias("_summary"))
            .select(
                slice_id.alias("_slice_id"),
                agg_func("_summary").over(carry_window).alias("_carried"),
            )
        )
        df = df.join(
            broadcast(carry_df) if self.few_slices else carry_df,
            slice_id == col("_slice_id"),
            "left",
        )
        df = df.withColumn(output_col, combine(col(output_col), col("_carried")))
        return replace(self, rows=df.drop("_slice_id", "_carried"))
