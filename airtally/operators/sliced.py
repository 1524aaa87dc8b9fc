"""Skew-tolerant window functions that avoid processing all of a key's rows in one task.

A standard window sorts each key's rows in a single task. These functions split a key's rows into
slices, for example by day. Each slice is processed independently, and one summary row per slice
propagates state to the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Aggregate = Callable[[Column], Column]

NUM_HASH_SLICES = 1024


def hash_slice(column: str) -> Column:
    """Hash `column` into one of `NUM_HASH_SLICES` slices, for use when row order is irrelevant."""
    # Unlike modulo, a bit mask is non-nullable. A join on it therefore adds no null filter to
    # either side, and both sides can reuse one shuffle.
    return F.xxhash64(column).bitwiseAND(NUM_HASH_SLICES - 1)


@dataclass(frozen=True, eq=False)
class SlicedWindow:
    """A window partitioned by `keys` and ordered by `slice_by`, then by the `order` columns.

    These must all be non-null and together uniquely identify each row. If `keys` is empty, the
    window spans the whole table, but only the summary rows are moved to a single task.
    """

    keys: Sequence[str]
    slice_by: Column
    order: Sequence[str]

    def lag(self, df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add the previous row's `columns` as struct `output_col`, null for a key's first row."""
        return self._neighbour(df, columns, output_col, F.asc)

    def lead(self, df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add the next row's `columns` as struct `output_col`, null for a key's last row."""
        return self._neighbour(df, columns, output_col, F.desc)

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.sum_before(df, F.lit(1), output_col).withColumn(
            output_col, F.col(output_col) + 1
        )

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of `value` over all preceding rows, or 0 if there are none."""
        running_sum = F.expr(
            "coalesce(_in_earlier_slices, 0) + coalesce(_in_own_slice, 0)"
        )
        return self._before(df, F.sum, value, running_sum, output_col)

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum of `value` over all preceding rows, or null if there are none."""
        running_max = F.greatest("_in_earlier_slices", "_in_own_slice")
        return self._before(df, F.max, value, running_max, output_col)

    def _within(self, sort_order: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(
            *map(sort_order, self.order)
        )

    def _across(self, sort_order: Callable[[str], Column] = F.asc) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(sort_order("_slice"))

    def _neighbour(
        self,
        df: DataFrame,
        columns: Sequence[str],
        output_col: str,
        sort_order: Callable[[str], Column],
    ) -> DataFrame:
        row_struct = F.struct(*columns)
        slice_window = self._within(sort_order)
        unbounded_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = df.withColumn("_slice", self.slice_by).withColumns(
            {
                output_col: F.lag(row_struct).over(slice_window),
                "_last": F.last(row_struct).over(unbounded_window),
            }
        )
        boundary_rows_df = lagged_df.filter(F.col(output_col).isNull()).withColumn(
            output_col, F.lag("_last").over(self._across(sort_order))
        )
        return (
            lagged_df.filter(F.col(output_col).isNotNull())
            .union(boundary_rows_df)
            .drop("_slice", "_last")
        )

    def _before(
        self,
        df: DataFrame,
        agg_func: Aggregate,
        value: Column,
        merge_expr: Column,
        output_col: str,
    ) -> DataFrame:
        preceding_frame = (Window.unboundedPreceding, -1)
        df = df.withColumn("_slice", self.slice_by)
        prior_slices_agg = agg_func(F.col("_total")).over(
            self._across().rowsBetween(*preceding_frame)
        )
        summaries_df = (
            df.groupBy(*self.keys, "_slice")
            .agg(agg_func(value).alias("_total"))
            .select(*self.keys, "_slice", prior_slices_agg.alias("_in_earlier_slices"))
        )
        current_slice_agg = agg_func(value).over(
            self._within().rowsBetween(*preceding_frame)
        )
        return (
            df.join(summaries_df, [*self.keys, "_slice"])
            .withColumn("_in_own_slice", current_slice_agg)
            .withColumn(output_col, merge_expr)
            .drop("_slice", "_in_earlier_slices", "_in_own_slice")
        )


def with_group_aggregate(
    df: DataFrame,
    key: str,
    agg_func: Aggregate,
    value: Column,
    output_col: str,
    *,
    spread_by: str
) -> DataFrame:
    """Add `agg_func(value)` over all rows with the same `key`; `agg_func` must be sum, min or max.

    Groups are sliced by a hash of the `spread_by` column, which should vary within a group.
    """
    df = df.withColumn("_slice", hash_slice(spread_by))
    totals_df = (
        df.groupBy(key, "_slice")
        .agg(agg_func(value).alias(output_col))
        .withColumn(
            output_col, agg_func(F.col(output_col)).over(Window.partitionBy(key))
        )
    )
    return df.join(totals_df, [key, "_slice"]).drop("_slice")
