"""Skew-tolerant window operations for groups that may be too large for one task.

A window sends each group to a single task, so :func:`apply_per_group` checks group sizes first.
Regular groups use plain windows, while skewed groups are range-partitioned by sort order into slices
that are processed in parallel. Both paths give the same result, so a computation is written only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize

MAX_ROWS_PER_GROUP_KEY = "spark.tallyhouse.maxRowsPerGroup"
DEFAULT_MAX_ROWS_PER_GROUP = 100_000

ROWS_PER_TASK_KEY = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_SLICE_COLUMN = "_slice"
_TIE_BREAKER_COLUMN = "_tie_break"

OrderColumns = Sequence[ColumnOrName]
AggregateFn = Callable[[ColumnOrName], Column]
CombineFn = Callable[[Column, Column], Column]


class GroupWindow:
    """Window operations partitioned by ``keys``. Null is treated as a regular key value.

    Rows that tie on ``order_by`` get distinct positions in arbitrary order.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def aggregate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def running_sum(
        self, df: DataFrame, order_by: OrderColumns, **values: Column
    ) -> DataFrame:
        """Add the running sum of each value, including the current row. Summing the constant 1 gives row numbers."""
        return self._running(
            df,
            order_by,
            values,
            F.sum,
            lambda left, right: coalesce(left + right, left, right),
        )

    def running_max(
        self, df: DataFrame, order_by: OrderColumns, **values: Column
    ) -> DataFrame:
        """Add the running maximum of each value, including the current row and ignoring nulls."""
        return self._running(df, order_by, values, F.max, greatest)

    def previous(
        self, df: DataFrame, order_by: OrderColumns, **values: Column
    ) -> DataFrame:
        """Add each value lagged by one row; null for the first row of a group."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return df.withColumns(
            {name: lag(value).over(window) for name, value in values.items()}
        )

    def median(
        self, df: DataFrame, column: str, output_column: str, min_rows: int = 1
    ) -> DataFrame:
        """Add the exact group median of a non-null column, using the lower middle value for an even count.

        Groups with fewer than ``min_rows`` rows get null.
        """
        ordered_window = Window.partitionBy(*self.keys).orderBy(column)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_size = count("*").over(full_window)
        in_upper_half = (group_size >= min_rows) & (
            row_number().over(ordered_window) >= group_size / 2
        )
        candidates_df = df.withColumn(output_column, when(in_upper_half, col(column)))
        return candidates_df.withColumn(
            output_column, F.min(output_column).over(full_window)
        )

    def _running(
        self,
        df: DataFrame,
        order_by: OrderColumns,
        values: Mapping[str, Column],
        agg_fn: AggregateFn,
        combine_fn: CombineFn,
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: agg_fn(value).over(running_window) for name, value in values.items()}
        )


class _SlicedGroupWindow(GroupWindow):
    """Computes within each slice of a group, then propagates per-slice summaries to subsequent slices."""

    def __init__(self, keys: Sequence[str], slice_count: int):
        super().__init__(keys)
        self._slice_count = slice_count
        self._slices = GroupWindow([*keys, _SLICE_COLUMN])

    def aggregate(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy(*self.keys).agg(*alias_columns(**aggregates)),
            self.keys,
            match_nulls=True,
        )

    def previous(
        self, df: DataFrame, order_by: OrderColumns, **values: Column
    ) -> DataFrame:
        order_by = [*order_by, _TIE_BREAKER_COLUMN]
        values_struct = struct(*alias_columns(**values))
        sliced_df = self._one_task_per_slice(self._cut(df, order_by))
        numbered_df = self._slices.running_sum(sliced_df, order_by, _position=lit(1))
        last_values = numbered_df.groupBy(*self._slices.keys).agg(
            max_by(values_struct, "_position").alias("_last")
        )
        lagged_df = self._carry_into(
            self._slices.previous(sliced_df, order_by, _inner=values_struct),
            last_values,
            _carried=last("_last"),
        )
        previous_values = coalesce("_inner", "_carried")
        return lagged_df.withColumns(
            {name: previous_values[name] for name in values}
        ).drop("_inner", "_carried")

    def median(
        self, df: DataFrame, column: str, output_column: str, min_rows: int = 1
    ) -> DataFrame:
        counts = (
            df.groupBy(*self.keys, column)
            .count()
            .withColumn(_TIE_BREAKER_COLUMN, lit(0))
        )
        counts = self.running_sum(counts, [column], _up_to=col("count"))
        group_sizes = (
            df.groupBy(*self.keys)
            .agg(count("*").alias("_size"))
            .where(col("_size") >= min_rows)
        )
        upper_half = lookup_join(
            counts, group_sizes, self.keys, match_nulls=True
        ).where(col("_up_to") >= col("_size") / 2)
        medians = materialize(
            upper_half.groupBy(*self.keys).agg(F.min(column).alias(output_column))
        )
        return lookup_join(df, medians, self.keys, match_nulls=True)

    def _running(
        self,
        df: DataFrame,
        order_by: OrderColumns,
        values: Mapping[str, Column],
        agg_fn: AggregateFn,
        combine_fn: CombineFn,
    ) -> DataFrame:
        order_by = [*order_by, _TIE_BREAKER_COLUMN]
        carry_columns = {name: f"_{name}_carried" for name in values}
        sliced_df = self._cut(df, order_by)
        summaries = sliced_df.groupBy(*self._slices.keys).agg(
            *(agg_fn(values[name]).alias(name) for name in values)
        )
        partial_df = self._slices._running(
            self._one_task_per_slice(sliced_df), order_by, values, agg_fn, combine_fn
        )
        return (
            self._carry_into(
                partial_df,
                summaries,
                **{
                    carry_column: agg_fn(name)
                    for name, carry_column in carry_columns.items()
                },
            )
            .withColumns(
                {
                    name: combine_fn(col(name), col(carry_column))
                    for name, carry_column in carry_columns.items()
                }
            )
            .drop(*carry_columns.values())
        )

    def _cut(self, df: DataFrame, order_by: OrderColumns) -> DataFrame:
        # Range bounds are resampled on every execution, so materialize to keep slice assignments stable.
        partitioned_df = df.repartitionByRange(self._slice_count, *self.keys, *order_by)
        return materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )

    def _one_task_per_slice(self, sliced_df: DataFrame) -> DataFrame:
        return sliced_df.repartitionById(self._slice_count, col(_SLICE_COLUMN))

    def _carry_into(
        self, sliced_df: DataFrame, summaries: DataFrame, **aggregates: Column
    ) -> DataFrame:
        """Add ``aggregates`` to each row, computed over the summaries of its group's preceding slices."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            summaries.withColumns(
                {
                    name: value.over(preceding_window)
                    for name, value in aggregates.items()
                }
            )
            .withColumn("_continues", count("*").over(preceding_window) > 0)
            .where("_continues")
            .select(*self._slices.keys, *aggregates)
        )
        # Safe to broadcast: only a slice's first group can continue from a preceding slice, so there is at most one row per slice.
        return lookup_join(
            sliced_df, broadcast(carry_df), self._slices.keys, match_nulls=True
        ).drop(_SLICE_COLUMN)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to all groups, using sliced windows for the skewed ones.

    ``transform`` must preserve all columns until its last window operation. ``df`` is read more than
    once, so materialize it first if it is expensive to compute.
    """
    regular_df, skewed_df = split_skewed_groups(df, keys)
    result = transform(regular_df, GroupWindow(keys))
    if skewed_df is None:
        return result
    # Materialized IDs let even duplicate rows be split across slices, consistently on every retry.
    skewed_df = materialize(
        skewed_df.withColumn(_TIE_BREAKER_COLUMN, monotonically_increasing_id())
    )
    spark = df.sparkSession
    max_slices = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sliced_window = _SlicedGroupWindow(
        keys, min(math.ceil(skewed_df.count() / group_limit(spark)), max_slices)
    )
    return result.unionByName(
        transform(skewed_df, sliced_window).drop(_TIE_BREAKER_COLUMN)
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups within :func:`group_limit` and larger groups (``None`` if there are none)."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    skewed_keys = materialize(
        group_sizes.where(col("_rows") > group_limit(df.sparkSession)).drop("_rows")
    )
    if skewed_keys.isEmpty():
        return df, None
    return (
        lookup_join(df, skewed_keys, keys, "left_anti", match_nulls=True),
        lookup_join(df, skewed_keys, keys, "left_semi", match_nulls=True),
    )


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(MAX_ROWS_PER_GROUP_KEY, str(DEFAULT_MAX_ROWS_PER_GROUP)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate how many partitions ``df`` needs for each to fit in memory. Triggers a count, so pass a plain scan.

    Spark sizes tasks by compressed bytes, and postings compress so well that each task would get many millions of rows.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(math.ceil(df.count() / rows_per_task), 1)
