"""Running aggregates over ordered groups, with support for skewed keys.

A window function processes each group in a single task. To avoid that bottleneck, hot keys are
range-partitioned, the window is evaluated within each partition, and a small table of partial
aggregates carries forward the results of preceding partitions. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from shoptide.operators.hot_keys import Parts
from shoptide.operators.joins import broadcast_if_small, lookup_join
from shoptide.session import materialize

MAX_TOP_N_ROWS = 10_000


class RunningAggregate(NamedTuple):
    """An associative aggregate of ``value`` that can be computed across range partitions."""

    value: Column
    # Window function applied to the value.
    over_window: Callable[[Column], Column]
    # Per-partition aggregate, given the value and the row's sort key.
    over_slice: Callable[[Column, Column], Column]
    # Merges an earlier and a later partial result, either of which may be null.
    combine: Callable[[Column, Column], Column]


def running_sum(expr: str) -> RunningAggregate:
    """Define a running sum of a SQL expression."""
    return RunningAggregate(
        F.expr(expr),
        over_window=F.sum,
        over_slice=lambda values, sort_key: F.sum(values),
        combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def running_max(expr: str) -> RunningAggregate:
    """Define a running maximum of a SQL expression."""
    return RunningAggregate(
        F.expr(expr),
        over_window=F.max,
        over_slice=lambda values, _: F.max(values),
        combine=greatest,
    )


def running_last(expr: str) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null value of a SQL expression."""
    return RunningAggregate(
        F.expr(expr),
        over_window=lambda values: last(values, ignorenulls=True),
        over_slice=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


class OrderedGroups:
    """Bounded-size groups of ``df`` by ``key``; ``order_by`` must uniquely order the rows in each group."""

    def __init__(self, df: DataFrame, key: str, order_by: Sequence[str]):
        self.rows = df
        self._key, self._order = key, list(order_by)

    def preceding(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate over the group's preceding rows, or null if there are none.

        ``df`` must be ``self.rows``, optionally filtered or with additional columns.
        """
        window = _preceding_rows_window([self._key], self._order)
        return df.withColumns(
            {
                name: agg.over_window(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )


class RangePartitionedGroups(OrderedGroups):
    """Ordered groups of any size. ``_slice`` identifies a group's rows within one range partition."""

    def __init__(self, df: DataFrame, key: str, order_by: Sequence[str]):
        # Range boundaries come from random sampling, so materialize the partition IDs before using them.
        partitioned_df = materialize(
            df.repartitionByRange(key, *order_by).withColumn(
                "_number", spark_partition_id()
            )
        )
        super().__init__(
            partitioned_df.withColumn("_slice", struct(key, "_number")), key, order_by
        )

    def preceding(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        window = _preceding_rows_window(["_number", self._key], self._order)
        combined_cols = {
            name: agg.combine(
                col(f"_carry.{name}"), agg.over_window(agg.value).over(window)
            )
            for name, agg in aggregates.items()
        }
        return (
            lookup_join(df, self._carries(df, aggregates), "_slice")
            .withColumns(combined_cols)
            .drop("_carry")
        )

    def _carries(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each group and partition, compute the aggregates over the group's preceding partitions."""
        sort_key = struct(*self._order)
        partial_aggs = (
            agg.over_slice(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        )
        partials_df = df.groupBy("_number", self._key).agg(*partial_aggs)
        window = _preceding_rows_window([self._key], ["_number"])
        prefix_aggs = (
            agg.over_window(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        carry_df = partials_df.select(
            struct(self._key, "_number").alias("_slice"),
            struct(*prefix_aggs).alias("_carry"),
        )
        return broadcast_if_small(carry_df)


def apply_over_groups(
    parts: Parts,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the regular groups and the range-partitioned hot keys, then union the results."""
    result_df = transform(OrderedGroups(parts.ordinary, key, order_by))
    if parts.hot is None:
        return result_df
    return result_df.union(
        transform(RangePartitionedGroups(parts.hot, key, order_by)).select(
            *result_df.columns
        )
    )


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[str], expr: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``expr`` as ``output_col``, computed across range partitions."""
    groups = RangePartitionedGroups(df.withColumn("_all", lit(0)), "_all", order_by)
    summed_df = groups.preceding(groups.rows, _before=running_sum(expr))
    return summed_df.selectExpr(*df.columns, f"coalesce(_before, 0) AS {output_col}")


def paginate(
    df: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows after ``offset`` in sort order, with their 1-based rank in ``place``.

    Early pages use a top-N query, which Spark limits before the shuffle. Later pages use a distributed prefix sum.
    """
    if offset + limit <= MAX_TOP_N_ROWS:
        top_df = df.orderBy(*order_by).limit(offset + limit)
        ranked_df = top_df.withColumn(
            "place", F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
        )
    else:
        ranked_df = add_prefix_sum(df, order_by, "1", "place").withColumn(
            "place", col("place") + 1
        )
    return ranked_df.where(col("place").between(offset + 1, offset + limit))


def top_n_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies this limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
