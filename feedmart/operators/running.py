"""Running aggregates over ordered groups of any size.

A regular window function processes a whole group in one task. This module range-partitions the rows
instead, evaluates the window within each partition and combines it with the other partitions' totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.operators.joins import join_null_safe
from feedmart.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of `column`, with a function to combine cross-partition and partition-local results."""

    column: str
    aggregate: Callable[[str], Column]
    frame: Callable[[Sequence[str], Sequence[str]], WindowSpec]
    combine: Callable[[Column, Column], Column]


def sum_before(column: str) -> RunningAggregate:
    """Sum `column` over the preceding rows in the group, giving 0 for the first row."""
    return RunningAggregate(column, F.sum, _preceding_window, _add_null_safe)


def sum_after(column: str) -> RunningAggregate:
    """Sum `column` over the following rows in the group, giving 0 for the last row."""
    return RunningAggregate(column, F.sum, _following_window, _add_null_safe)


def sum_overall(column: str) -> RunningAggregate:
    """Sum `column` over the whole group."""
    return RunningAggregate(
        column, F.sum, lambda group, _: Window.partitionBy(*group), F.coalesce
    )


def max_before(column: str) -> RunningAggregate:
    """Take the maximum of `column` over the preceding rows in the group, or null if there is no value."""
    return RunningAggregate(column, F.max, _preceding_window, F.greatest)


def min_after(column: str) -> RunningAggregate:
    """Take the minimum of `column` over the following rows in the group, or null if there is no value."""
    return RunningAggregate(column, F.min, _following_window, F.least)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate
) -> DataFrame:
    """Add one column per measure. `order` sorts ascending and must be unique within each group."""
    # Range boundaries are sampled, so materialize the partition ids before two query plans depend on them.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group, "_range"]

    totals = partitioned.groupBy(*range_keys).agg(
        *(m.aggregate(m.column).alias(name) for name, m in measures.items())
    )
    carryover = totals.select(
        *range_keys,
        F.count("*").over(Window.partitionBy(*group)).alias("_ranges"),
        *(
            m.aggregate(name).over(m.frame(group, ["_range"])).alias(name)
            for name, m in measures.items()
        ),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    carryover = F.broadcast(carryover.filter(F.col("_ranges") > 1).drop("_ranges"))

    result_cols = {
        name: m.combine(
            F.col(name), m.aggregate(m.column).over(m.frame(range_keys, order))
        )
        for name, m in measures.items()
    }
    return (
        join_null_safe(partitioned, carryover, range_keys, "left")
        .withColumns(result_cols)
        .drop("_range")
    )


def _preceding_window(
    group: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row; reversing the sort makes it incremental.
    return _preceding_window(group, [F.desc(column) for column in order])


def _add_null_safe(carried: Column, local: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
