"""Exact ranks and quantiles, computed without moving a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.running import sum_before, sum_overall, with_running_aggregates


def value_distribution(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return a frequency distribution with one row per group and distinct non-null value.

    `ties` counts the rows with that value, `below` those with a smaller value and `size` all non-null group rows.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group, value_col)
        .agg(F.count("*").alias("ties"))
    )
    return with_running_aggregates(
        counts, group, [value_col], below=sum_before("ties"), size=sum_overall("ties")
    )


def cumulative_share() -> Column:
    """Return the fraction of the group at or below the value of a `value_distribution` row."""
    return (F.col("below") + F.col("ties")) / F.col("size")


def centred_rank() -> Column:
    """Return the mean rank of a `value_distribution` row's ties minus the mean rank of its group."""
    return F.col("below") + (F.col("ties") - F.col("size")) / 2


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `value_distribution` to its nearest-rank percentile (the rank is rounded up)."""
    return _value_at(
        value_col, F.call_function("div", F.col("size") * percent + 99, F.lit(100))
    )


def median(value_col: str) -> Column:
    """Aggregate a `value_distribution` to its median, averaging the two middle values for even sizes."""
    return (
        percentile(value_col, 50) + _value_at(value_col, F.shiftright("size", 1) + 1)
    ) / 2


def _value_at(value_col: str, rank: Column) -> Column:
    contains_rank = (F.col("below") < rank) & (rank <= F.col("below") + F.col("ties"))
    return F.max(F.when(contains_rank, F.col(value_col)))
