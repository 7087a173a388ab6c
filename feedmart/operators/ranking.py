"""Top-N selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the column named by `rank`.

    Filtering directly on the row number makes Spark apply the limit inside every map task (for
    `n` up to spark.sql.optimizer.windowGroupLimitThreshold, 1000 by default). Each task then
    shuffles at most `n` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= n)


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all of its columns."""
    return top_n_per_group(df, group, order, 1, rank="_rank").drop("_rank")


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row by `recency_cols`. Nulls sort last."""
    return first_per_group(
        df, keys, [F.desc_nulls_last(column) for column in recency_cols]
    )
