"""Bootstrap confidence intervals for group means, for groups of any size.

Each group is split into chunks of bounded size. A seeded multinomial draw determines how many of
each resample's values come from each chunk, and the chunks are then sampled independently. This is
exactly equivalent to the standard bootstrap, regardless of the number of chunks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.joins import join_null_safe
from feedmart.operators.running import sum_before, sum_overall, with_running_aggregates
from feedmart.sources.scratch import materialize

RESAMPLES = 1_000
CHUNK_ROWS = 2_000
ROWS_PER_TASK = 10_000


def bootstrap_mean(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    identity: Sequence[str],
    min_size: int,
    confidence_level: float = 0.95,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute `size` and `mean` per group, plus percentile bounds `low` and `high` if `size` >= `min_size`.

    `identity` lists the columns that uniquely identify a row. Chunks and seeds depend only on the
    data, so the bounds are deterministic across reruns and task retries.
    """
    df = materialize(
        df.select(
            *group_columns,
            value_column,
            F.xxhash64(*identity).alias("lot"),
            F.lit(1).alias("one"),
        )
    )
    group_stats = df.groupBy(*group_columns).agg(
        F.count("*").alias("size"), F.avg(value_column).alias("mean")
    )

    ranked = with_running_aggregates(
        df, group_columns, ["lot"], rank=sum_before("one"), size=sum_overall("one")
    )
    sums_expr = _make_resampled_sums_udf(RESAMPLES, chunk_rows)(
        "values", F.xxhash64(*group_columns), "size", "chunk"
    )
    chunk_sums = materialize(
        ranked.where(F.col("size") >= min_size)
        .withColumn("chunk", F.floor(F.col("rank") / chunk_rows))
        .repartition(_num_resampling_partitions(df), *group_columns, "chunk")
        .groupBy(*group_columns, "size", "chunk")
        .agg(F.sort_array(F.collect_list(value_column)).alias("values"))
        .select(*group_columns, "size", sums_expr.alias("sums"))
    )
    # Single-chunk groups already have their final sums, so they skip the shuffle.
    is_single_chunk = F.col("size") <= chunk_rows
    group_sums = chunk_sums.where(is_single_chunk).unionByName(
        _merge_chunk_sums(chunk_sums.where(~is_single_chunk), [*group_columns, "size"])
    )

    tail_count = max(round(RESAMPLES * (1 - confidence_level) / 2), 1)
    low, high = (
        F.element_at(F.sort_array("sums"), index) / F.col("size")
        for index in (tail_count, -tail_count)
    )
    return join_null_safe(
        group_stats,
        group_sums.select(*group_columns, low.alias("low"), high.alias("high")),
        group_columns,
        "left",
    )


def _num_resampling_partitions(df: DataFrame) -> int:
    """Size partitions by row count, since Spark's byte-based sizing ignores the CPU cost of a thousand resamples."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, df.count() // ROWS_PER_TASK + 1)


def _merge_chunk_sums(chunk_sums: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate chunk `sums` per group and resample. Summing as decimals makes the result order-independent."""
    return (
        chunk_sums.select(*group_columns, F.posexplode("sums").alias("resample", "sum"))
        .groupBy(*group_columns, "resample")
        .agg(F.sum(F.col("sum").cast("decimal(38,12)")).cast("double").alias("sum"))
        .groupBy(*group_columns)
        .agg(F.collect_list("sum").alias("sums"))
    )


def _make_resampled_sums_udf(
    num_resamples: int, chunk_rows: int
) -> Callable[..., Column]:
    """Build a pandas UDF that computes a chunk's sum for each resample.

    The functions are nested so that they are pickled by value and workers need not import this package.
    """

    def compute_draw_counts(chunk_index: int, group_size: int, seed: int) -> np.ndarray:
        """Return the number of values each resample draws from this chunk.

        Repeatedly bisects the chunk range, splitting the draws binomially. The splits are seeded so
        that all chunks of a group reproduce the same ones.
        """
        draw_counts = np.full(num_resamples, group_size)
        start = 0
        end = -(-group_size // chunk_rows)
        while end - start > 1:
            mid = (start + end) // 2
            left_fraction = (
                (mid - start)
                * chunk_rows
                / (min(end * chunk_rows, group_size) - start * chunk_rows)
            )
            left_counts = np.random.default_rng([seed, start, end]).binomial(
                draw_counts, left_fraction
            )
            draw_counts, start, end = (
                (left_counts, start, mid)
                if chunk_index < mid
                else (draw_counts - left_counts, mid, end)
            )
        return draw_counts

    @F.pandas_udf("array<double>")
    def resampled_sums(
        chunk_values: pd.Series,
        seeds: pd.Series,
        group_sizes: pd.Series,
        chunk_indices: pd.Series,
    ) -> pd.Series:
        sums = []
        for values, seed, group_size, chunk_index in zip(
            chunk_values, map(abs, seeds), group_sizes, chunk_indices
        ):
            draw_counts = compute_draw_counts(chunk_index, group_size, seed)
            samples = np.random.default_rng(
                [seed, chunk_index, chunk_index + 1]
            ).choice(values, draw_counts.sum())
            sums.append(
                np.bincount(
                    np.repeat(np.arange(num_resamples), draw_counts),
                    samples,
                    num_resamples,
                )
            )
        return pd.Series(sums)

    return resampled_sums
