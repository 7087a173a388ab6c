"""DataFrame helpers for adding result columns to arbitrary schemas and materializing reused results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.scratch import new_scratch_path, temporary_scratch

NULL_ID_SENTINEL = 2**63 - 1
MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def sortable_doc_id() -> Column:
    """Return `doc_id` as a non-null long, so that documents without an id sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        sortable_doc_id().alias("id"), F.xxhash64(sanitize_text()).alias("text_hash")
    )


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any in `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct to `rows` as columns. The struct is evaluated once per row."""
    struct_col = unique_column_name(rows, "findings")
    return _flatten_struct(rows.withColumn(struct_col, struct_expr), struct_col)


def join_fields(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `rows`, joining its `key` column to the `key` expression."""
    left_key, right_key, struct_col = (
        unique_column_name(rows, prefix) for prefix in ("left", "right", "facts")
    )
    packed_df = lookup_df.select(
        F.col("key").alias(right_key),
        F.struct(*lookup_df.drop("key").columns).alias(struct_col),
    )
    joined_df = rows.withColumn(left_key, key).join(
        packed_df, F.col(left_key) == F.col(right_key), how
    )
    return _flatten_struct(joined_df.drop(left_key, right_key), struct_col)


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back to truncate their lineage."""
    return distill(rows.sparkSession, lambda: rows)


def distill(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it stored.

    The upstream shuffle files are no longer needed either, so Spark is told to clean them up as soon
    as the result is written. Otherwise the output of every step in a job would accumulate on disk.
    """
    output_path = new_scratch_path(spark, "rows")
    with temporary_scratch():
        result_df = compute()
        with _shuffle_cleanup_enabled(spark):
            result_df.write.parquet(output_path)
    return spark.read.schema(result_df.schema).parquet(output_path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most `MAX_BROADCAST_KEYS` rows.

    A broadcast join avoids shuffling the document texts. Above the limit, the join shuffles them once.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only a caller that found it disabled resets it, so concurrent threads cannot leave it enabled.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)
