"""Merge newly loaded raw rows into the stored marts.

Only new rows are cast and only changed rows are written. Merges are idempotent and produce the
same result as a full build regardless of load order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.errors import StaleTablesError
from feedmart.functions.sentiment import sentiment_count_aggregates
from feedmart.incremental.changes import (
    increment_counts,
    upsert_changed_rows,
    merge_latest,
    to_signed_rows,
)
from feedmart.models import harmonised, layers, marts, staging
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import union_all
from feedmart.sources.tables import RawTables
from feedmart.sources.warehouse import Snapshot, Table, Transaction


def merge_content(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Merge media, insights and TikTok rows into the content mart and return its changes.

    Instagram media and insights are both persisted in staging tables, so insights can arrive before
    their media or be updated independently.
    """

    def merge_staging_table(model: tuple[Table, Callable]) -> DataFrame:
        table, get_versions = model
        return merge_latest(transaction, table, get_versions(raw))

    new_media, new_insights, new_posts = map_concurrently(
        transaction.spark, merge_staging_table, layers.STAGED_CONTENT
    )
    instagram_keys = _changed_content_keys(new_media, new_insights)
    media_df = transaction.lookup(layers.STAGED_MEDIA.name, instagram_keys)
    insights_df = transaction.candidates(layers.STAGED_INSIGHTS.name, instagram_keys)
    unified_df = harmonised.unify_content(
        harmonised.instagram_content_metrics(media_df, insights_df), new_posts
    )
    keys = _changed_content_keys(instagram_keys, new_posts)
    return upsert_changed_rows(
        transaction,
        layers.CONTENT_PERFORMANCE,
        marts.content_performance(unified_df),
        keys,
    )


def merge_comments(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Merge comment rows into the comment mart and return its changes."""
    versions_df = staging.comment_versions(raw)
    return merge_latest(
        transaction, layers.COMMENT_SENTIMENT, versions_df, staging.COMMENT_RECENCY
    )


def compute_count_deltas(comment_changes_df: DataFrame) -> DataFrame:
    """Aggregate comment changes into sentiment count deltas per content item."""
    return (
        to_signed_rows(comment_changes_df, [*CONTENT_KEY, "sentiment"])
        .filter(F.isnotnull("content_id"))
        .groupBy("platform", "content_id")
        .agg(*sentiment_count_aggregates("total_comments", weight=F.col("sign")))
    )


def merge_sentiment_counts(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Merge comment rows into the comment mart and sentiment counts, and return the counts for affected content."""
    return increment_counts(
        transaction,
        layers.SENTIMENT_COUNTS,
        compute_count_deltas(merge_comments(transaction, raw)),
    )


def merge_marts(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Merge rows from all five raw tables into all three marts and return the combined mart's changes.

    A merge only propagates changes, so it raises `StaleTablesError` if the marts are out of sync. They are
    marked current afterwards if `raw` includes every new load in the warehouse's own raw tables.
    """
    for table in layers.DOWNSTREAM_MODELS:
        if table.name in transaction and not transaction.is_current(table):
            raise StaleTablesError(
                f"a rebuild is due: {table.name} disagrees with the tables behind it"
            )
    current_tables = [
        table
        for table in layers.RAW_DERIVED_MODELS
        if _has_all_new_loads(transaction, table, raw)
    ]

    upstream_changes = map_concurrently(
        transaction.spark,
        lambda merge_fn: merge_fn(transaction, raw),
        [merge_content, merge_sentiment_counts],
    )
    keys = _changed_content_keys(*upstream_changes)
    changes_df = merge_combined(
        transaction, transaction.lookup(layers.CONTENT_PERFORMANCE.name, keys), keys
    )
    transaction.confirm(*current_tables, *layers.DOWNSTREAM_MODELS)
    return changes_df


def merge_combined(
    transaction: Transaction, content_df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Upsert the combined mart's rows for `content_df` and return the changes. `keys` is a cheap source of its keys."""
    combined_df = marts.content_with_sentiment(
        content_df, transaction.candidates(layers.SENTIMENT_COUNTS.name, keys)
    )
    return upsert_changed_rows(
        transaction, layers.CONTENT_WITH_SENTIMENT, combined_df, keys
    )


def compare_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each content item's comment counts alongside its total and negative counts from an earlier commit."""
    before_df = before.read(layers.SENTIMENT_COUNTS.name).select(
        *CONTENT_KEY,
        F.col("total_comments").alias("total_before"),
        F.col("negative_comments").alias("negative_before"),
    )
    return (
        after.read(layers.SENTIMENT_COUNTS.name)
        .join(before_df, CONTENT_KEY, "left")
        .select(
            "platform",
            "content_id",
            "total_before",
            "negative_before",
            *marts.COMMENT_COUNTS,
        )
        .fillna(0)
    )


def _has_all_new_loads(snapshot: Snapshot, table: Table, raw: RawTables) -> bool:
    if table.name in snapshot and snapshot.is_current(table):
        return True
    appended_rows = {
        source: snapshot.appended_since(table, source)
        for source in table.sources
        if source in snapshot
    }
    return all(
        df is not None
        and _distinct_load_times(df)
        .subtract(_distinct_load_times(raw[source]))
        .isEmpty()
        for source, df in appended_rows.items()
    )


def _distinct_load_times(df: DataFrame) -> DataFrame:
    return df.select("loaded_at").distinct()


def _changed_content_keys(*change_dfs: DataFrame) -> DataFrame:
    return union_all(df.select(*CONTENT_KEY) for df in change_dfs)
