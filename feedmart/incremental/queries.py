"""Incremental jobs that run over the load history of a data folder.

Merge jobs build tables from the loads before `cutoff`, then apply all later loads in a second commit.
Tables are written to the `output` warehouse, which defaults to a new one in the shared scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.analytics.accounts import find_inactive_accounts, renamed_accounts
from feedmart.incremental import append, backfill, drift, history, merge, retention
from feedmart.incremental.changes import with_merge_actions
from feedmart.models import layers, views
from feedmart.models.layers import Models, CachedModels, open_models
from feedmart.operators.frames import union_all
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.plans import build
from feedmart.sources.raw import (
    RawFolder,
    split_into_batches,
    split_loads,
    write_raw_tables,
    read_raw_tables,
)
from feedmart.sources.scratch import materialize, temporary_scratch
from feedmart.sources.tables import COMMENT_SOURCES, CONTENT_SOURCES, SOURCES
from feedmart.sources.warehouse import Table, Warehouse

CUTOFF = date(2026, 1, 1)
BACKFILL_MONTH = date(2025, 12, 1)
BAD_LOADS = Period(date(2026, 1, 1), date(2026, 1, 8))


def append_new_rows(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Append loads in batches, skipping duplicate rows, then replay the last batch and return counts per load."""
    warehouse = Warehouse(spark, output)
    raw = RawFolder(spark, folder)
    load_batches = split_into_batches(
        {source.name: raw[source.name] for source in SOURCES}, batches
    )
    for batch in [*load_batches, load_batches[-1]]:
        with warehouse.transaction() as transaction:
            append.append_loads(transaction, batch)
    return warehouse.read(append.FINISHED_LOADS.name)


def merge_content_performance(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Upsert newly loaded content and metrics into the content mart and return each row with its merge action."""
    warehouse = Warehouse(spark, output)
    initial_loads, new_loads = split_loads(
        RawFolder(spark, folder), CONTENT_SOURCES, cutoff
    )
    with warehouse.transaction() as transaction:
        build.build_content_mart(transaction, initial_loads)
    with warehouse.transaction() as transaction:
        changes_df = merge.merge_content(transaction, new_loads)
    return with_merge_actions(
        warehouse.snapshot(), layers.CONTENT_PERFORMANCE, changes_df
    )


def merge_comment_sentiment(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Upsert new, edited and re-scored comments into the comment mart and return each row with its merge action."""
    warehouse = Warehouse(spark, output)
    initial_loads, new_loads = split_loads(
        RawFolder(spark, folder), COMMENT_SOURCES, cutoff
    )
    with warehouse.transaction() as transaction:
        build.build_comment_mart(transaction, initial_loads)
    with warehouse.transaction() as transaction:
        changes_df = merge.merge_comments(transaction, new_loads)
    return with_merge_actions(
        warehouse.snapshot(), layers.COMMENT_SENTIMENT, changes_df
    )


def merge_content_with_sentiment(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Merge new loads into all three marts in one transaction and return each combined row with its merge action."""
    warehouse = Warehouse(spark, output)
    initial_loads, new_loads = split_loads(RawFolder(spark, folder), SOURCES, cutoff)
    with warehouse.transaction() as transaction:
        build.build_marts(transaction, initial_loads)
    with warehouse.transaction() as transaction:
        changes_df = merge.merge_marts(transaction, new_loads)
    return with_merge_actions(
        warehouse.snapshot(), layers.CONTENT_WITH_SENTIMENT, changes_df
    )


def refresh_sentiment_counts(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Update per-content sentiment counts from new loads, retracting old counts of relabelled or moved comments."""
    warehouse = Warehouse(spark, output)
    initial_loads, new_loads = split_loads(
        RawFolder(spark, folder), COMMENT_SOURCES, cutoff
    )
    with warehouse.transaction() as transaction:
        build.build_comment_mart(transaction, initial_loads)
        build.build_sentiment_counts(transaction)
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        merge.merge_sentiment_counts(transaction, new_loads)
    return merge.compare_counts(before, warehouse.snapshot())


def backfill_publish_month(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    month: date = BACKFILL_MONTH,
) -> DataFrame:
    """Backfill one publication month of the content mart with late-arriving data and compare all months."""
    warehouse = Warehouse(spark, output)
    raw = RawFolder(spark, folder)
    initial_loads, _ = split_loads(raw, CONTENT_SOURCES, cutoff)
    with warehouse.transaction() as transaction:
        transaction.replace(
            layers.CONTENT_PERFORMANCE, Models(initial_loads).content_performance
        )
    before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        backfill.backfill_month(transaction, raw, month)
    return backfill.compare_months(before, warehouse.snapshot())


def roll_back_loads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loads: Period = BAD_LOADS,
) -> DataFrame:
    """Roll back the loads in a date range and return the mart rows that changed."""
    warehouse = Warehouse(spark, output)
    before = build.load_and_build(warehouse, RawFolder(spark, folder))
    with warehouse.transaction() as transaction:
        affected_keys = retention.roll_back(transaction, loads)
    return retention.get_reverted_rows(before, warehouse.snapshot(), affected_keys)


def archive_superseded_rows(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Archive raw rows loaded before the cutoff that no model uses, and return row counts by month."""
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as transaction:
        write_raw_tables(transaction, RawFolder(spark, folder))
    with warehouse.transaction() as transaction:
        retention.archive_superseded(transaction, cutoff)
    return retention.archive_counts(warehouse.snapshot())


def erase_accounts(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Erase accounts with no posts since the cutoff, including all their aliases, and return row counts."""
    target_warehouse = Warehouse(spark, output)
    # Create the original warehouse inside this block so that its files are deleted on exit.
    with temporary_scratch():
        original = build.load_and_build(Warehouse(spark), RawFolder(spark, folder))
        aliases_df = materialize(renamed_accounts(read_raw_tables(original)))
        inactive_df = find_inactive_accounts(
            aliases_df, original.read(layers.CONTENT_PERFORMANCE.name), cutoff
        )
        with target_warehouse.transaction() as transaction:
            retention.copy_without_accounts(original, transaction, inactive_df)
            return transaction.replace(
                Table("erased_counts"), retention.erased_counts(original, transaction)
            )


def read_models_by_name(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Return totals from the twelve models' SQL views after a build, after new loads and after a rebuild."""
    warehouse = Warehouse(spark, output)
    initial_loads, new_loads = split_loads(RawFolder(spark, folder), SOURCES, cutoff)

    def compute_totals(phase: str) -> DataFrame:
        return materialize(
            views.model_totals(spark, warehouse.root.path).select(
                F.lit(phase).alias("phase"), "*"
            )
        )

    build.load_and_build(warehouse, initial_loads)
    after_build_df = compute_totals("built")
    with warehouse.transaction() as transaction:
        write_raw_tables(transaction, new_loads, append=True)
    after_load_df = compute_totals("loaded")
    with warehouse.transaction() as transaction:
        build.build_marts(transaction, read_raw_tables(transaction))
    return union_all([after_build_df, after_load_df, compute_totals("rebuilt")])


def restated_answers(
    spark: SparkSession,
    folder: str,
    period: Period = ANALYSIS_PERIOD,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return report results for the period up to the cutoff that were changed by later loads."""
    raw = RawFolder(spark, folder)
    initial_loads, _ = split_loads(raw, SOURCES, cutoff)
    report_period = Period(period.start, min(period.end, cutoff))
    return drift.restated_answers(
        CachedModels(initial_loads),
        open_models(spark, folder, CachedModels),
        report_period,
    )


def metric_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store every version of each content item's likes, reach and views with its validity interval."""
    return Warehouse(spark, output).replace(
        history.METRIC_HISTORY, history.metric_history(RawFolder(spark, folder))
    )


def early_reach(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compare reach as of 72 hours after publication with the latest reach."""
    history_df = history.metric_history(RawFolder(spark, folder))
    return history.early_reach(
        open_models(spark, folder).content_performance, history_df, period
    )


def metric_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find loads where a content item's likes, reach or views decreased, e.g. after a stale or truncated export."""
    return history.metric_regressions(history.metric_history(RawFolder(spark, folder)))
