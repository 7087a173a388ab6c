"""Backfill a single publication month of the content mart without rewriting other partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_month
from feedmart.functions.ratios import sum_or_zero
from feedmart.incremental.merge import merge_combined
from feedmart.models import harmonised, staging
from feedmart.models.layers import (
    CONTENT_PERFORMANCE,
    CONTENT_WITH_SENTIMENT,
    SENTIMENT_COUNTS,
    Models,
)
from feedmart.operators.frames import union_all
from feedmart.operators.joins import prefilter_by_keys
from feedmart.period import Period
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import CONTENT_SOURCES, RawTables
from feedmart.sources.warehouse import Snapshot, Transaction


def backfill_month(transaction: Transaction, raw: RawTables, month: date) -> None:
    """Overwrite the monthly partition that contains the date `month`.

    Content is deduplicated before filtering by month, since a newer export may change its publication date.
    In that case, the stale row remains in the old partition until that month is also backfilled.
    """
    period = Period.month_of(month)
    month_df = Models(
        _prefilter_raw_for_period(raw, period)
    ).content_performance.filter(period.contains("published_at"))
    has_combined = (
        CONTENT_WITH_SENTIMENT.name in transaction
        and SENTIMENT_COUNTS.name in transaction
    )
    is_combined_current = has_combined and transaction.is_current(
        CONTENT_WITH_SENTIMENT
    )
    stored_df = transaction.replace_month(CONTENT_PERFORMANCE, period.start, month_df)
    # Update the combined mart now: a later merge would treat these rows as unchanged and never propagate them.
    if is_combined_current:
        merge_combined(transaction, stored_df, stored_df)
        transaction.confirm(CONTENT_WITH_SENTIMENT)


def compare_months(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare content counts and engagement per platform and publication month between two commits."""
    snapshots = {"before": before, "after": after}
    content_df = union_all(
        snapshot.read(CONTENT_PERFORMANCE.name).withColumn("commit", F.lit(name))
        for name, snapshot in snapshots.items()
    )
    in_commit = {name: F.col("commit") == name for name in snapshots}
    engagement = F.col("engagement_total")
    return content_df.groupBy(
        "platform", utc_month("published_at").alias("publish_month")
    ).agg(
        *(F.count_if(in_commit[name]).alias(f"contents_{name}") for name in snapshots),
        *(
            sum_or_zero(F.when(in_commit[name], engagement)).alias(f"engagement_{name}")
            for name in snapshots
        ),
    )


def _prefilter_raw_for_period(raw: RawTables, period: Period) -> RawTables:
    """Keep at least all raw rows of content with any version published in the period, to avoid shuffling the rest."""
    versions_df = harmonised.publications(
        staging.media_versions(raw), staging.post_versions(raw)
    )
    content_ids_df = materialize(
        versions_df.filter(period.contains("published_at"))
        .select("content_id")
        .distinct()
    )
    return {
        source.name: prefilter_by_keys(
            raw[source.name].withColumn("content_id", source.typed(source.key)),
            content_ids_df,
            ["content_id"],
        )
        for source in CONTENT_SOURCES
    }
