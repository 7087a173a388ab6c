"""Streaming comment event counts, published immediately and updated as more on-time rows arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import run_concurrently
from feedmart.functions.dates import shift_timestamp, utc_hour_start
from feedmart.functions.sentiment import is_negative, sentiment_count_aggregates
from feedmart.incremental.changes import (
    increment_counts,
    merge_earliest,
    to_signed_rows,
)
from feedmart.models import staging
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import union_all
from feedmart.operators.joins import salted_join
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    LINEAGE_COLUMNS,
    MEDIA,
    POSTS,
    RawTables,
)
from feedmart.sources.warehouse import Snapshot, Table, Transaction
from feedmart.streaming import events
from feedmart.streaming.job import RawStreamJob

HOURLY_SENTIMENT = Table("hourly_sentiment", ["hour_start", "platform"])
REJECTED_COMMENTS = Table("untimely_comments")

ANNOUNCED_CONTENT = Table("announced_content", CONTENT_KEY)
EARLY_COMMENTS = Table("early_comments", CONTENT_KEY)
EARLY_COMMENT_WINDOW = timedelta(hours=24)


class HourlySentiment(RawStreamJob):
    """Counts events by sentiment per platform and event-time hour, and quarantines rejected rows."""

    name = "hourly_sentiment"
    sources = COMMENT_SOURCES

    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        changes, _ = run_concurrently(
            transaction.spark,
            lambda: events.merge_events(
                transaction, raw, events.min_on_time_timestamp(raw)
            ),
            lambda: transaction.append(
                REJECTED_COMMENTS, events.get_rejected_comments(raw)
            ),
        )
        by_hour = to_signed_rows(changes).groupBy(
            "platform", utc_hour_start("comment_timestamp").alias("hour_start")
        )
        increment_counts(
            transaction,
            HOURLY_SENTIMENT,
            by_hour.agg(*sentiment_count_aggregates("comments", F.col("sign"))),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(HOURLY_SENTIMENT.name)


class EarlyComments(RawStreamJob):
    """Reports comment metrics for the first 24 hours after each content item is published.

    An item is registered from its first on-time row, which may arrive before or after its comments.
    They are matched with a salted batch join, since a stream-stream join skews a viral post into one partition.
    """

    name = "early_comments"
    sources = (MEDIA, POSTS, *COMMENT_SOURCES)

    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        since = events.min_on_time_timestamp(raw)
        changes = run_concurrently(
            transaction.spark,
            lambda: merge_earliest(
                transaction, ANNOUNCED_CONTENT, _extract_announcements(raw)
            ),
            lambda: events.merge_events(transaction, raw, since),
        )
        # For content older than the cutoff, the early comment window closed before any on-time event in this batch.
        cutoff = shift_timestamp(since, -EARLY_COMMENT_WINDOW)
        affected_keys = materialize(
            union_all(
                to_signed_rows(df, CONTENT_KEY).drop("sign") for df in changes
            ).distinct()
        )
        content = transaction.lookup(ANNOUNCED_CONTENT.name, affected_keys).filter(
            F.col("published_at") >= cutoff
        )
        is_recent = F.col("comment_timestamp") >= cutoff
        recent_events = transaction.read(events.EVENTS.name, among=is_recent)
        census = transaction.read_with_superseded(events.EVENTS.name, is_recent)
        transaction.upsert(
            EARLY_COMMENTS,
            _count_early_comments(
                materialize(content.drop(*LINEAGE_COLUMNS)), recent_events, census
            ),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(EARLY_COMMENTS.name)


def _extract_announcements(raw: RawTables) -> DataFrame:
    return union_all(
        df.select(
            "platform", "content_id", "account_name", "published_at", *LINEAGE_COLUMNS
        )
        for df in (staging.media_versions(raw), staging.post_versions(raw))
    ).filter(events.is_on_time("published_at"))


def _count_early_comments(
    content: DataFrame, comment_events: DataFrame, census: DataFrame
) -> DataFrame:
    event_time = F.col("comment_timestamp")
    counts = (
        salted_join(
            comment_events,
            content,
            CONTENT_KEY,
            spread_by=["comment_id"],
            census=census,
        )
        .filter(
            (event_time >= F.col("published_at"))
            & (event_time < shift_timestamp("published_at", EARLY_COMMENT_WINDOW))
        )
        .groupBy(*CONTENT_KEY)
        .agg(
            F.count("*").alias("comments"),
            F.count_if(is_negative()).alias("negative_comments"),
            F.min(event_time).alias("first_comment_at"),
        )
    )
    return content.join(counts, ["platform", "content_id"], "left").fillna(0)
