"""Append-only alerts computed from event-time windows finalized by the watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.sentiment import is_negative
from feedmart.sources.tables import COMMENT_SOURCES
from feedmart.sources.warehouse import Snapshot, Table, Transaction
from feedmart.streaming.events import stream_finalized_events
from feedmart.streaming.inbox import Inbox
from feedmart.streaming.job import StreamJob

ALERT_WINDOW_DURATION = "6 hours"
ALERT_SLIDE_DURATION = "1 hour"
ALERT_MIN_COMMENTS = 10

BURST_GAP = "30 minutes"
BURST_MIN_COMMENTS = 5


class _AppendingJob(StreamJob):
    sources = COMMENT_SOURCES

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(Table(self.name), batch_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


class NegativeAlerts(_AppendingJob):
    """Detects six-hour sliding windows with ten or more comments on a content item, at least half of them negative."""

    name = "negative_alerts"

    def stream(self, inbox: Inbox) -> DataFrame:
        comment_count = F.col("comments")
        negative_count = F.col("negative_comments")
        return (
            stream_finalized_events(inbox)
            .groupBy(
                "platform",
                "content_id",
                F.window(
                    "comment_timestamp", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION
                ),
            )
            .agg(
                F.count("*").alias("comments"),
                F.count_if(is_negative()).alias("negative_comments"),
            )
            .filter(
                (comment_count >= ALERT_MIN_COMMENTS)
                & (2 * negative_count >= comment_count)
            )
            .select(
                "platform",
                "content_id",
                F.col("window.start").alias("window_start"),
                comment_count,
                negative_count,
            )
        )


class CommentBursts(_AppendingJob):
    """Detects session windows with five or more comments on a content item and gaps of at most 30 minutes."""

    name = "comment_bursts"
    # Without this, all comments on a viral post would be shuffled to one task before sessions are merged.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def stream(self, inbox: Inbox) -> DataFrame:
        return (
            stream_finalized_events(inbox)
            .groupBy(
                "platform",
                "content_id",
                F.session_window("comment_timestamp", BURST_GAP),
            )
            .agg(
                F.min("comment_timestamp").alias("first_comment_at"),
                F.max("comment_timestamp").alias("last_comment_at"),
                F.count("*").alias("comments"),
                F.count_if(is_negative()).alias("negative_comments"),
            )
            .filter(F.col("comments") >= BURST_MIN_COMMENTS)
            .drop("session_window")
        )
