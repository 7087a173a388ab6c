"""Comment events: deduplicated, on-time comment rows.

A row is on time if it has a comment ID, content ID and event time, and was loaded at most 72 hours
after that time. On-time rows are deduplicated by comment key and event time, keeping the first loaded.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import MICROS_PER_HOUR, micros_between, shift_timestamp
from feedmart.functions.parsing import is_blank
from feedmart.incremental.changes import merge_earliest
from feedmart.models import staging
from feedmart.operators.frames import union_all
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    LINEAGE_COLUMNS,
    MAX_LATENESS_HOURS,
    RawTables,
    Source,
)
from feedmart.sources.warehouse import Table, Transaction
from feedmart.streaming.inbox import Inbox

EVENTS = Table("comment_events", [*staging.COMMENT_KEY, "comment_timestamp"])

# Add a second because Spark drops rows exactly on the watermark, and a lag of exactly 72 hours is on time.
_WATERMARK_DELAY = f"{MAX_LATENESS_HOURS} hours 1 second"


def is_on_time(event_time: Column | str) -> Column:
    """Check whether a row was loaded 0 to 72 hours after `event_time`; null if `event_time` is null."""
    return micros_between(event_time, "loaded_at").between(
        0, MAX_LATENESS_HOURS * MICROS_PER_HOUR
    )


def filter_on_time_comments(versions: DataFrame) -> DataFrame:
    """Return the typed comment rows that have a content ID and were loaded on time."""
    # `inline` blocks predicate pushdown, which would make each comparison parse the timestamp again.
    typed_df = versions.select(F.inline(F.array(F.struct(*versions.columns))))
    return typed_df.filter(F.isnotnull("content_id") & is_on_time("comment_timestamp"))


def get_rejected_comments(raw: RawTables) -> DataFrame:
    """Return the raw rows that `filter_on_time_comments` excludes, with all columns and a rejection `reason`."""

    def add_rejection_reason(source: Source) -> DataFrame:
        event_time = source.typed("comment_timestamp")
        reason = (
            F.when(
                is_blank(F.col("comment_id"))
                | is_blank(F.col("post_id"))
                | F.isnull(event_time),
                "incomplete",
            )
            .when(event_time > F.col("loaded_at"), "future_dated")
            .when(~is_on_time(event_time), "late")
        )
        return raw[source.name].withColumns(
            {"platform": F.lit(source.platform), "reason": reason}
        )

    return union_all(map(add_rejection_reason, COMMENT_SOURCES)).filter(
        F.isnotnull("reason")
    )


def min_on_time_timestamp(raw: RawTables) -> Column:
    """Return the earliest event time that an on-time row in `raw` can have."""
    load_times = union_all(df.select("loaded_at") for df in raw.values())
    min_load_micros = load_times.agg(F.unix_micros(F.min("loaded_at"))).first()[0]
    return shift_timestamp(
        F.timestamp_micros(F.lit(min_load_micros).cast("long")),
        -timedelta(hours=MAX_LATENESS_HOURS),
    )


def merge_events(transaction: Transaction, raw: RawTables, since: Column) -> DataFrame:
    """Merge new comment rows into the events table immediately and return the changes.

    Only stored events at or after `since`, the rows' `min_on_time_timestamp`, are checked for duplicates.
    """
    versions = staging.comment_versions(raw)
    comment_keys = versions.select(*staging.COMMENT_KEY)
    return merge_earliest(
        transaction,
        EVENTS,
        filter_on_time_comments(versions),
        among=F.col("comment_timestamp") >= since,
        keys=comment_keys,
    )


def stream_finalized_events(inbox: Inbox) -> DataFrame:
    """Return a stream that emits each event once no on-time row can change it.

    The state holds 72 hours of events. Each platform has its own watermark and Spark uses the
    minimum, so neither makes the other's rows late. Rejected rows never advance a watermark. A
    restart restores only the minimum, so it advances once both platforms or the load clock do.
    """
    clock = inbox.clock().withColumnRenamed("complete_before", "comment_timestamp")

    def read_with_watermark(source: Source) -> DataFrame:
        raw = {source.name: inbox.stream(source.name, source.schema, divisible=False)}
        comments = filter_on_time_comments(
            staging.platform_comment_versions(raw, source)
        )
        heartbeats = clock.withColumn("platform", F.lit(source.platform))
        return union_all([comments, heartbeats], fill_missing=True).withWatermark(
            "comment_timestamp", _WATERMARK_DELAY
        )

    # dropDuplicates would keep an arbitrary row of a micro-batch rather than the first loaded.
    first_loaded = F.min_by(
        F.struct("content_id", "sentiment"), F.struct(*LINEAGE_COLUMNS)
    )
    return (
        union_all(map(read_with_watermark, COMMENT_SOURCES))
        .groupBy(*EVENTS.key)
        .agg(first_loaded.alias("first"))
        .select("platform", "comment_timestamp", "first.*")
        .filter(F.isnotnull("content_id"))
    )
