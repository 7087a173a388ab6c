"""Staging: clean and cast each export, then deduplicate by key.

The `*_versions` functions cast every raw row that has a key and keep its lineage columns. The
`newest_*` functions keep the latest row as is: its nulls are never filled from older versions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parsing import ColumnKind, is_blank
from feedmart.operators.frames import union_all
from feedmart.operators.ranking import keep_latest
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    INSIGHTS,
    LINEAGE_COLUMNS,
    MEDIA,
    POSTS,
    RawTables,
    Source,
)

# The id comes first in each key because Spark sorts start by comparing a prefix of the first column.
CONTENT_KEY = ["content_id", "platform"]
COMMENT_KEY = ["comment_id", "platform"]

# Order comment versions by comment timestamp, breaking ties by load order.
COMMENT_RECENCY = ("comment_timestamp", *LINEAGE_COLUMNS)

INSIGHT_COUNTERS = INSIGHTS.columns_of(ColumnKind.COUNT)
TIKTOK_FORMAT = "VIDEO"


def media_versions(raw: RawTables) -> DataFrame:
    """Return every exported version of each Instagram post, reel or story."""
    return _stage_versions(
        raw,
        MEDIA,
        content_id=MEDIA.typed("id"),
        account_name=MEDIA.typed("username"),
        published_at=MEDIA.typed("timestamp"),
        content_source=F.lower(MEDIA.typed("content_source")),
        media_type=F.upper(MEDIA.typed("media_type")),
        content_format=F.upper(MEDIA.typed("media_product_type")),
        **{
            name: MEDIA.typed(name)
            for name in MEDIA.columns_of(ColumnKind.COUNT, ColumnKind.FLAG)
        },
    )


def insight_versions(raw: RawTables) -> DataFrame:
    """Return every exported metrics snapshot for each Instagram content item."""
    return _stage_versions(
        raw,
        INSIGHTS,
        content_id=INSIGHTS.typed("id"),
        content_source=F.lower(INSIGHTS.typed("content_source")),
        **{name: INSIGHTS.typed(name) for name in INSIGHT_COUNTERS},
    )


def post_versions(raw: RawTables) -> DataFrame:
    """Return every exported snapshot of each TikTok video and its metrics."""
    return _stage_versions(
        raw,
        POSTS,
        content_id=POSTS.typed("item_id"),
        account_name=POSTS.typed("business_username"),
        published_at=POSTS.typed("create_time"),
        content_format=F.lit(TIKTOK_FORMAT),
        **{
            name: POSTS.typed(name)
            for name in POSTS.columns_of(ColumnKind.COUNT, ColumnKind.NUMBER)
        },
    )


def platform_comment_versions(raw: RawTables, source: Source) -> DataFrame:
    """Return every exported version of one platform's comments. `platform` comes from `source`, not the row."""
    return _stage_versions(
        raw,
        source,
        content_id=source.typed("post_id"),
        comment_id=source.typed("comment_id"),
        comment_timestamp=source.typed("comment_timestamp"),
        sentiment=F.lower(source.typed("predicted_sentiment")),
        confidence_sentiment=source.typed("confidence_sentiment"),
    )


def comment_versions(raw: RawTables) -> DataFrame:
    """Return every exported comment version from both platforms."""
    return union_all(
        platform_comment_versions(raw, source) for source in COMMENT_SOURCES
    )


def newest_content(versions: DataFrame) -> DataFrame:
    """Deduplicate a single export by content id, keeping the most recently loaded version."""
    return keep_latest(versions, ["content_id"], LINEAGE_COLUMNS)


def newest_comments(versions: DataFrame) -> DataFrame:
    """Deduplicate comments, keeping the latest by comment timestamp and then by load order."""
    return keep_latest(versions, COMMENT_KEY, COMMENT_RECENCY)


def _stage_versions(raw: RawTables, source: Source, **columns: Column) -> DataFrame:
    df = raw[source.name]
    source.require_columns(df)
    return df.filter(~is_blank(F.col(source.key))).select(
        F.lit(source.platform).alias("platform"),
        *(expr.alias(name) for name, expr in columns.items()),
        *LINEAGE_COLUMNS,
    )
