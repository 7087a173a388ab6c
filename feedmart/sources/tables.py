"""Schemas, keys and relationships of the five source exports."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedmart.errors import MissingColumnsError
from feedmart.functions.parsing import ColumnKind

INSTAGRAM = "instagram"
TIKTOK = "tiktok"
PLATFORMS = (INSTAGRAM, TIKTOK)

# Metadata columns the loader adds to every raw row. Sorting by them in this order gives the ingestion order.
LINEAGE_COLUMNS = ("loaded_at", "row_id")

# A row is late if it is loaded more than this many hours after its event time.
MAX_LATENESS_HOURS = 72

RawTables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class Source:
    """A source export, loaded as string columns into a raw table of the same name."""

    name: str
    platform: str
    columns: Mapping[str, ColumnKind]
    key: str
    required: tuple[str, ...]
    time_column: str | None = None
    account_column: str | None = None
    parent: "Source | None" = None
    parent_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the raw table."""
        lineage_fields = [
            StructField("row_id", LongType()),
            StructField("loaded_at", TimestampType()),
        ]
        return StructType(
            lineage_fields + [StructField(name, StringType()) for name in self.columns]
        )

    @property
    def id_columns(self) -> tuple[str, ...]:
        """The primary key, plus the foreign key to the parent if that is a separate column."""
        return (
            (self.key,)
            if self.parent_column in (None, self.key)
            else (self.key, self.parent_column)
        )

    @cache
    def typed(self, column: str) -> Column:
        """Parse a source column according to its kind. Cached because every micro-batch needs the same expression."""
        return self.columns[column].parse(F.col(column))

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        """Return the source columns of the given kinds, in export order."""
        return [name for name, kind in self.columns.items() if kind in kinds]

    def require_columns(self, raw_df: DataFrame) -> None:
        """Raise `MissingColumnsError` listing any columns missing from the raw table."""
        missing_columns = sorted(set(self.schema.names) - set(raw_df.columns))
        if missing_columns:
            raise MissingColumnsError(
                f"raw table {self.name} lacks columns: {', '.join(missing_columns)}"
            )


MEDIA = Source(
    name="instagram_media",
    platform=INSTAGRAM,
    columns={
        "content_source": ColumnKind.TEXT,
        "id": ColumnKind.TEXT,
        "username": ColumnKind.TEXT,
        "timestamp": ColumnKind.TIME,
        "like_count": ColumnKind.COUNT,
        "media_type": ColumnKind.TEXT,
        "comments_count": ColumnKind.COUNT,
        "is_comment_enabled": ColumnKind.FLAG,
        "media_product_type": ColumnKind.TEXT,
    },
    key="id",
    required=("id", "username", "timestamp"),
    time_column="timestamp",
    account_column="username",
)

INSIGHTS = Source(
    name="instagram_media_insights",
    platform=INSTAGRAM,
    columns={
        "content_source": ColumnKind.TEXT,
        "id": ColumnKind.TEXT,
        "likes": ColumnKind.COUNT,
        "reach": ColumnKind.COUNT,
        "saved": ColumnKind.COUNT,
        "views": ColumnKind.COUNT,
        "shares": ColumnKind.COUNT,
        "follows": ColumnKind.COUNT,
        "comments": ColumnKind.COUNT,
        "replies": ColumnKind.COUNT,
        "profile_visits": ColumnKind.COUNT,
        "total_interactions": ColumnKind.COUNT,
    },
    key="id",
    required=("id", "reach", "views"),
    parent=MEDIA,
    parent_column="id",
)

POSTS = Source(
    name="tiktok_posts",
    platform=TIKTOK,
    columns={
        "item_id": ColumnKind.TEXT,
        "create_time": ColumnKind.EPOCH,
        "business_username": ColumnKind.TEXT,
        "likes": ColumnKind.COUNT,
        "comments": ColumnKind.COUNT,
        "shares": ColumnKind.COUNT,
        "video_views": ColumnKind.COUNT,
        "reach": ColumnKind.COUNT,
        "favorites": ColumnKind.COUNT,
        "profile_views": ColumnKind.COUNT,
        "new_followers": ColumnKind.COUNT,
        "total_time_watched": ColumnKind.COUNT,
        "average_time_watched": ColumnKind.NUMBER,
        "full_video_watched_rate": ColumnKind.NUMBER,
        "video_duration": ColumnKind.NUMBER,
        "app_download_clicks": ColumnKind.COUNT,
        "lead_submissions": ColumnKind.COUNT,
        "phone_number_clicks": ColumnKind.COUNT,
        "website_clicks": ColumnKind.COUNT,
    },
    key="item_id",
    required=("item_id", "create_time", "business_username"),
    time_column="create_time",
    account_column="business_username",
)


def _build_comment_source(parent: Source) -> Source:
    return Source(
        name=f"{parent.platform}_comments",
        platform=parent.platform,
        columns={
            "social_media": ColumnKind.TEXT,
            "post_id": ColumnKind.TEXT,
            "comment_id": ColumnKind.TEXT,
            "comment_timestamp": ColumnKind.TIME,
            "predicted_sentiment": ColumnKind.TEXT,
            "confidence_sentiment": ColumnKind.NUMBER,
        },
        key="comment_id",
        required=("post_id", "comment_id", "predicted_sentiment"),
        time_column="comment_timestamp",
        parent=parent,
        parent_column="post_id",
    )


INSTAGRAM_COMMENTS = _build_comment_source(MEDIA)
TIKTOK_COMMENTS = _build_comment_source(POSTS)

CONTENT_SOURCES = (MEDIA, INSIGHTS, POSTS)
COMMENT_SOURCES = (INSTAGRAM_COMMENTS, TIKTOK_COMMENTS)
SOURCES = CONTENT_SOURCES + COMMENT_SOURCES
DATED_SOURCES = tuple(source for source in SOURCES if source.time_column)
CHILD_SOURCES = tuple(source for source in SOURCES if source.parent)
