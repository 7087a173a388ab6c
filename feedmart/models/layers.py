"""Named accessors for all models, either derived from raw tables or read from a built warehouse."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import StaleTablesError
from feedmart.models import harmonised, marts, staging
from feedmart.models.staging import COMMENT_KEY, CONTENT_KEY
from feedmart.operators.key_filter import KeyFilter
from feedmart.period import Period
from feedmart.session import is_force_enabled
from feedmart.sources.raw import RawFolder
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    INSIGHTS,
    LINEAGE_COLUMNS,
    MEDIA,
    POSTS,
    SOURCES,
    RawTables,
)
from feedmart.sources.warehouse import Snapshot, Table, Transaction

# Stored rows keep their lineage columns so that later merges can distinguish newer rows from stale ones.
STAGED_MEDIA = Table(
    "staged_instagram_media",
    ["content_id"],
    hidden=LINEAGE_COLUMNS,
    sources=[MEDIA.name],
)
STAGED_INSIGHTS = Table(
    "staged_instagram_insights",
    ["content_id"],
    hidden=LINEAGE_COLUMNS,
    sources=[INSIGHTS.name],
)
STAGED_POSTS = Table(
    "staged_tiktok_posts", ["content_id"], hidden=LINEAGE_COLUMNS, sources=[POSTS.name]
)
COMMENT_SENTIMENT = Table(
    "comment_sentiment",
    COMMENT_KEY,
    hidden=LINEAGE_COLUMNS,
    sources=[s.name for s in COMMENT_SOURCES],
)
RAW_DERIVED_MODELS = (STAGED_MEDIA, STAGED_INSIGHTS, STAGED_POSTS, COMMENT_SENTIMENT)

CONTENT_PERFORMANCE = Table(
    "content_performance",
    CONTENT_KEY,
    by_month_of="published_at",
    sources=[STAGED_MEDIA.name, STAGED_INSIGHTS.name, STAGED_POSTS.name],
)
SENTIMENT_COUNTS = Table(
    "sentiment_counts", CONTENT_KEY, sources=[COMMENT_SENTIMENT.name]
)
CONTENT_WITH_SENTIMENT = Table(
    "content_with_sentiment",
    CONTENT_KEY,
    sources=[CONTENT_PERFORMANCE.name, SENTIMENT_COUNTS.name],
)
DOWNSTREAM_MODELS = (CONTENT_PERFORMANCE, SENTIMENT_COUNTS, CONTENT_WITH_SENTIMENT)

# In dependency order: each table comes after its sources.
STORED_MODELS = RAW_DERIVED_MODELS + DOWNSTREAM_MODELS
MARTS = (CONTENT_PERFORMANCE, COMMENT_SENTIMENT, CONTENT_WITH_SENTIMENT)

STAGED_CONTENT = (
    (STAGED_MEDIA, staging.media_versions),
    (STAGED_INSIGHTS, staging.insight_versions),
    (STAGED_POSTS, staging.post_versions),
)

_EXACT_BUILD_KEY = "exact_build"


class Models:
    """Models defined as lazy views over raw tables. A query reads only the tables and columns it uses."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def media(self) -> DataFrame:
        return staging.newest_content(staging.media_versions(self.raw)).drop(
            *LINEAGE_COLUMNS
        )

    @cached_property
    def insights(self) -> DataFrame:
        return staging.newest_content(staging.insight_versions(self.raw)).drop(
            *LINEAGE_COLUMNS
        )

    @cached_property
    def posts(self) -> DataFrame:
        return staging.newest_content(staging.post_versions(self.raw)).drop(
            *LINEAGE_COLUMNS
        )

    @cached_property
    def publications(self) -> DataFrame:
        return harmonised.publications(self.media, self.posts)

    @cached_property
    def instagram_metrics(self) -> DataFrame:
        return harmonised.instagram_content_metrics(self.media, self.insights)

    @cached_property
    def unified_content(self) -> DataFrame:
        return harmonised.unify_content(self.instagram_metrics, self.posts)

    @cached_property
    def content_performance(self) -> DataFrame:
        return marts.content_performance(self.unified_content)

    @cached_property
    def comment_versions(self) -> DataFrame:
        """The comment mart's rows, possibly including superseded versions. Reading them requires no shuffle."""
        return staging.comment_versions(self.raw)

    @cached_property
    def comment_sentiment(self) -> DataFrame:
        return staging.newest_comments(self.comment_versions).drop(*LINEAGE_COLUMNS)

    @cached_property
    def sentiment_counts(self) -> DataFrame:
        return marts.sentiment_counts(self.comment_sentiment)

    @cached_property
    def content_with_sentiment(self) -> DataFrame:
        return marts.content_with_sentiment(
            self.content_performance, self.sentiment_counts
        )

    def content_of(self, period: Period) -> DataFrame:
        """Return the content mart rows published within `period`."""
        return self.content_performance.filter(period.contains("published_at"))


class CachedModels(Models):
    """Models that materialize marts to scratch storage on first use, for queries that read them repeatedly."""

    @cached_property
    def content_performance(self) -> DataFrame:
        return materialize(super().content_performance)

    @cached_property
    def comment_sentiment(self) -> DataFrame:
        return materialize(super().comment_sentiment)


def _stored_model_property(table: Table) -> cached_property:
    return cached_property(lambda models: models.read(table))


class StoredModels(Models):
    """Models read from the tables written by a build. The cross-platform layer remains a view."""

    def __init__(self, snapshot: Snapshot):
        super().__init__(raw={})
        self.snapshot = snapshot

    media = _stored_model_property(STAGED_MEDIA)
    insights = _stored_model_property(STAGED_INSIGHTS)
    posts = _stored_model_property(STAGED_POSTS)
    content_performance = _stored_model_property(CONTENT_PERFORMANCE)
    comment_sentiment = _stored_model_property(COMMENT_SENTIMENT)
    comment_versions = _stored_model_property(COMMENT_SENTIMENT)
    content_with_sentiment = _stored_model_property(CONTENT_WITH_SENTIMENT)

    @cached_property
    def publications(self) -> DataFrame:
        return self.content_performance.select(*harmonised.PUBLICATION_COLUMNS)

    @cached_property
    def sentiment_counts(self) -> DataFrame:
        # A merge leaves a zero-count row when all of a content item's comments are reassigned.
        return self.read(SENTIMENT_COUNTS).filter("total_comments > 0")

    def content_of(self, period: Period) -> DataFrame:
        return self.read(CONTENT_PERFORMANCE, period).filter(
            period.contains("published_at")
        )

    def read(self, table: Table, months: Period | None = None) -> DataFrame:
        """Read one of the `STORED_MODELS` from the snapshot."""
        return self.snapshot.read(table.name, months=months)


class FreshModels(StoredModels):
    """Stored models with a freshness check: stale staging models are recomputed from raw, and stale marts raise."""

    def __init__(self, raw: RawFolder):
        super().__init__(raw.snapshot)
        self.raw = raw

    def read(self, table: Table, months: Period | None = None) -> DataFrame:
        for staged_table, stage_versions in STAGED_CONTENT:
            if table is staged_table and table.name in find_stale_models(self.snapshot):
                return staging.newest_content(stage_versions(self.raw)).drop(
                    *LINEAGE_COLUMNS
                )
        require_fresh(self.snapshot, table)
        return super().read(table, months)


class IncrementalModels(Models):
    """Models that parse only the rows appended to a warehouse's raw tables. Requires `is_append_only_since_build`."""

    def __init__(self, raw: RawFolder):
        super().__init__(raw)
        self.snapshot = raw.snapshot

    @cached_property
    def media(self) -> DataFrame:
        return self._extended(
            STAGED_MEDIA, staging.media_versions, staging.newest_content
        )

    @cached_property
    def insights(self) -> DataFrame:
        return self._extended(
            STAGED_INSIGHTS, staging.insight_versions, staging.newest_content
        )

    @cached_property
    def posts(self) -> DataFrame:
        return self._extended(
            STAGED_POSTS, staging.post_versions, staging.newest_content
        )

    @cached_property
    def comment_sentiment(self) -> DataFrame:
        return self._extended(
            COMMENT_SENTIMENT, staging.comment_versions, staging.newest_comments
        )

    def _extended(
        self, table: Table, stage_versions: Callable, deduplicate: Callable
    ) -> DataFrame:
        """Merge stored and appended rows, deduplicating only the ids that may occur in the appended rows."""
        if self.snapshot.is_current(table):
            return self.snapshot.read(table.name)
        stored = self.snapshot.read(table.name, with_hidden=True)
        id_column = table.key[0]
        appended = stage_versions(
            {
                source: self.snapshot.appended_since(table, source)
                for source in table.sources
            }
        )
        key_filter = KeyFilter.of(appended.select(id_column))
        merged = deduplicate(
            key_filter.matching(stored, id_column).unionByName(appended)
        )
        return (
            key_filter.others(stored, id_column)
            .unionByName(merged)
            .drop(*LINEAGE_COLUMNS)
        )


def find_stale_models(snapshot: Snapshot) -> list[str]:
    """Return the names of stored models whose direct or transitive sources have changed since they were built."""
    stale_models: list[str] = []
    for table in STORED_MODELS:
        if table.name in snapshot and (
            not snapshot.is_current(table) or set(table.sources) & set(stale_models)
        ):
            stale_models.append(table.name)
    return stale_models


def record_exact_build(transaction: Transaction) -> None:
    """Record that the stored models exactly match a full build from the stored raw tables."""
    transaction.notes[_EXACT_BUILD_KEY] = _get_table_versions(transaction)


def is_exact_build(snapshot: Snapshot) -> bool:
    """Return whether all raw tables and models are unchanged since `record_exact_build`.

    This is stricter than being current: current models may also contain rows built or merged from another folder.
    """
    return snapshot.notes.get(_EXACT_BUILD_KEY) == _get_table_versions(snapshot)


def is_append_only_since_build(snapshot: Snapshot) -> bool:
    """Return whether the only changes since `record_exact_build`, if any, are appends to the raw tables."""
    build_versions = snapshot.notes.get(_EXACT_BUILD_KEY)
    current_versions = _get_table_versions(snapshot)
    return (
        build_versions is not None
        and all(
            current_versions[table.name] == build_versions[table.name]
            for table in STORED_MODELS
        )
        and all(
            source.name in snapshot
            and current_versions[source.name][0] == build_versions[source.name][0]
            for source in SOURCES
        )
    )


def require_fresh(snapshot: Snapshot, *tables: Table) -> None:
    """Raise `StaleTablesError` if any of the tables is stale, unless force is enabled for the session."""
    stale_tables = [
        table.name for table in tables if table.name in find_stale_models(snapshot)
    ]
    if stale_tables and not is_force_enabled(snapshot.spark):
        raise StaleTablesError(
            f"a rebuild is due: the tables behind {', '.join(stale_tables)} have changed"
        )


def open_models(
    spark: SparkSession, folder: str, fallback_cls: type[Models] = Models
) -> Models:
    """Return the stored models if `folder` has built marts, otherwise derive them from raw with `fallback_cls`."""
    raw = RawFolder(spark, folder)
    is_built = all(table.name in raw.snapshot for table in (SENTIMENT_COUNTS, *MARTS))
    return FreshModels(raw) if is_built else fallback_cls(raw)


def _get_table_versions(snapshot: Snapshot) -> dict[str, list | None]:
    return {
        table.name: snapshot.version(table.name) for table in (*SOURCES, *STORED_MODELS)
    }
