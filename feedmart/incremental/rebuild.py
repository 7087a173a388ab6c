"""Rebuild the stored models after rows are deleted from the raw tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from feedmart.concurrency import map_concurrently, run_concurrently
from feedmart.models import harmonised, layers, marts, staging
from feedmart.operators.frames import union_all
from feedmart.operators.key_filter import KeyFilter
from feedmart.plans.build import build_marts
from feedmart.sources.raw import read_raw_tables
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import COMMENT_SOURCES, CONTENT_SOURCES, RawTables, Source
from feedmart.sources.warehouse import Snapshot, Table, Transaction

# Maps each ID column to the IDs whose rows may have changed. A missing entry means any row may have changed.
AffectedKeys = Mapping[str, KeyFilter]


def rebuild_without(
    before: Snapshot, target: Transaction, deleted_rows: RawTables
) -> AffectedKeys:
    """Rebuild the models in `target`, whose raw tables are those of `before` minus some or all of `deleted_rows`.

    The result matches a full build, but only affected comments and content are recomputed; all other rows
    are copied. Falls back to a full rebuild if the models in `before` are not an exact build of its raw tables.
    """
    raw = read_raw_tables(target)
    if not layers.is_exact_build(before):
        build_marts(target, raw)
        return {}

    def get_deleted_ids(sources: tuple[Source, ...]) -> list[DataFrame]:
        return [
            deleted_rows[source.name].select(source.typed(source.key).alias("id"))
            for source in sources
        ]

    def filter_raw(sources: tuple[Source, ...], ids: KeyFilter) -> RawTables:
        return {
            source.name: ids.matching(raw[source.name], source.typed(source.key))
            for source in sources
        }

    comment_ids = KeyFilter.of(union_all(get_deleted_ids(COMMENT_SOURCES))).stored()
    previous_df = comment_ids.matching(
        before.read(layers.COMMENT_SENTIMENT.name), "comment_id"
    )
    latest_df = materialize(
        staging.newest_comments(
            staging.comment_versions(filter_raw(COMMENT_SOURCES, comment_ids))
        )
    )
    parent_id_dfs = [
        df.select("content_id").toDF("id") for df in (previous_df, latest_df)
    ]
    content_ids = KeyFilter.of(
        union_all([*get_deleted_ids(CONTENT_SOURCES), *parent_id_dfs])
    ).stored()
    affected_keys = {"comment_id": comment_ids, "content_id": content_ids}

    def replace_affected_rows(table: Table, df: DataFrame) -> DataFrame:
        """Rewrite the table with its affected rows replaced by `df`, and return those rows as stored."""
        id_column = table.key[0]
        unaffected_df = affected_keys[id_column].others(
            before.read(table.name, with_hidden=True), id_column
        )
        return affected_keys[id_column].matching(
            target.replace(table, unaffected_df.unionByName(df)), id_column
        )

    def rebuild_staging_table(model: tuple[Table, Callable]) -> DataFrame:
        table, stage_fn = model
        return replace_affected_rows(
            table,
            staging.newest_content(stage_fn(filter_raw(CONTENT_SOURCES, content_ids))),
        )

    def rebuild_content() -> DataFrame:
        media_df, insights_df, posts_df = map_concurrently(
            target.spark, rebuild_staging_table, layers.STAGED_CONTENT
        )
        unified_df = harmonised.unify_content(
            harmonised.instagram_content_metrics(media_df, insights_df), posts_df
        )
        return replace_affected_rows(
            layers.CONTENT_PERFORMANCE, marts.content_performance(unified_df)
        )

    def rebuild_sentiment() -> DataFrame:
        replace_affected_rows(layers.COMMENT_SENTIMENT, latest_df)
        comments_df = content_ids.matching(
            target.read(layers.COMMENT_SENTIMENT.name), "content_id"
        )
        return replace_affected_rows(
            layers.SENTIMENT_COUNTS, marts.sentiment_counts(comments_df)
        )

    content_df, counts_df = run_concurrently(
        target.spark, rebuild_content, rebuild_sentiment
    )
    replace_affected_rows(
        layers.CONTENT_WITH_SENTIMENT,
        marts.content_with_sentiment(content_df, counts_df),
    )
    layers.record_exact_build(target)
    return affected_keys
