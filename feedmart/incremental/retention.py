"""Data retention: roll back bad loads, archive superseded rows and erase inactive accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.errors import ConfigurationError
from feedmart.functions.dates import utc_midnight, utc_month
from feedmart.incremental.rebuild import AffectedKeys, rebuild_without
from feedmart.models import layers
from feedmart.models.staging import COMMENT_RECENCY
from feedmart.operators.frames import create_local_df, union_all
from feedmart.operators.key_filter import KeyFilter
from feedmart.operators.ranking import keep_latest
from feedmart.period import Period
from feedmart.plans.build import control_values
from feedmart.sources.raw import FINISHED_LOADS, read_raw_tables
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import (
    COMMENT_SOURCES,
    LINEAGE_COLUMNS,
    PLATFORMS,
    SOURCES,
    Source,
)
from feedmart.sources.warehouse import Snapshot, Table, Transaction

_ARCHIVED_BEFORE = "archived_before"


def roll_back(transaction: Transaction, loads: Period) -> AffectedKeys:
    """Delete the loads in a date range from the raw tables and rebuild the marts from the remaining rows.

    The loads are no longer marked as finished, so corrected rows can be appended afterwards.
    Returns the IDs whose mart rows may have changed.
    """
    if str(loads.start) < transaction.notes.get(_ARCHIVED_BEFORE, ""):
        raise ConfigurationError(
            "the rows that these loads replaced have been archived"
        )

    def delete_loads(name: str) -> None:
        transaction.replace(
            Table(name), transaction.read(name).filter(~loads.contains("loaded_at"))
        )

    table_names = [
        name
        for name in (*read_raw_tables(transaction), FINISHED_LOADS.name)
        if name in transaction
    ]
    before = transaction.snapshot()
    map_concurrently(transaction.spark, delete_loads, table_names)
    deleted_rows = {
        name: df.filter(loads.contains("loaded_at"))
        for name, df in read_raw_tables(before).items()
    }
    return rebuild_without(before, transaction, deleted_rows)


def get_reverted_rows(
    before: Snapshot, after: Snapshot, affected_keys: AffectedKeys | None = None
) -> DataFrame:
    """Return the mart rows 'deleted' or 'reverted' by a rollback, with their contribution to the control totals.

    Pass the `affected_keys` returned by `roll_back` to skip comparing rows that were copied unchanged.
    """

    def diff_mart(mart: Table) -> DataFrame:
        def read_mart(snapshot: Snapshot, side: str) -> DataFrame:
            control_value = F.coalesce(control_values()[mart.name], F.lit(0)).alias(
                f"control_{side}"
            )
            df = snapshot.read(mart.name)
            id_column = mart.key[0]
            if affected_keys and id_column in affected_keys:
                df = affected_keys[id_column].matching(df, id_column)
            return df.select(*mart.key, F.struct("*").alias(side), control_value)

        return (
            read_mart(before, "before")
            .join(read_mart(after, "after"), mart.key, "left")
            .filter(~F.col("before").eqNullSafe(F.col("after")))
            .select(
                F.lit(mart.name).alias("mart"),
                "platform",
                F.col(mart.key[0]).alias("record_id"),
                F.when(F.isnull("after"), "deleted")
                .otherwise("reverted")
                .alias("action"),
                "control_before",
                "control_after",
            )
        )

    return union_all(map(diff_mart, layers.MARTS))


def get_archive_table(source: Source) -> Table:
    """Return the table that stores a source's archived rows with all their columns."""
    return Table(f"archived_{source.name}")


def archive_superseded(transaction: Transaction, horizon: date) -> None:
    """Archive raw rows loaded before `horizon` (UTC), except the latest of them per key. Models are unaffected."""
    is_old = F.col("loaded_at") < utc_midnight(horizon)
    transaction.notes[_ARCHIVED_BEFORE] = max(
        str(horizon), transaction.notes.get(_ARCHIVED_BEFORE, "")
    )
    current = [
        table
        for table in layers.STORED_MODELS
        if table.name in transaction and transaction.is_current(table)
    ]

    def archive_source(source: Source) -> None:
        df = transaction.read(source.name)
        latest_df = materialize(_get_retained_lineage(source, df.filter(is_old)))
        transaction.append(
            get_archive_table(source),
            df.filter(is_old).join(latest_df, list(LINEAGE_COLUMNS), "anti"),
        )
        retained_df = df.filter(~is_old).unionByName(
            df.filter(is_old).join(latest_df, list(LINEAGE_COLUMNS), "semi")
        )
        transaction.replace(Table(source.name), retained_df)

    map_concurrently(transaction.spark, archive_source, SOURCES)
    transaction.confirm(*current)


def archive_counts(snapshot: Snapshot) -> DataFrame:
    """Count retained rows, and archived rows with and without a key, per raw table and load month."""
    df = union_all(
        snapshot.read(name).select(
            F.lit(source.name).alias("table_name"),
            utc_month("loaded_at").alias("load_month"),
            F.lit(name == source.name).alias("kept"),
            F.isnotnull(source.typed(source.key)).alias("keyed"),
        )
        for source in SOURCES
        for name in (source.name, get_archive_table(source).name)
    )
    is_retained = F.col("kept")
    has_key = F.col("keyed")
    return df.groupBy("table_name", "load_month").agg(
        F.count_if(is_retained).alias("kept_rows"),
        F.count_if(~is_retained & has_key).alias("superseded_rows"),
        F.count_if(~is_retained & ~has_key).alias("blank_key_rows"),
    )


def copy_without_accounts(
    original: Snapshot, target: Transaction, accounts_df: DataFrame
) -> None:
    """Fill a new warehouse with the raw tables and marts of another, less all of some `account_name`s.

    Gone are the contents that any raw row gives one of the names, their insights and comments, and
    every version of a comment that the mart assigns to them. Old commits keep their files, so only
    a new warehouse can be free of these rows. The original is to be retired once readers have moved.
    """
    if target.names():
        raise ConfigurationError(
            "erase into a new warehouse: the files of earlier commits are never removed"
        )
    layers.require_fresh(original, layers.COMMENT_SENTIMENT)
    raw, accounts_df = read_raw_tables(original), materialize(
        accounts_df.select(F.col("account_name").alias("erased"))
    )

    def get_content_ids(source: Source) -> DataFrame:
        matched_df = raw[source.name].join(
            accounts_df, source.typed(source.account_column) == F.col("erased"), "semi"
        )
        return materialize(
            matched_df.select(source.typed(source.key).alias("erased")).distinct()
        )

    content_ids_to_erase = {
        source.platform: get_content_ids(source)
        for source in SOURCES
        if source.account_column
    }

    def copy_source(source: Source) -> DataFrame:
        """Copy a raw table without its erased rows. Return the candidate rows, a superset of those erased."""
        content_ids_df = content_ids_to_erase[source.platform]
        exclusions = {source.parent_column or source.key: content_ids_df}
        if source.account_column:
            exclusions[source.account_column] = accounts_df
        if source in COMMENT_SOURCES:
            comments_df = original.read(layers.COMMENT_SENTIMENT.name).filter(
                F.col("platform") == source.platform
            )
            prefiltered_df = KeyFilter.of(content_ids_df).matching(
                comments_df, "content_id"
            )
            matched_df = prefiltered_df.join(
                content_ids_df, F.col("content_id") == F.col("erased"), "semi"
            )
            exclusions[source.key] = materialize(
                matched_df.select(F.col("comment_id").alias("erased"))
            )
        unaffected_df = raw[source.name]
        candidate_parts = []
        for column, values_df in exclusions.items():
            key_filter = KeyFilter.of(values_df)
            candidate_parts.append(
                key_filter.matching(unaffected_df, source.typed(column))
            )
            unaffected_df = key_filter.others(unaffected_df, source.typed(column))
        retained_df = candidates_df = materialize(union_all(candidate_parts))
        for column, values_df in exclusions.items():
            retained_df = retained_df.join(
                values_df, source.typed(column) == F.col("erased"), "anti"
            )
        target.replace(Table(source.name), unaffected_df.unionByName(retained_df))
        return candidates_df

    deletion_candidates = dict(
        zip(raw, map_concurrently(target.spark, copy_source, SOURCES))
    )
    # Copy the finished-loads log so that replaying an old load cannot reinsert the erased rows.
    if FINISHED_LOADS.name in original:
        target.replace(FINISHED_LOADS, original.read(FINISHED_LOADS.name))
    rebuild_without(original, target, deletion_candidates)


def erased_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare row counts between two warehouses for each raw table and mart, per supported platform."""
    platforms = {source.name: [source.platform] for source in SOURCES} | {
        m.name: PLATFORMS for m in layers.MARTS
    }
    snapshots = {"rows_before": before, "rows_after": after}
    df = union_all(
        snapshot.read(name).select(
            F.lit(name).alias("table_name"),
            (F.col("platform") if len(supported) > 1 else F.lit(supported[0])).alias(
                "platform"
            ),
            F.lit(side).alias("side"),
        )
        for side, snapshot in snapshots.items()
        for name, supported in platforms.items()
    )
    expected_groups = [
        (name, platform, None)
        for name, supported in platforms.items()
        for platform in supported
    ]
    return (
        df.unionByName(
            create_local_df(
                after.spark,
                expected_groups,
                "table_name string, platform string, side string",
            )
        )
        .groupBy("table_name", "platform")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in snapshots))
        .withColumn("erased_rows", F.col("rows_before") - F.col("rows_after"))
    )


def _get_retained_lineage(source: Source, df: DataFrame) -> DataFrame:
    """Return the lineage columns of the row that staging deduplication retains for each key."""
    order_by = COMMENT_RECENCY if source in COMMENT_SOURCES else LINEAGE_COLUMNS
    typed_df = df.withColumns(
        {
            name: source.typed(name)
            for name in (source.key, *order_by)
            if name in source.columns
        }
    )
    return keep_latest(
        typed_df.filter(F.isnotnull(source.key)), [source.key], order_by
    ).select(*LINEAGE_COLUMNS)
