"""Append whole loads to the stored raw tables, skipping duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.operators.frames import union_all
from feedmart.operators.joins import prefilter_by_keys, salted_join
from feedmart.operators.ranking import first_per_group
from feedmart.sources.raw import FINISHED_LOADS
from feedmart.sources.tables import LINEAGE_COLUMNS, SOURCES, RawTables, Source
from feedmart.sources.warehouse import Snapshot, Table, Transaction


def append_loads(transaction: Transaction, loads: RawTables) -> DataFrame:
    """Append new rows from pending loads and mark those loads as finished.

    Returns the received, appended and duplicate row counts per load. The rows and the load log are
    committed atomically, so the append is idempotent.
    """
    pending = {
        source: _filter_pending_loads(transaction, source, loads[source.name])
        for source in SOURCES
    }
    if (
        FINISHED_LOADS.name in transaction
        and union_all(df.select() for df in pending.values()).isEmpty()
    ):
        return transaction.read(FINISHED_LOADS.name).filter(F.lit(False))
    load_counts = map_concurrently(
        transaction.spark, lambda item: _append(transaction, *item), pending.items()
    )
    return transaction.append(FINISHED_LOADS, union_all(load_counts))


def _filter_pending_loads(
    snapshot: Snapshot, source: Source, df: DataFrame
) -> DataFrame:
    source.require_columns(df)
    if FINISHED_LOADS.name not in snapshot:
        return df
    finished_df = (
        snapshot.read(FINISHED_LOADS.name)
        .filter(F.col("table_name") == source.name)
        .select("loaded_at")
    )
    # Salt to avoid skew: all rows of a load share one join key, so a plain shuffle would send them to one task.
    if snapshot.is_large(FINISHED_LOADS.name):
        return salted_join(df, finished_df, ["loaded_at"], ["row_id"], "left_anti")
    return df.join(F.broadcast(finished_df), "loaded_at", "left_anti").select(
        *df.columns
    )


def _append(
    transaction: Transaction, source: Source, received_df: DataFrame
) -> DataFrame:
    appended_df = transaction.append(
        Table(source.name), _deduplicate_new_rows(transaction, source, received_df)
    )
    dfs_by_side = {"received": received_df, "appended": appended_df}
    return (
        union_all(
            df.select("loaded_at", F.lit(side).alias("side"))
            for side, df in dfs_by_side.items()
        )
        .groupBy(F.lit(source.name).alias("table_name"), "loaded_at")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in dfs_by_side))
        .withColumn("duplicates", F.col("received") - F.col("appended"))
    )


def _deduplicate_new_rows(
    snapshot: Snapshot, source: Source, received_df: DataFrame
) -> DataFrame:
    """Return the first occurrence of each row not already stored, sorted by key within each partition."""
    # Serializing to JSON distinguishes nulls from empty strings.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*source.columns)), 256)).alias("digest")
    deduped_df = first_per_group(
        received_df.select("*", digest), ["digest"], LINEAGE_COLUMNS
    )
    if source.name in snapshot:
        stored_df = snapshot.read(source.name)
        # Duplicate rows share a key, so only stored rows matching an incoming key are read and hashed.
        if snapshot.is_large(source.name):
            stored_df = prefilter_by_keys(stored_df, received_df, [source.key])
        deduped_df = deduped_df.join(stored_df.select(digest), "digest", "left_anti")
    return deduped_df.select(*received_df.columns).sortWithinPartitions(source.key)
