"""Upserts that return change records, so downstream tables can be updated incrementally.

A *change record* is the new row plus a `previous` struct holding the row it replaced (null for inserts).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.frames import union_all
from feedmart.operators.ranking import first_per_group, keep_latest
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import LINEAGE_COLUMNS
from feedmart.sources.warehouse import Snapshot, Table, Transaction


def merge_latest(
    transaction: Transaction,
    table: Table,
    versions_df: DataFrame,
    order_by: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Upsert the latest version of each key according to `order_by`, ignoring stale and duplicate versions."""
    latest_df = keep_latest(versions_df, table.key, order_by)
    return _merge(
        transaction,
        table,
        latest_df,
        versions_df,
        F.struct(*order_by) > _previous_struct(order_by),
    )


def merge_earliest(
    transaction: Transaction,
    table: Table,
    versions_df: DataFrame,
    among: Column | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert the earliest loaded version of each key.

    Two optional arguments reduce the data scanned: `among` filters the stored rows that can match, and
    `keys` is a cheap source of the leading key columns of `versions_df`, which may include extra keys.
    """
    keys = versions_df if keys is None else keys
    first_df = first_per_group(versions_df, table.key, LINEAGE_COLUMNS)
    return _merge(
        transaction,
        table,
        first_df,
        keys,
        F.struct(*LINEAGE_COLUMNS) < _previous_struct(LINEAGE_COLUMNS),
        among,
    )


def upsert_changed_rows(
    transaction: Transaction, table: Table, source_df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Upsert the rows recomputed for `keys`, skipping any that are unchanged."""
    return _merge(transaction, table, source_df, keys, _differs(source_df.columns))


def to_signed_rows(changes_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return new rows with `sign` 1 and replaced rows with `sign` -1, reading only `columns` if given."""
    columns = columns or [
        column for column in changes_df.columns if column != "previous"
    ]
    previous_row = F.when(F.isnotnull("previous"), _previous_struct(columns))
    exploded_df = changes_df.select(
        F.posexplode(F.array(previous_row, F.struct(*columns))).alias("is_new", "row")
    )
    return exploded_df.filter(F.isnotnull("row")).select(
        "row.*", (F.col("is_new") * 2 - 1).alias("sign")
    )


def increment_counts(
    transaction: Transaction, table: Table, deltas_df: DataFrame
) -> DataFrame:
    """Add deltas to the stored counts and return the updated rows. New keys start at 0."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in deltas_df.columns
        if column not in table.key
    ]
    totals_df = deltas_df.groupBy(*table.key).agg(*sum_exprs)
    if table.name in transaction:
        # Materialize first, or the key lookup would recompute the deltas (several times for a large table).
        totals_df = materialize(totals_df)
        totals_df = (
            totals_df.unionByName(transaction.lookup(table.name, totals_df))
            .groupBy(*table.key)
            .agg(*sum_exprs)
        )
    return transaction.upsert(table, totals_df.select(*deltas_df.columns))


def with_merge_actions(
    snapshot: Snapshot, table: Table, changes_df: DataFrame
) -> DataFrame:
    """Return the stored table with each row's `action` in the latest merge: inserted, updated or unchanged."""
    *unchanged_parts, last_part_df = snapshot.read_parts(table.name)
    action = F.when(F.isnull("previous"), "inserted").when(
        _differs(last_part_df.columns), "updated"
    )
    actions_df = last_part_df.join(
        changes_df.select(*table.key, action.alias("action")), table.key, "left"
    )
    return union_all([actions_df, *unchanged_parts], fill_missing=True).select(
        *last_part_df.columns, F.coalesce("action", F.lit("unchanged")).alias("action")
    )


def _merge(
    transaction: Transaction,
    table: Table,
    source_df: DataFrame,
    keys: DataFrame,
    update_condition: Column,
    among: Column | None = None,
) -> DataFrame:
    """Upsert source rows (one per key) that are new or meet `update_condition`. `keys` supplies their keys cheaply."""
    if table.name not in transaction:
        target_df = transaction.upsert(table, source_df)
        return target_df.withColumn("previous", F.lit(None).cast(target_df.schema))
    target_df = transaction.candidates(table.name, keys, among)
    previous_df = target_df.select(
        *table.key, F.struct(*source_df.columns).alias("previous")
    )
    changes_df = source_df.join(previous_df, table.key, "left").filter(
        F.isnull("previous") | update_condition
    )
    return transaction.upsert(table, changes_df.select(*source_df.columns, "previous"))


def _previous_struct(columns: Sequence[str]) -> Column:
    return F.struct(*(f"previous.{column}" for column in columns))


def _differs(columns: Sequence[str]) -> Column:
    """Check whether any column differs from `previous`. In structs, nulls compare equal and sort before any value."""
    return F.struct(*columns) != _previous_struct(columns)
