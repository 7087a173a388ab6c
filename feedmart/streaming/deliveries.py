"""Ingest export files as they arrive, appending each complete and valid delivery exactly once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.frames import union_all
from feedmart.operators.joins import prefilter_by_keys
from feedmart.plans import ingest
from feedmart.sources.deliveries import (
    EXPORTS_SCHEMA,
    EXPORTS_TABLE,
    split_export_records,
    export_table_name,
)
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import SOURCES
from feedmart.sources.warehouse import Snapshot, Table, Transaction
from feedmart.streaming.inbox import Inbox
from feedmart.streaming.job import StreamJob

PENDING_RECORDS = Table("waiting_records")
DELIVERY_STATES = Table(
    "delivery_states", ingest.FILE_KEY, hidden=ingest.DELIVERY_FILES.hidden
)


class DeliveryIngest(StreamJob):
    """Buffers a delivery's records until all five files have arrived, then loads or rejects it.

    A pending record is written once and reread only when another file in its delivery arrives.
    """

    name = "ingest_deliveries"

    def stream(self, inbox: Inbox) -> DataFrame:
        return inbox.stream(EXPORTS_TABLE, EXPORTS_SCHEMA)

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        new_records_df = materialize(
            ingest.parse_records(_extract_new_records(transaction, batch_df))
        )
        records_df = union_all(
            [new_records_df, *_read_pending_records(transaction, new_records_df)]
        )
        states_df = ingest.reserve_row_ids(
            _compute_delivery_states(records_df),
            used=transaction.notes.get(ingest.LAST_ROW_ID, 0),
        )
        states_df = transaction.upsert(DELIVERY_STATES, states_df)
        ingest.load_accepted(transaction, records_df, states_df, replace=False)
        transaction.append(
            PENDING_RECORDS,
            _filter_incomplete_delivery_records(
                new_records_df, states_df
            ).sortWithinPartitions("delivery_id"),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        keys_df = union_all(
            snapshot.read(source.name).select(
                "delivery_id",
                F.lit(source.name).alias("table_name"),
                source.typed(source.key).alias("key"),
            )
            for source in SOURCES
        )
        return keys_df.groupBy(*ingest.FILE_KEY).agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("key").alias("distinct_keys"),
        )


def get_unloaded_deliveries(snapshot: Snapshot) -> DataFrame:
    """Return the files that caused a delivery's `state` to be 'incomplete', 'rejected' or 'expired'."""
    return (
        snapshot.read(DELIVERY_STATES.name)
        .filter(F.col("status") != "ok")
        .drop("accepted")
    )


def expire_deliveries(transaction: Transaction, cutoff_id: int) -> None:
    """Expire incomplete deliveries with an id below `cutoff_id`. Their late-arriving files are ignored.

    Only records that are still pending are retained; those of loaded and rejected deliveries are also purged.
    """
    incomplete_df = transaction.read(DELIVERY_STATES.name, with_hidden=True).filter(
        F.col("state") == "incomplete"
    )
    is_expired = F.col("delivery_id") < cutoff_id
    pending_df = _filter_incomplete_delivery_records(
        transaction.read(PENDING_RECORDS.name), incomplete_df.filter(~is_expired)
    )
    transaction.replace(PENDING_RECORDS, pending_df.sortWithinPartitions("delivery_id"))
    transaction.upsert(
        DELIVERY_STATES,
        incomplete_df.filter(is_expired).withColumn("state", F.lit("expired")),
    )


def _extract_new_records(snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
    """Split a batch's files into records, first dropping any files that were already received."""
    if DELIVERY_STATES.name not in snapshot:
        return split_export_records(batch_df)
    states_df = snapshot.candidates(
        DELIVERY_STATES.name, batch_df.select("delivery_id")
    )
    received_df = states_df.filter(F.col("status") != "missing_file")
    is_incomplete = F.col("state") == "incomplete"
    new_files_df = (
        batch_df.withColumn("table_name", export_table_name())
        .dropDuplicates(ingest.FILE_KEY)
        .join(received_df.filter(is_incomplete), ingest.FILE_KEY, "left_anti")
        .join(states_df.filter(~is_incomplete), "delivery_id", "left_anti")
    )
    # The joins leave each file in a single partition, so repartition to distribute its records across tasks.
    return split_export_records(new_files_df).repartition(*ingest.FILE_KEY, "position")


def _read_pending_records(
    snapshot: Snapshot, new_records_df: DataFrame
) -> list[DataFrame]:
    """Read the pending records, if any, for the deliveries in `new_records_df`."""
    if PENDING_RECORDS.name not in snapshot:
        return []
    delivery_ids_df = new_records_df.select("delivery_id").distinct()
    pending_df = snapshot.read(PENDING_RECORDS.name)
    if snapshot.is_large(PENDING_RECORDS.name):
        pending_df = prefilter_by_keys(pending_df, delivery_ids_df, ["delivery_id"])
    states_df = snapshot.candidates(DELIVERY_STATES.name, delivery_ids_df).join(
        delivery_ids_df, "delivery_id", "semi"
    )
    return [_filter_incomplete_delivery_records(pending_df, states_df)]


def _filter_incomplete_delivery_records(
    records_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    files_df = states_df.filter(F.col("state") == "incomplete").select(
        *ingest.FILE_KEY, "last_position"
    )
    return ingest.join_to_files(records_df, files_df).drop("last_position")


def _compute_delivery_states(records_df: DataFrame) -> DataFrame:
    is_incomplete = F.bool_or(F.col("status") == "missing_file").over(
        Window.partitionBy("delivery_id")
    )
    state = (
        F.when(F.col("accepted"), "loaded")
        .when(is_incomplete, "incomplete")
        .otherwise("rejected")
    )
    return ingest.validate_deliveries(ingest.summarise_files(records_df)).withColumn(
        "state", state
    )
