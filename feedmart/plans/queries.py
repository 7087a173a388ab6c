"""Batch jobs that run on a data folder.

Each job writes its tables to the `output` warehouse, by default a new one in the shared scratch
folder, and returns results read back from that warehouse.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import RejectedDeliveryError
from feedmart.models.layers import open_models
from feedmart.operators.frames import create_local_df
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.plans import build, elt, ingest, publish
from feedmart.sources.database import configured_or_embedded
from feedmart.sources.deliveries import read_deliveries
from feedmart.sources.raw import RawFolder
from feedmart.sources.scratch import materialize
from feedmart.sources.warehouse import Snapshot, Warehouse


def build_marts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild all three marts in one commit and return their control totals."""
    return build.control_totals(_build_warehouse(spark, folder, output).snapshot())


def publish_clean_marts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish valid mart rows, quarantine the rest and return row counts per outcome."""
    with Warehouse(spark, output).transaction() as transaction:
        publish.publish_clean_marts(transaction, open_models(spark, folder))
        return publish.outcome_counts(transaction)


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivery has all five files, well formed, non-empty and with their required columns."""
    return ingest.validate(read_deliveries(spark, folder)).drop("first_bad_line")


def delivery_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and undocumented columns in delivered files, with the first and last affected delivery."""
    return ingest.detect_column_drift(read_deliveries(spark, folder))


def ingest_csv_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the raw tables with the valid deliveries and return control totals per column."""
    return ingest.column_totals(_ingest_deliveries(spark, folder, output))


def reconcile_row_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the deliveries, then compare each file's record count with its stored row count."""
    validation_results = ingest.validate(read_deliveries(spark, folder))
    return ingest.reconcile_row_counts(
        _ingest_deliveries(spark, folder, output), validation_results
    )


def reload_all_or_nothing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Try reloading a populated warehouse with all deliveries, then only valid ones, and report row counts."""
    warehouse = Warehouse(spark, output)
    records = materialize(read_deliveries(spark, folder))
    accepted_ids = (
        ingest.validate(records).filter("accepted").select("delivery_id").distinct()
    )
    counts_before, results = (
        build.row_counts(build.load_and_build(warehouse, RawFolder(spark, folder))),
        [],
    )
    for attempt, batch in enumerate(
        [records, records.join(materialize(accepted_ids), "delivery_id", "semi")],
        start=1,
    ):
        try:
            elt.reload(warehouse, batch)
            outcome = ("replaced", 0)
        except RejectedDeliveryError as error:
            outcome = ("failed", error.rejected_deliveries)
        counts_after = build.row_counts(warehouse.snapshot())
        results += [
            (attempt, name, *outcome, counts_before[name], counts_after[name])
            for name in counts_after
        ]
        counts_before = counts_after
    columns = "table_name string, outcome string, rejected_deliveries long, rows_before long, rows_after long"
    return create_local_df(spark, results, f"attempt int, {columns}")


def elt_full_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Run the full batch job and return its report digest, or one 'blocked' row if a data test fails."""
    warehouse = Warehouse(spark, output)
    build_digest = (
        elt.report_digest
        if elt.EltJob(folder, warehouse, period).run()
        else elt.blocked_digest
    )
    return build_digest(warehouse.snapshot())


def elt_restart_after_stop(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Simulate a crash after the first mart is written, resume the batch job and return the task states."""

    def simulate_crash(mart: str) -> None:
        raise _SimulatedCrash(mart)

    root = Warehouse(spark, output).root.path
    with suppress(_SimulatedCrash):
        elt.EltJob(
            folder, Warehouse(spark, root), period, on_mart_stored=simulate_crash
        ).run()
    reopened_warehouse = Warehouse(spark, root)
    elt.EltJob(folder, reopened_warehouse, period).run(resume=True)
    return elt.task_states(reopened_warehouse.snapshot())


class _SimulatedCrash(BaseException):
    """Bypasses `except Exception` handlers, so the job records no more state than a killed process would."""


def _build_warehouse(spark: SparkSession, folder: str, output: str | None) -> Warehouse:
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as transaction:
        build.build_marts(transaction, RawFolder(spark, folder))
    return warehouse


def _ingest_deliveries(
    spark: SparkSession, folder: str, output: str | None
) -> Snapshot:
    warehouse = Warehouse(spark, output)
    with warehouse.transaction() as transaction:
        ingest.ingest(transaction, read_deliveries(spark, folder))
    return warehouse.snapshot()
