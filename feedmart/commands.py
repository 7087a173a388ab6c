"""CLI command handlers. A handler returns False to exit with a non-zero status."""

import inspect
import logging
from argparse import Namespace
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.analytics.accounts import get_account_aliases, renamed_accounts
from feedmart.catalog import get_all_queries
from feedmart.errors import ConfigurationError
from feedmart.incremental import retention
from feedmart.incremental.append import append_loads
from feedmart.incremental.backfill import backfill_month, compare_months
from feedmart.incremental.drift import detect_mart_drift
from feedmart.incremental.merge import merge_marts
from feedmart.models.layers import open_models
from feedmart.models.views import register_models
from feedmart.operators.frames import create_local_df
from feedmart.period import Period
from feedmart.plans import build, elt, export, gate, ingest, publish
from feedmart.quality import audit
from feedmart.sources.database import Database
from feedmart.sources.deliveries import read_deliveries
from feedmart.sources.raw import RawFolder
from feedmart.sources.scratch import materialize
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.alerts import CommentBursts, NegativeAlerts
from feedmart.streaming.audit import LoadAudit
from feedmart.streaming.deliveries import (
    DeliveryIngest,
    expire_deliveries,
    get_unloaded_deliveries,
)
from feedmart.streaming.inbox import Inbox
from feedmart.streaming.marts import (
    LiveAccountSentiment,
    LiveContentMart,
    LiveLeaderboard,
)
from feedmart.streaming.reception import EarlyComments, HourlySentiment

log = logging.getLogger(__name__)

STREAM_JOBS = {
    DeliveryIngest.name: lambda spark, args: DeliveryIngest(),
    LiveContentMart.name: lambda spark, args: LiveContentMart(),
    LiveLeaderboard.name: lambda spark, args: LiveLeaderboard(_period_from_args(args)),
    LiveAccountSentiment.name: lambda spark, args: LiveAccountSentiment(
        _load_publications(spark, args)
    ),
    HourlySentiment.name: lambda spark, args: HourlySentiment(),
    EarlyComments.name: lambda spark, args: EarlyComments(),
    NegativeAlerts.name: lambda spark, args: NegativeAlerts(),
    CommentBursts.name: lambda spark, args: CommentBursts(),
    LoadAudit.name: lambda spark, args: LoadAudit(_period_from_args(args)),
}

# Spark's CSV defaults would trim whitespace and escape quotes in a way that few other tools can read.
SAVE_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def run_elt(spark: SparkSession, args: Namespace) -> bool:
    """Run the full batch pipeline: ingest, build, test and generate the five reports."""
    warehouse = Warehouse(spark, args.output)
    job = elt.EltJob(
        args.input,
        warehouse,
        _period_from_args(args),
        args.strict,
        args.audit,
        args.require_all,
    )
    succeeded = job.run(args.resume)
    snapshot = warehouse.snapshot()
    _show(
        "Rejected files",
        _filter_faulty_deliveries(snapshot.read(ingest.DELIVERY_FILES.name)),
        args,
    )
    _show("Tasks", elt.task_states(snapshot), args)
    if not succeeded:
        _show("Failed checks", elt.failed_checks(snapshot), args)
    return succeeded


def validate_deliveries(spark: SparkSession, args: Namespace) -> bool:
    """Validate the deliveries without loading them; fail if any would be rejected."""
    rejected_df = _filter_faulty_deliveries(
        materialize(ingest.validate(read_deliveries(spark, args.input)))
    )
    _show("Rejected files", rejected_df, args)
    return rejected_df.isEmpty()


def ingest_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Replace the five raw tables with the valid deliveries."""
    with Warehouse(spark, args.output).transaction() as transaction:
        row_counts = ingest.ingest(
            transaction, read_deliveries(spark, args.input), args.require_all
        )
    _show(
        "Rejected files",
        _filter_faulty_deliveries(transaction.read(ingest.DELIVERY_FILES.name)),
        args,
    )
    _print_counts(row_counts)


def reload_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Atomically replace the raw tables and marts; fail and leave them unchanged if any delivery is rejected."""
    warehouse = Warehouse(spark, args.output)
    elt.reload(warehouse, read_deliveries(spark, args.input))
    _print_counts(build.row_counts(warehouse.snapshot()))


def reconcile_counts(spark: SparkSession, args: Namespace) -> bool:
    """Reconcile each delivered file's record count with its stored row count; fail on any mismatch."""
    validation_df = ingest.validate(read_deliveries(spark, args.input))
    counts_df = ingest.reconcile_row_counts(
        Warehouse(spark, args.warehouse).snapshot(), validation_df
    )
    mismatches_df = materialize(counts_df.filter(F.col("severity") != "ok"))
    _show("Gaps", mismatches_df, args)
    return mismatches_df.isEmpty()


def audit_raw_tables(spark: SparkSession, args: Namespace) -> bool:
    """Audit the raw tables; fail on errors but not on warnings."""
    validation_df = (
        materialize(ingest.validate(read_deliveries(spark, args.deliveries)))
        if args.deliveries
        else None
    )
    checks = audit.audit_report(
        spark, RawFolder(spark, args.input), _period_from_args(args), validation_df
    ).collect()
    for severity in (audit.ERROR, audit.WARNING):
        failed_checks = [
            check for check in checks if check.severity == severity and check.violations
        ]
        print(f"{severity.title()}s: {len(failed_checks)}")
        for check in failed_checks:
            qualified_name = ".".join(
                filter(None, (check.table_name, check.column_name))
            )
            print(f"  {check.check_name} in {qualified_name}: {check.violations}")
    return checks[0].audit_passed


def build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three marts from the raw tables."""
    with Warehouse(spark, args.output).transaction() as transaction:
        build.build_marts(transaction, RawFolder(spark, args.input), args.strict)
    _show("Control totals", build.control_totals(transaction), args)


def run_gate(spark: SparkSession, args: Namespace) -> bool:
    """Run the 87 data tests on the stored models; fail if any test fails."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        gate.run_gate(transaction)
    failed_df = gate.failed_tests(transaction)
    _show("Failed tests", failed_df, args)
    return failed_df.isEmpty()


def publish_marts(spark: SparkSession, args: Namespace) -> None:
    """Publish valid mart rows to a separate warehouse and quarantine the rest."""
    with Warehouse(spark, args.output).transaction() as transaction:
        publish.publish_clean_marts(transaction, open_models(spark, args.input))
    _show("Outcomes", publish.outcome_counts(transaction), args)


def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Replace the marts in the database configured by the spark.feedmart.jdbc.* settings."""
    _print_counts(
        export.export_marts(
            Warehouse(spark, args.warehouse).snapshot(), Database.from_session(spark)
        )
    )


def append_raw_rows(spark: SparkSession, args: Namespace) -> None:
    """Append new loads to the stored raw tables, skipping duplicate rows."""
    with Warehouse(spark, args.output).transaction() as transaction:
        load_counts = append_loads(transaction, RawFolder(spark, args.input))
    _show("Appended loads", load_counts, args)


def merge_raw_rows(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw rows into the three stored marts without rebuilding them."""
    with Warehouse(spark, args.output).transaction() as transaction:
        merge_marts(transaction, RawFolder(spark, args.input))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one publication month of the stored content mart."""
    warehouse = Warehouse(spark, args.output)
    previous_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        backfill_month(transaction, RawFolder(spark, args.input), args.month)
    _show(
        "Months",
        compare_months(previous_snapshot, transaction).orderBy(
            "publish_month", "platform"
        ),
        args,
    )


def roll_back_loads(spark: SparkSession, args: Namespace) -> None:
    """Roll back the loads in a UTC date range from the raw tables and marts."""
    warehouse = Warehouse(spark, args.warehouse)
    previous_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        affected_keys = retention.roll_back(transaction, _period_from_args(args))
    _show(
        "Changed mart rows",
        retention.get_reverted_rows(previous_snapshot, transaction, affected_keys),
        args,
    )


def archive_raw_rows(spark: SparkSession, args: Namespace) -> None:
    """Move old raw rows that no model uses to archive tables."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        retention.archive_superseded(transaction, args.before)
    _show(
        "Rows by month",
        retention.archive_counts(transaction).orderBy("table_name", "load_month"),
        args,
    )


def erase_accounts(spark: SparkSession, args: Namespace) -> None:
    """Copy a warehouse, excluding the given accounts and their former names, content and comments."""
    raw = RawFolder(spark, args.warehouse)
    accounts = create_local_df(
        spark, [[name.strip(" ")] for name in args.accounts], "account_name string"
    )
    aliases = get_account_aliases(materialize(renamed_accounts(raw)), accounts)
    with Warehouse(spark, args.output).transaction() as transaction:
        retention.copy_without_accounts(raw.snapshot, transaction, aliases)
    _show("Erased rows", retention.erased_counts(raw.snapshot, transaction), args)
    print(
        f"{args.warehouse} still holds these rows; retire it once its readers use {args.output}"
    )


def verify_marts(spark: SparkSession, args: Namespace) -> bool:
    """Compare the stored marts with a full rebuild in scratch storage; fail if any row differs."""
    with Warehouse(spark).transaction() as rebuilt:
        build.build_marts(rebuilt, RawFolder(spark, args.input))
    diff_df = materialize(
        detect_mart_drift(Warehouse(spark, args.warehouse).snapshot(), rebuilt)
    )
    _save_or_show("Rows that differ", diff_df, args)
    return diff_df.isEmpty()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that land in an inbox folder."""
    job = STREAM_JOBS[args.job](spark, args)
    inbox = Inbox(spark, args.input)
    warehouse = Warehouse(spark, args.output)
    if args.complete_before:
        inbox.advance_clock(
            datetime.combine(args.complete_before, time.min, timezone.utc)
        )
    job.start(inbox, warehouse, args.every).awaitTermination()
    if isinstance(job, DeliveryIngest):
        _show(
            "Rejected and incomplete deliveries",
            get_unloaded_deliveries(warehouse.snapshot()),
            args,
        )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of raw tables or on a warehouse."""
    query = get_all_queries()[args.name]
    options = {
        "period": _period_from_args(args),
        "output": args.output,
        "zone": args.zone,
    }
    options |= {"cutoff": args.cutoff, "holdout_start": args.cutoff}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        args.input,
        **{name: value for name, value in options.items() if value and name in params},
    )
    _save_or_show(args.name, result, args)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement with the warehouse tables and the twelve models registered as views."""
    if stale_models := register_models(spark, args.warehouse):
        log.warning(
            "a rebuild is due: %s show their last build", ", ".join(stale_models)
        )
    _save_or_show("Result", spark.sql(args.statement), args)


def show_status(spark: SparkSession, args: Namespace) -> bool:
    """List a warehouse's tables and the task states of its last run; fail if that run did not succeed."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    if not snapshot.names() and not snapshot.notes:
        raise ConfigurationError(f"there is no warehouse in {args.warehouse}")
    for name in snapshot.names():
        print(
            f"{name}: {snapshot.size(name):,} bytes in {len(snapshot.folders(name))} folders"
        )
    tasks = elt.task_states(snapshot)
    _show("Tasks", tasks, args)
    return tasks.filter(F.col("status") != "success").isEmpty()


def give_up_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Expire old streamed deliveries that are still missing files, and release their records."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        expire_deliveries(transaction, args.before)
    _show(
        "Deliveries not loaded",
        get_unloaded_deliveries(transaction).orderBy(
            F.desc("delivery_id"), "table_name"
        ),
        args,
    )


def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact tables by applying patches and clustering by key range, so reads and merges scan less data."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        for name in transaction.names():
            transaction.compact(name)


def list_unreferenced(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse folders that the latest commit no longer references."""
    for folder in Warehouse(spark, args.warehouse).unreferenced_folders():
        print(folder)


def _period_from_args(args: Namespace) -> Period:
    return Period(args.start, args.end)


def _load_publications(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.content:
        raise ConfigurationError(
            f"{args.job} needs --content to know whose each post is"
        )
    return open_models(spark, args.content).publications


def _filter_faulty_deliveries(validation_df: DataFrame) -> DataFrame:
    return (
        validation_df.filter(F.col("status") != "ok")
        .drop("accepted")
        .orderBy(*ingest.FILE_KEY)
    )


def _save_or_show(title: str, df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.save(args.save, args.format, **SAVE_FORMATS[args.format])
    else:
        _show(title, df, args)


def _show(title: str, df: DataFrame, args: Namespace) -> None:
    print(title)
    df.show(args.rows, truncate=60)


def _print_counts(row_counts: dict[str, int]) -> None:
    for table, count in row_counts.items():
        print(f"{table}: {count} rows")
