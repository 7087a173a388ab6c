"""The end-to-end ELT batch job: ingest, build, test, then the five reports.

Each task commits its tables and its status atomically. An interrupted run can therefore be
resumed from the warehouse state alone, and readers never see a task's partial output.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.errors import ConfigurationError
from feedmart.models.layers import MARTS, StoredModels
from feedmart.operators.frames import create_local_df, union_all
from feedmart.operators.ranking import top_n_per_group
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.plans.build import MartListener, build_marts
from feedmart.plans.gate import failed_tests, run_gate
from feedmart.plans.ingest import ingest
from feedmart.quality.audit import ERROR, audit_report
from feedmart.reports.questions import (
    REPORTS,
    TOP_OVERALL,
    engagement_sort_order,
    get_top_content_per_account,
)
from feedmart.sources.deliveries import read_deliveries
from feedmart.sources.raw import read_raw_tables
from feedmart.sources.warehouse import Snapshot, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

RAW_AUDIT = Table("raw_audit")

# Maps each report to its (answer column, rate column).
_ANSWER_COLUMNS = {
    "best_weekday": ("weekday_name", "avg_engagement_rate"),
    "most_negative_platform": ("platform", "negative_comment_rate"),
    "top_content": ("content_id", "engagement_rate"),
    "top_content_per_account": ("content_id", "engagement_rate"),
    "best_format": ("content_format", "avg_engagement_rate"),
}


@dataclass(frozen=True)
class TaskResult:
    """A completed task's output row count and whether downstream tasks may run."""

    output_rows: int
    succeeded: bool = True


@dataclass(frozen=True)
class EltJob:
    """A batch job that loads the deliveries in `input_folder` and builds the reports in `warehouse`.

    With `strict`, an unparseable value fails the build. With `audit`, an error in the raw audit blocks it.
    With `require_all`, a rejected delivery aborts the run before any table is replaced.
    """

    input_folder: str
    warehouse: Warehouse
    period: Period = ANALYSIS_PERIOD
    strict: bool = False
    audit: bool = False
    require_all: bool = False
    on_mart_stored: MartListener = lambda mart: log.info("stored %s", mart)

    def run(self, resume: bool = False) -> bool:
        """Run the tasks in order and return whether all of them succeeded.

        With `resume`, skip the tasks that succeeded in the warehouse's last run.
        """
        tasks = {
            "ingest": self._ingest,
            "audit": self._audit,
            "build": self._build,
            "test": self._test,
        }
        if not self.audit:
            del tasks["audit"]
        tasks |= {
            report_name: partial(self._report, report_name) for report_name in REPORTS
        }
        for name in self._open_run(list(tasks), resume):
            if not self._attempt(name, tasks[name]):
                return False
        return True

    def _open_run(self, task_names: list[str], resume: bool) -> list[str]:
        """Record a new run or resume the stored one, and return the names of the remaining tasks."""
        settings = [
            self.input_folder,
            str(self.period.start),
            str(self.period.end),
            self.strict,
            self.audit,
        ]
        with self.warehouse.transaction() as transaction:
            metadata = transaction.notes
            if not (resume and "tasks" in metadata):
                metadata["run_settings"] = settings
                metadata["tasks"] = {
                    name: {"status": "pending", "starts": 0, "output_rows": None}
                    for name in task_names
                }
            elif metadata["run_settings"] != settings:
                raise ConfigurationError(
                    f"the run to resume was started with {metadata['run_settings']}"
                )
            return [
                name
                for name, state in metadata["tasks"].items()
                if state["status"] != "success"
            ]

    def _attempt(self, name: str, task: Callable[[Transaction], TaskResult]) -> bool:
        with self.warehouse.transaction() as transaction:
            state = transaction.notes["tasks"][name]
            state.update(status="running", starts=state["starts"] + 1)
        try:
            with self.warehouse.transaction() as transaction:
                result = task(transaction)
                _record_task_result(
                    transaction, name, result.succeeded, result.output_rows
                )
        except Exception:
            with self.warehouse.transaction() as transaction:
                _record_task_result(
                    transaction, name, succeeded=False, output_rows=None
                )
            raise
        log.info(
            "%s %s with %d rows",
            name,
            "succeeded" if result.succeeded else "failed",
            result.output_rows,
        )
        return result.succeeded

    def _ingest(self, transaction: Transaction) -> TaskResult:
        records = read_deliveries(transaction.spark, self.input_folder)
        return TaskResult(sum(ingest(transaction, records, self.require_all).values()))

    def _audit(self, transaction: Transaction) -> TaskResult:
        report = audit_report(
            transaction.spark, read_raw_tables(transaction), self.period
        )
        return TaskResult(
            *transaction.replace(RAW_AUDIT, report)
            .agg(F.count("*"), F.bool_and("audit_passed"))
            .first()
        )

    def _build(self, transaction: Transaction) -> TaskResult:
        build_marts(
            transaction, read_raw_tables(transaction), self.strict, self.on_mart_stored
        )
        return TaskResult(
            union_all(transaction.read(mart.name).select() for mart in MARTS).count()
        )

    def _test(self, transaction: Transaction) -> TaskResult:
        return TaskResult(
            *run_gate(transaction).agg(F.count("*"), F.bool_and("passed")).first()
        )

    def _report(self, report_name: str, transaction: Transaction) -> TaskResult:
        report_df = REPORTS[report_name](StoredModels(transaction), self.period)
        return TaskResult(transaction.replace(Table(report_name), report_df).count())


def reload(warehouse: Warehouse, records: DataFrame) -> None:
    """Atomically replace the raw tables and marts. Raise without committing if any delivery is rejected."""
    with warehouse.transaction() as transaction:
        ingest(transaction, records, require_all=True)
        build_marts(transaction, read_raw_tables(transaction))


def task_states(snapshot: Snapshot) -> DataFrame:
    """Return the status, attempt count and output row count of each task in the last run."""
    rows = [
        (name, position, state["status"], state["starts"], state["output_rows"])
        for position, (name, state) in enumerate(
            snapshot.notes.get("tasks", {}).items(), start=1
        )
    ]
    return create_local_df(
        snapshot.spark,
        rows,
        "task string, position int, status string, starts int, output_rows long",
    )


def failed_checks(snapshot: Snapshot) -> DataFrame:
    """Return the audit errors if the last run failed its audit, otherwise the failed data tests."""
    if snapshot.notes["tasks"].get("audit", {}).get("status") == "failed":
        return snapshot.read(RAW_AUDIT.name).filter(
            (F.col("severity") == ERROR) & (F.col("violations") > 0)
        )
    return failed_tests(snapshot)


def report_digest(snapshot: Snapshot) -> DataFrame:
    """Union the five stored reports into a common schema of report name, account, rank, answer and rate."""
    return union_all(
        _with_rank(report_name, snapshot.read(report_name)).select(
            F.lit(report_name).alias("report"),
            "account_name",
            "position",
            F.col(answer_col).alias("answer"),
            F.col(rate_col).alias("value"),
        )
        for report_name, (answer_col, rate_col) in _ANSWER_COLUMNS.items()
    )


def blocked_digest(snapshot: Snapshot) -> DataFrame:
    """Return the failed test count in the `report_digest` schema, for use when the quality gate fails."""
    null_string = F.lit(None).cast("string")
    return failed_tests(snapshot).agg(
        F.lit("blocked").alias("report"),
        null_string.alias("account_name"),
        F.lit(1).alias("position"),
        null_string.alias("answer"),
        F.count("*").cast("double").alias("value"),
    )


def _record_task_result(
    transaction: Transaction, name: str, succeeded: bool, output_rows: int | None
) -> None:
    states = transaction.notes["tasks"]
    states[name].update(
        status="success" if succeeded else "failed", output_rows=output_rows
    )
    for state in states.values():
        if not state["starts"]:
            state["status"] = "pending" if succeeded else "skipped"


def _with_rank(report_name: str, report_df: DataFrame) -> DataFrame:
    """Add `position`, recomputing it for the two top-N reports because stored tables are unordered."""
    if report_name == "top_content":
        return top_n_per_group(report_df, [], engagement_sort_order(), TOP_OVERALL)
    if report_name == "top_content_per_account":
        return get_top_content_per_account(report_df)
    return report_df.withColumn("position", F.lit(1))
