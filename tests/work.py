"""Measure the rows read and shuffled by a block of code, using task metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Row counts summed over all tasks."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the jobs run inside the block. Totals are populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = TaskMetrics()
    status_store = jvm_context.statusStore()

    def get_last_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    first_job_id = get_last_job_id() + 1
    yield totals
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage_id
        for job_id in range(first_job_id, get_last_job_id() + 1)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: the status store evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage_metrics = status_store.lastStageAttempt(stage_id)
            totals.rows_read += stage_metrics.inputRecords()
            totals.rows_shuffled += stage_metrics.shuffleWriteRecords()
