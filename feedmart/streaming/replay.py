"""Replay historical data through a streaming job to get the output it would have produced."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from feedmart.errors import ConfigurationError
from feedmart.operators.frames import union_all
from feedmart.sources.raw import split_into_batches
from feedmart.sources.scratch import new_scratch_path
from feedmart.sources.tables import RawTables
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.inbox import Inbox
from feedmart.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
ROWS_PER_PARTITION = 250_000

# Later than any parseable timestamp, so it closes every window.
END_OF_HISTORY = datetime(4000, 1, 1, tzinfo=timezone.utc)


def replay(
    job: StreamJob,
    tables: RawTables,
    warehouse: Warehouse,
    num_batches: int = DEFAULT_NUM_BATCHES,
    arrival: Column | None = None,
) -> DataFrame:
    """Replay all rows in load order, or by `arrival` if given, and return the job's final result.

    The job stops after each batch and resumes from its checkpoint, like a scheduled job.
    """
    if job.checkpoint(warehouse).exists():
        raise ConfigurationError(
            f"{job.name} has already run in {warehouse.root.path}; a replay needs a new folder"
        )
    spark = warehouse.spark
    inbox = Inbox(spark, new_scratch_path(spark, "inbox"))
    partitions = _estimate_state_partitions(spark, tables)
    *earlier_batches, last_batch = split_into_batches(tables, num_batches, arrival)
    for batch in earlier_batches:
        inbox.deliver(batch)
        job.catch_up(inbox, warehouse, partitions)
    inbox.deliver(last_batch)
    inbox.advance_clock(END_OF_HISTORY)
    job.catch_up(inbox, warehouse, partitions)
    return job.result(warehouse.snapshot())


def _estimate_state_partitions(spark: SparkSession, tables: RawTables) -> int:
    """Use fewer state partitions for small inputs: Spark cannot coalesce them, and each writes files every batch."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if shuffle_partitions <= cores:
        return shuffle_partitions
    row_count = union_all(df.select() for df in tables.values()).count()
    return min(shuffle_partitions, max(cores, row_count // ROWS_PER_PARTITION))
