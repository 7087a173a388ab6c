"""Streaming jobs that write to a warehouse with exactly-once semantics.

A micro-batch's writes are committed atomically with its batch ID. If a job fails after that commit
but before Spark checkpoints the batch, Spark replays the batch and the job skips it.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmart.errors import ConfigurationError
from feedmart.sources.folders import Location
from feedmart.sources.scratch import temporary_scratch
from feedmart.sources.tables import RawTables, Source
from feedmart.sources.warehouse import Snapshot, Transaction, Warehouse
from feedmart.streaming.inbox import Inbox, split_by_source

_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class defining a job's input stream, how it writes each micro-batch and how to read its result."""

    name: str
    sources: tuple[Source, ...] = ()
    settings: Mapping[str, str] = {}

    @abstractmethod
    def stream(self, inbox: Inbox) -> DataFrame:
        """Build the streaming DataFrame that the job stores."""

    @abstractmethod
    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the job's output as of the snapshot."""

    def checkpoint(self, warehouse: Warehouse) -> Location:
        """Return the checkpoint location, which keeps progress and state alongside the job's tables."""
        return warehouse.root / "_checkpoints" / self.name

    def start(
        self,
        inbox: Inbox,
        warehouse: Warehouse,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. '1 minute'), or `availableNow` if omitted.

        `partitions` overrides the session's shuffle partitions. The state partition count is fixed at first start.
        """
        if (
            self._progress_note in warehouse.snapshot().notes
            and not self.checkpoint(warehouse).exists()
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise ConfigurationError(
                f"{self.name} has stored batches, but its checkpoint is gone"
            )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream(inbox)
            .writeStream.foreachBatch(partial(self._commit, warehouse))
            .option("checkpointLocation", self.checkpoint(warehouse).path)
            .trigger(**trigger)
        )
        with _override_session_settings(
            inbox.spark, {**self.settings, **shuffle_settings}
        ):
            return writer.start()

    def catch_up(
        self, inbox: Inbox, warehouse: Warehouse, partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(inbox, warehouse, partitions=partitions).awaitTermination()

    @property
    def _progress_note(self) -> str:
        return f"{self.name}_batch"

    def _commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().notes.get(self._progress_note, -1):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(), warehouse.transaction() as transaction:
            self.store(transaction, batch_df)
            transaction.notes[self._progress_note] = batch_id


class RawStreamJob(StreamJob):
    """A job that keeps its state in warehouse tables, so no rows are dropped by a watermark."""

    @abstractmethod
    def merge(self, transaction: Transaction, raw: RawTables) -> None:
        """Merge new raw rows into the job's tables."""

    def stream(self, inbox: Inbox) -> DataFrame:
        return inbox.bundle(self.sources)

    def store(self, transaction: Transaction, batch_df: DataFrame) -> None:
        self.merge(transaction, split_by_source(batch_df, self.sources))


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at start, so they can be restored right away."""
    with _QUERY_START_LOCK:
        previous = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                spark.conf.set(name, value)
