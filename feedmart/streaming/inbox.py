"""Landing zone for incoming loads, with one subfolder of Parquet files per table."""

import re
from collections.abc import Iterable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.concurrency import map_concurrently
from feedmart.operators.frames import create_local_df, union_all
from feedmart.sources.folders import Location
from feedmart.sources.tables import RawTables, Source

BATCH_BYTES_SETTING = "spark.feedmart.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30

_CLOCK = "load_clock"
_CLOCK_SCHEMA = "complete_before timestamp"


class Inbox:
    """Landing zone that loaders append to and streaming jobs read with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)

    def deliver(self, tables: RawTables) -> None:
        """Append each DataFrame to its table's folder."""

        def append_table(name: str) -> None:
            tables[name].write.mode("append").parquet((self._folder / name).path)

        map_concurrently(self.spark, append_table, tables)

    def advance_clock(self, complete_before: datetime) -> None:
        """Write a heartbeat declaring that all loads before `complete_before` have been delivered.

        Event-time windows otherwise close only when later comments arrive, so an idle platform
        or the end of a replay would leave the last windows open.
        """
        self.deliver(
            {_CLOCK: create_local_df(self.spark, [(complete_before,)], _CLOCK_SCHEMA)}
        )

    def stream(
        self, name: str, schema: StructType | str, divisible: bool = True
    ) -> DataFrame:
        """Read a table as a stream, even if no files have arrived yet.

        If `divisible`, a backlog is split into size-limited micro-batches. Disable this with a watermark:
        files that arrive together are unordered, so one batch could make another's rows late.
        """
        folder = self._folder / name
        folder.make_folder()
        max_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        options = {"maxBytesPerTrigger": max_bytes} if divisible else {}
        return (
            self.spark.readStream.schema(schema).options(**options).parquet(folder.path)
        )

    def clock(self) -> DataFrame:
        """Return the stream of heartbeat timestamps written by `advance_clock`."""
        return self.stream(_CLOCK, _CLOCK_SCHEMA)

    def bundle(self, sources: Iterable[Source]) -> DataFrame:
        """Union several raw streams so that a job commits them together. `split_by_source` separates them.

        Each row holds a table name and file path. A merge scans its input several times, and Spark would read
        all tables and columns of a micro-batch each time, whereas a direct file scan reads only what it needs.
        """
        return union_all(
            self.stream(s.name, s.schema).select(
                F.lit(s.name).alias("table_name"), "_metadata.file_path"
            )
            for s in sources
        )


def split_by_source(batch_df: DataFrame, sources: Iterable[Source]) -> RawTables:
    """Read the files listed in an `Inbox.bundle` micro-batch into one DataFrame per source."""
    files = batch_df.distinct().collect()

    def read_source(source: Source) -> DataFrame:
        paths = (
            _uri_to_escaped_path(uri)
            for table_name, uri in files
            if table_name == source.name
        )
        return batch_df.sparkSession.read.schema(source.schema).parquet(*paths)

    return {source.name: read_source(source) for source in sources}


def _uri_to_escaped_path(uri: str) -> str:
    """Percent-decode a URI and escape glob characters, since Spark readers expect unencoded glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
