"""Read, write and split the five raw tables."""

from collections.abc import Iterator, Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.errors import MissingTableError
from feedmart.functions.dates import utc_midnight
from feedmart.operators.frames import union_all
from feedmart.sources.folders import Location
from feedmart.sources.tables import SOURCES, RawTables, Source
from feedmart.sources.warehouse import Snapshot, Table, Transaction, Warehouse

# The loads that have been appended to a warehouse's raw tables since they were last replaced.
FINISHED_LOADS = Table("finished_loads")


class RawFolder(Mapping[str, DataFrame]):
    """A mapping of the raw tables under a folder, each opened lazily on first access.

    A table is read from the folder's warehouse if it was ingested there, otherwise from
    `<name>.parquet`, which may be a file or a folder of files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.snapshot: Snapshot = Warehouse(spark, folder).snapshot()
        self._folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        return name in self.snapshot or self._parquet(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (source.name for source in SOURCES if source.name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _open(self, name: str) -> DataFrame:
        if name in self.snapshot:
            return self.snapshot.read(name)
        if name not in self:
            raise MissingTableError(f"no raw table {name} in {self._folder.path}")
        return self._folder.spark.read.parquet(self._parquet(name).path)

    def _parquet(self, name: object) -> Location:
        return self._folder / f"{name}.parquet"


def read_raw_tables(snapshot: Snapshot) -> RawTables:
    """Read the five raw tables from a warehouse snapshot."""
    return {source.name: snapshot.read(source.name) for source in SOURCES}


def write_raw_tables(
    transaction: Transaction, raw_tables: RawTables, append: bool = False
) -> RawTables:
    """Overwrite or `append` to the five raw tables, keeping every input row. Return the full tables."""
    write = transaction.append if append else transaction.replace
    write_args = [(Table(source.name), raw_tables[source.name]) for source in SOURCES]
    map_concurrently(transaction.spark, lambda args: write(*args), write_args)
    return read_raw_tables(transaction)


def split_loads(
    raw_tables: RawTables, sources: tuple[Source, ...], cutoff_date: date
) -> tuple[RawTables, RawTables]:
    """Split the raw tables for `sources` into rows loaded before `cutoff_date` (UTC) and on or after it."""
    tables = {source.name: raw_tables[source.name] for source in sources}
    is_before_cutoff = F.col("loaded_at") < utc_midnight(cutoff_date)
    return _filter_tables(tables, is_before_cutoff), _filter_tables(
        tables, ~is_before_cutoff
    )


def split_into_batches(
    tables: RawTables, num_batches: int, arrival_col: Column | None = None
) -> list[RawTables]:
    """Split all rows into consecutive batches of similar size, keeping each load in a single batch.

    If given, `arrival_col` orders the rows instead of `loaded_at`. It must be a non-null integer or timestamp.
    """
    arrival_col = F.col("loaded_at") if arrival_col is None else arrival_col
    arrivals_df = union_all(
        df.select(arrival_col.alias("arrival")) for df in tables.values()
    )
    probabilities = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    quantiles = (
        arrivals_df.agg(
            F.percentile_approx(F.col("arrival").cast("long"), probabilities, 100)
        ).first()[0]
        or []
    )
    boundaries = [
        F.lit(quantile).cast(arrivals_df.schema["arrival"].dataType)
        for quantile in quantiles[:-1]
    ]
    boundary_conditions = [
        F.lit(True),
        *(arrival_col >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        _filter_tables(tables, start & ~end)
        for start, end in pairwise(boundary_conditions)
    ]


def _filter_tables(tables: RawTables, condition: Column) -> RawTables:
    return {name: df.filter(condition) for name, df in tables.items()}
