"""A directory of named Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job
fails. Instead, every write goes to a new folder, and a job commits by publishing a small manifest
listing each table's folders. Readers use the latest manifest. Only one writer at a time is supported.

The manifest also records each table's lineage (`basis`): the state of the source tables it was
derived from. Readers use it to detect stale marts and validation results.

This module never deletes files: `Warehouse.unreferenced_folders` lists what a retention job may remove.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.errors import ConcurrentWriteError, MissingTableError
from feedmart.functions.dates import utc_month
from feedmart.operators.frames import union_all
from feedmart.operators.joins import join_null_safe, prefilter_by_keys, anti_join_keys
from feedmart.operators.key_filter import KeyFilter
from feedmart.operators.ranking import keep_latest
from feedmart.period import Period
from feedmart.sources.folders import Location
from feedmart.sources.scratch import new_scratch_path

MAX_APPENDED_FOLDERS = 128
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.25
PREFILTER_BYTES = 32 * 2**20
SMALL_PATCH_BYTES = 8 * 2**20

# Used unless the session sets a codec. The tables are mostly numeric ID strings, which Snappy compresses poorly.
DEFAULT_CODEC = "zstd"

# Maps folder paths (relative to the warehouse root, oldest first) to their sizes in bytes.
FolderSizes = dict[str, int]


@dataclass(frozen=True)
class Table:
    """Storage configuration for a table.

    `key` is the upsert key and determines the sort order within files. `hidden` lists internal
    columns visible to jobs but not to readers. `by_month_of` names the timestamp column used to
    partition by UTC month. `sources` lists the upstream tables. A `perishable` table is dropped
    by any commit that leaves it stale relative to its sources.
    """

    name: str
    key: Sequence[str] = ()
    hidden: Sequence[str] = ()
    by_month_of: str | None = None
    sources: Sequence[str] = ()
    perishable: bool = False


class Snapshot:
    """A view of the tables and job metadata (`notes`) as of a single commit."""

    def __init__(self, root: Location, manifest: dict):
        self.spark = root.spark
        self.notes: dict = manifest["notes"]
        self._root = root
        self._entries: dict = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        return sorted(self._entries)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the warehouse root."""
        return list(self._sizes(name))

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(self._sizes(name).values())

    def version(self, name: str) -> list | None:
        """Return the ID of a table's last overwrite and the edit count since, or None if the table is missing."""
        return self._state(name)["version"]

    def is_large(self, name: str) -> bool:
        """Return whether a table is large enough to benefit from prefiltering before a join."""
        return self.size(name) > PREFILTER_BYTES

    def is_current(self, table: Table) -> bool:
        """Return whether a stored table is up to date with all of its sources."""
        lineage = self._entry(table.name).get("basis", {})
        return all(
            lineage.get(source, {}).get("version") == self._state(source)["version"]
            for source in table.sources
        )

    def appended_since(self, table: Table, source: str) -> DataFrame | None:
        """Return the rows appended to `source` since `table` was derived, or None if `source` was overwritten."""
        previous_state = (
            self._entries.get(table.name, {}).get("basis", {}).get(source, {})
        )
        if (
            previous_state.get("version")
            and previous_state["version"][0] != self._state(source)["version"][0]
        ):
            return None
        new_folders = set(self.folders(source)) - set(previous_state.get("folders", ()))
        return self._scan(
            new_folders, StructType.fromJson(self._entry(source)["schema"])
        )

    def read(
        self,
        name: str,
        with_hidden: bool = False,
        among: Column | None = None,
        months: Period | None = None,
    ) -> DataFrame:
        """Read a table's current rows. `among` is a predicate on the key that is applied to every scan.

        `months` prunes monthly partitions outside that period. The caller must still filter the rows.
        """
        return union_all(self.read_parts(name, with_hidden, among, months))

    def read_parts(
        self,
        name: str,
        with_hidden: bool = False,
        among: Column | None = None,
        months: Period | None = None,
    ) -> list[DataFrame]:
        """Return the DataFrames that `read` unions. The last is a plain scan with all rows of the latest upsert."""
        table = self._table(name)
        layers = self._layers(name, among, months)

        def exclude_superseded(
            rows: DataFrame, newer_layers: list[DataFrame]
        ) -> DataFrame:
            keys = union_all(newer_layers).select(*table.key)
            if among is not None and self.is_large(name):
                # Prefilter the keys: a slice such as recent days is mostly in newer layers and supersedes few rows.
                keys = KeyFilter.of(rows.select(*table.key)).matching(keys, *table.key)
            elif sum(self._entry(name)["patches"].values()) > SMALL_PATCH_BYTES:
                return anti_join_keys(rows, keys)
            return join_null_safe(rows, keys, table.key, "left_anti")

        parts = []
        if len(layers) > 1:
            parts.append(exclude_superseded(layers[0], layers[1:]))
        if len(layers) > 2:
            parts.append(
                keep_latest(
                    exclude_superseded(union_all(layers[1:-1]), layers[-1:]),
                    table.key,
                    ["_layer"],
                )
            )
        return [
            part.drop("_layer", *(() if with_hidden else table.hidden))
            for part in (*parts, layers[-1])
        ]

    def read_with_superseded(self, name: str, among: Column | None = None) -> DataFrame:
        """Read a table's rows, including those superseded by patches. Requires no shuffle."""
        return union_all(self._layers(name, among)).drop("_layer")

    def candidates(
        self, name: str, keys: DataFrame, among: Column | None = None
    ) -> DataFrame:
        """Return a superset of the current rows matching `keys`, including hidden columns, for use in a join.

        `keys` may contain only the leading key columns. Large tables are prefiltered to the data
        near those keys, so scan and shuffle costs scale with the number of keys.
        """
        table = self._table(name)
        layers = self._layers(name, among)
        rows = union_all(layers)
        if self.is_large(name):
            key_prefix = [column for column in table.key if column in keys.columns]
            rows = prefilter_by_keys(
                rows, keys, key_prefix, stored_bytes=self.size(name)
            )
        # Overwriting a monthly partition can introduce a key that still exists in another partition.
        may_have_duplicates = len(layers) > 1 or table.by_month_of
        return (
            keep_latest(rows, table.key, ["_layer"]) if may_have_duplicates else rows
        ).drop("_layer")

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return only the current rows matching `keys`, including hidden columns. `keys` should be mostly unique."""
        key_columns = self._table(name).key
        return join_null_safe(
            self.candidates(name, keys),
            keys.select(*key_columns),
            key_columns,
            "left_semi",
        )

    def register_views(self) -> None:
        """Register every table as a Spark SQL temporary view."""
        for name in self._entries:
            self.read(name).createOrReplaceTempView(name)

    def _entry(self, name: str) -> dict:
        if name not in self._entries:
            raise MissingTableError(f"no table {name} in {self._root.path}")
        return self._entries[name]

    def _sizes(self, name: str) -> FolderSizes:
        return self._entry(name)["bulk"] | self._entry(name)["patches"]

    def _table(self, name: str) -> Table:
        return Table(**self._entry(name)["table"])

    def _state(self, name: str) -> dict:
        """Return a table's version (last overwrite ID and edit count) and its folders."""
        if name not in self:
            return {"version": None}
        return {
            "version": self._entries[name].get("version", ["", 0]),
            "folders": self.folders(name),
        }

    def _layers(
        self, name: str, among: Column | None = None, months: Period | None = None
    ) -> list[DataFrame]:
        """Return the base data, then each patch from oldest to newest, numbered in the `_layer` column."""
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        base_folders = [
            folder
            for folder in entry["bulk"]
            if months is None or _is_partition_in_period(folder, months)
        ]
        groups = [base_folders, *([patch] for patch in entry["patches"])]
        layers = [
            self._scan(group, schema).withColumn("_layer", F.lit(n))
            for n, group in enumerate(groups)
        ]
        return layers if among is None else [layer.filter(among) for layer in layers]

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *((self._root / folder).path for folder in folders)
        )


class Transaction(Snapshot):
    """A writable snapshot whose changes are isolated until commit.

    Threads may write to different tables concurrently.
    """

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from this transaction's later writes."""
        return Snapshot(
            self._root, deepcopy({"notes": self.notes, "tables": self._entries})
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, mark it up to date with its sources, and return the stored rows."""
        base_folders = self._write_bulk(table, rows)
        schema = rows.schema
        entry = {
            "table": asdict(table),
            "schema": schema.jsonValue(),
            "bulk": base_folders,
            "patches": {},
        }
        self._entries[table.name] = entry | {"version": [uuid4().hex, 0]}
        self.confirm(table)
        return self._scan(base_folders, schema)

    def confirm(self, *tables: Table) -> None:
        """Mark tables as up to date with their sources. Jobs must call this explicitly after incremental writes."""
        for table in tables:
            self._entry(table.name)["basis"] = {
                source: self._state(source) for source in table.sources
            }

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self._entries.pop(name, None)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table or adding new columns as needed, and return the stored rows."""
        if table.name not in self:
            return self.replace(replace(table, sources=()), rows)
        if len(self._entries[table.name]["bulk"]) >= MAX_APPENDED_FOLDERS:
            self._fold_small_folders(table)
        new_folders = self._write_bulk(table, rows)
        entry = self._edited(table)
        entry["bulk"] |= new_folders
        existing_columns = {field["name"] for field in entry["schema"]["fields"]}
        entry["schema"]["fields"] += [
            field.jsonValue()
            for field in rows.schema
            if field.name not in existing_columns
        ]
        return self._scan(new_folders, rows.schema)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert rows (one per key), creating the table if needed, and return the stored rows.

        Only these rows are written, as a patch that supersedes older rows with the same keys. Columns
        missing from an existing table's schema stay in the patch and are visible only to the caller.
        """
        if table.name not in self:
            return self.replace(replace(table, sources=()), rows)
        if len(self._entries[table.name]["patches"]) >= MAX_PATCHES:
            self._fold_patches(table)
        patch = self._write(table, rows)
        self._edited(table)["patches"] |= patch
        return self._scan(patch, rows.schema)

    def replace_month(self, table: Table, month: date, rows: DataFrame) -> DataFrame:
        """Overwrite the monthly partition starting on `month` and return the stored rows.

        All `rows` must fall within that month. Other partitions are untouched. Patch rows for this
        month are removed, and the new rows take precedence over patch rows with the same keys.
        """
        entry = self._edited(table)
        period = Period.month_of(month)
        new_folders = self._write_bulk(table, rows)
        entry["bulk"] = {
            name: size
            for name, size in entry["bulk"].items()
            if not _is_partition_in_period(name, period)
        } | new_folders
        stored_df = self._scan(new_folders, rows.schema)
        if entry["patches"]:
            patch_df = self._patched_rows(table)
            other_months_df = patch_df.filter(
                ~period.contains(table.by_month_of).eqNullSafe(True)
            )
            updated_df = join_null_safe(
                stored_df, patch_df.select(*table.key), table.key, "semi"
            )
            retained_df = join_null_safe(
                other_months_df, stored_df.select(*table.key), table.key, "anti"
            )
            entry["patches"] = self._write(table, updated_df.unionByName(retained_df))
        return stored_df

    def compact(self, name: str) -> None:
        """Rewrite a table with its patches merged in, unless already compacted. Rows and version are unchanged.

        Keyed tables without monthly partitions are range-partitioned by key, so a merge of
        nearby keys can use file statistics to skip the other files.
        """
        table = self._table(name)
        entry = self._entry(name)
        partition_by_range = bool(table.key) and not table.by_month_of
        if entry["patches"] or (partition_by_range and not entry.get("ranged")):
            rows = self.read(name, with_hidden=True)
            rows = rows.repartitionByRange(*table.key) if partition_by_range else rows
            entry.update(
                bulk=self._write_bulk(table, rows),
                patches={},
                ranged=partition_by_range,
            )

    def drop_perished(self) -> None:
        """Drop tables marked `perishable` whose sources have changed."""
        for table in map(self._table, self.names()):
            if table.perishable and not self.is_current(table):
                self.drop(table.name)

    def _edited(self, table: Table) -> dict:
        entry = self._entry(table.name)
        overwrite_id, edit_count = self._state(table.name)["version"]
        entry["version"] = [overwrite_id, edit_count + 1]
        return entry

    def _patched_rows(self, table: Table) -> DataFrame:
        return keep_latest(
            union_all(self._layers(table.name)[1:]), table.key, ["_layer"]
        ).drop("_layer")

    def _fold_small_folders(self, table: Table) -> None:
        """Compact the smaller half of the folders so that streaming appends do not accumulate small files."""
        entry = self._entries[table.name]
        small_folders = sorted(entry["bulk"], key=entry["bulk"].get)[
            : MAX_APPENDED_FOLDERS // 2
        ]
        compacted = self._write_bulk(
            table, self._scan(small_folders, StructType.fromJson(entry["schema"]))
        )
        entry["bulk"] = {
            folder: size
            for folder, size in entry["bulk"].items()
            if folder not in small_folders
        } | compacted

    def _fold_patches(self, table: Table) -> None:
        """Merge the patches into one, or into the base data once they are large enough to justify a full rewrite."""
        entry = self._entries[table.name]
        if sum(entry["patches"].values()) > MAX_PATCH_SHARE * sum(
            entry["bulk"].values()
        ):
            self.compact(table.name)
        else:
            entry["patches"] = self._write(table, self._patched_rows(table))

    def _write_bulk(self, table: Table, rows: DataFrame) -> FolderSizes:
        if not table.by_month_of:
            return self._write(table, rows)
        # Rebalance to avoid small files in each partition while still splitting large months across tasks.
        rebalanced_df = rows.withColumn("month", utc_month(table.by_month_of)).hint(
            "rebalance", "month"
        )
        return self._write(table, rebalanced_df, partition_by="month")

    def _write(
        self, table: Table, rows: DataFrame, partition_by: str | None = None
    ) -> FolderSizes:
        folders = [f"{table.name}/{uuid4().hex}"]
        target = self._root / folders[0]
        if table.key:
            rows = rows.sortWithinPartitions(
                *filter(None, (partition_by, table.key[0]))
            )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        rows.write.parquet(target.path, partitionBy=partition_by, compression=codec)
        if partition_by:
            folders = [
                f"{folders[0]}/{name}"
                for name in target.names()
                if name.startswith(f"{partition_by}=")
            ]
        return {folder: (self._root / folder).size() for folder in folders}


class Warehouse:
    """A collection of tables under one root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "warehouse"))
        self._commits = self.root / "_commits"
        self._version = 0
        self._manifest = json.dumps({"tables": {}, "notes": {}})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self.root, self._newest_manifest())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit, without recording source lineage, and return the stored rows."""
        with self.transaction() as transaction:
            transaction.replace(replace(table, sources=()), rows)
        return transaction.read(table.name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits all writes if the block exits without an exception."""
        manifest = self._newest_manifest()
        version = self._version + 1
        transaction = Transaction(self.root, manifest)
        yield transaction
        transaction.drop_perished()
        manifest_json = json.dumps(manifest)
        if not self._commits.publish_text(_manifest_name(version), manifest_json):
            raise ConcurrentWriteError(
                f"another job committed to {self.root.path} first"
            )
        self._version, self._manifest = version, manifest_json

    def unreferenced_folders(self) -> list[str]:
        """List table folders not referenced by the latest commit: superseded, orphaned or still being written."""
        snapshot = self.snapshot()
        referenced = {
            tuple(f.split("/")[:2])
            for name in snapshot.names()
            for f in snapshot.folders(name)
        }
        return [
            (self.root / name / folder).path
            for name in snapshot.names()
            for folder in (self.root / name).names()
            if (name, folder) not in referenced and re.fullmatch("[0-9a-f]{32}", folder)
        ]

    def _newest_manifest(self) -> dict:
        """Load the latest manifest using exponential search, which relies on consecutive commit versions."""

        def commit_exists(version: int) -> bool:
            return (self._commits / _manifest_name(version)).exists()

        version, step = self._version, 1
        while commit_exists(version + step):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step if commit_exists(version + step) else 0
        if version != self._version:
            self._version, self._manifest = (
                version,
                (self._commits / _manifest_name(version)).read_text(),
            )
        return json.loads(self._manifest)


def _is_partition_in_period(folder: str, period: Period) -> bool:
    return (
        str(period.start.replace(day=1))
        <= folder.rpartition("/month=")[2]
        < str(period.end)
    )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
