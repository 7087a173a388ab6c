"""Read delivered CSV files as rows of `delivery_id`, `table_name`, `position`, `record` and `bad_line`.

A delivery is one export of all five sources. `position` increases within a file, and the first record
is its header. A row with a null record either marks that its file exists, so empty files can be
validated, or reports a `bad_line` that is not valid UTF-8. Unrecognised files also have a null table name.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.errors import ConfigurationError
from feedmart.functions.csv_text import first_undecodable_line, split_records
from feedmart.sources.csv_blocks import normalize_path, split_csv_records
from feedmart.sources.folders import Location, list_scan_files
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import SOURCES

log = logging.getLogger(__name__)

EXPORTS_TABLE = "csv_exports"
EXPORTS_SCHEMA = "delivery_id long, file_name string, body string"

_TABLE_FILES = [f"{source.name}.csv" for source in SOURCES]
_DELIVERY_FOLDER_PATTERN = r"^\D*(\d{1,18})\z"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the folder's exports table if it exists, otherwise from its CSV files."""
    if (Location(spark, folder) / f"{EXPORTS_TABLE}.parquet").exists():
        return split_export_records(read_exports(spark, folder))
    return read_delivery_folders(spark, folder)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exports table, which holds one delivered file per row."""
    return spark.read.schema(EXPORTS_SCHEMA).parquet(
        f"{folder}/{EXPORTS_TABLE}.parquet"
    )


def export_table_name() -> Column:
    """Return the raw table name for a row of the exports table, or null for an unrecognised file."""
    return _parse_table_name(F.col("file_name"))


def split_export_records(exports: DataFrame) -> DataFrame:
    """Split string or binary file bodies into CSV records, deduplicating files that are listed twice.

    Deduplication runs per record, so the same shuffle also distributes a large file across all tasks.
    """
    table = export_table_name()
    text = F.col("body").cast("string")
    files = exports.select(
        "delivery_id",
        table.alias("table_name"),
        first_undecodable_line(F.col("body")).alias("bad_line"),
        F.when(table.isNotNull() & F.is_valid_utf8(text), split_records(text)).alias(
            "records"
        ),
    )
    return (
        files.select("*", F.posexplode_outer("records").alias("position", "record"))
        .drop("records")
        .distinct()
    )


def read_delivery_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from `<folder>/<delivery number>/<table>.csv`; files directly in `folder` are delivery 0.

    Files are read in blocks, so a file of any size is split across tasks, even with quoted line breaks.
    """
    root = Location(spark, folder)
    if not root.exists():
        raise ConfigurationError(f"there is no folder {folder}")
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    files = _validate_delivery_files(
        root, materialize(_identify_files(root, list_scan_files(text_df)))
    )
    records = split_csv_records(
        text_df.filter(F.col("_metadata.file_name").isin(*_TABLE_FILES)), files
    )
    return records.unionByName(files.drop("path"), allowMissingColumns=True)


def _identify_files(root: Location, listing: DataFrame) -> DataFrame:
    """Return each file's `path`, with `delivery_id` and `table_name` parsed from it where possible."""
    path = normalize_path(F.col("path"))
    parts = F.split(F.url_decode(path), "/")
    relative_depth = F.size(parts) - root.depth() - 1
    table = _parse_table_name(F.element_at(parts, -1))
    folder_number = F.regexp_extract(
        F.element_at(parts, -2), _DELIVERY_FOLDER_PATTERN, 1
    ).try_cast("long")
    delivery_id = F.when(relative_depth == 1, folder_number).when(
        (relative_depth <= 0) & table.isNotNull(), 0
    )
    return listing.select(
        path.alias("path"), delivery_id.alias("delivery_id"), table.alias("table_name")
    )


def _validate_delivery_files(root: Location, files: DataFrame) -> DataFrame:
    """Return the files that belong to a delivery. Raise if there are none, or a delivery has two for one table."""
    has_delivery = F.isnotnull("delivery_id")
    has_table = F.isnotnull("table_name")
    file_counts = files.groupBy("delivery_id", "table_name").agg(
        F.count("*").alias("files"), F.min("path").alias("path")
    )
    summary = file_counts.agg(
        F.bool_or(has_delivery).alias("has_deliveries"),
        F.min(
            F.when(
                has_delivery & has_table & (F.col("files") > 1),
                F.struct("table_name", "delivery_id"),
            )
        ).alias("doubled"),
        F.sum(F.when(has_table & ~has_delivery, F.col("files"))).alias("misplaced"),
        F.min(F.when(has_table & ~has_delivery, F.col("path"))).alias("example"),
    ).first()
    if summary.misplaced:
        log.warning(
            "%d files outside numbered folders are passed over, such as %s",
            summary.misplaced,
            summary.example,
        )
    if duplicate := summary.doubled:
        raise ConfigurationError(
            f"several folders hold {duplicate.table_name}.csv of delivery {duplicate.delivery_id}"
        )
    if not summary.has_deliveries:
        raise ConfigurationError(f"there are no deliveries in {root.path}")
    return files.filter(has_delivery)


def _parse_table_name(file_name: Column) -> Column:
    return F.when(file_name.isin(*_TABLE_FILES), F.substring_index(file_name, ".", 1))
