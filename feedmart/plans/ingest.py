"""Validate CSV deliveries and load the accepted ones into the five string-typed raw tables.

Each delivery is loaded atomically, so that comments never arrive without their content.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently
from feedmart.errors import RejectedDeliveryError, RowCountError
from feedmart.functions.csv_text import is_well_quoted, split_fields
from feedmart.functions.ratios import sum_or_zero
from feedmart.operators.frames import union_all
from feedmart.operators.running import sum_before, with_running_aggregates
from feedmart.sources.raw import FINISHED_LOADS
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import SOURCES, Source
from feedmart.sources.warehouse import Snapshot, Table, Transaction

FILE_KEY = ["delivery_id", "table_name"]
LAST_ROW_ID = "last_row_id"
RECORDS_PER_STRETCH = 50_000
MAX_NAMED_FILES = 1_000

DELIVERY_FILES = Table(
    "delivery_files",
    hidden=("header", "header_position", "last_position", "ids_before"),
)


def parse_records(records: DataFrame) -> DataFrame:
    """Split the records from `sources.deliveries` into `fields` and check their quoting."""
    record = F.col("record")
    return records.select(
        *FILE_KEY,
        F.col("position").cast("long"),
        split_fields(record).alias("fields"),
        is_well_quoted(record).alias("well_quoted"),
        "bad_line",
    )


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Return one row per delivered file with its header and the record statistics used for validation."""
    return parsed.groupBy(*FILE_KEY).agg(
        F.coalesce(F.min_by("fields", "position"), F.array()).alias("header"),
        F.min("position").alias("header_position"),
        F.max("position").alias("last_position"),
        F.greatest(F.count("position") - 1, F.lit(0)).alias("records"),
        F.max(F.array_size("fields")).alias("widest"),
        F.bool_and("well_quoted").alias("well_quoted"),
        F.min("bad_line").alias("first_bad_line"),
    )


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Assign a `status` to each of a delivery's five expected files and accept the delivery if all are ok."""
    summary = F.struct(*(column for column in files.columns if column not in FILE_KEY))
    entry = F.when(F.isnotnull("table_name"), F.struct("table_name", summary))
    required_columns = F.create_map(
        *(F.lit(part) for s in SOURCES for part in (s.name, sorted(s.required)))
    )
    expected_files = (
        files.groupBy("delivery_id")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("files"))
        .select("*", F.explode(required_columns).alias("table_name", "required"))
        .withColumn("file", F.try_element_at("files", "table_name"))
    )
    missing_columns = F.array_except("required", "file.header")
    status = (
        F.when(F.isnull("file"), "missing_file")
        .when(F.isnotnull("file.first_bad_line"), "undecodable")
        .when(
            ~F.col("file.well_quoted")
            | (F.col("file.widest") > F.array_size("file.header")),
            "malformed",
        )
        .when(F.array_size(missing_columns) > 0, "missing_columns")
        .when(F.col("file.records") == 0, "no_rows")
        .otherwise("ok")
    )
    return expected_files.withColumn("status", status).select(
        *FILE_KEY,
        "status",
        F.when(
            F.col("status") == "missing_columns", F.array_join(missing_columns, ", ")
        ).alias("missing_columns"),
        "file.first_bad_line",
        F.when(
            ~F.col("status").isin("malformed", "undecodable"), F.col("file.records")
        ).alias("records"),
        F.bool_and(F.col("status") == "ok")
        .over(Window.partitionBy("delivery_id"))
        .alias("accepted"),
        "file.header",
        "file.header_position",
        "file.last_position",
    )


def validate(records: DataFrame) -> DataFrame:
    """Return the `status`, error details, record count and `accepted` flag per delivery and expected file."""
    return validate_deliveries(summarise_files(parse_records(records))).drop(
        *DELIVERY_FILES.hidden
    )


def detect_column_drift(records: DataFrame) -> DataFrame:
    """Detect schema drift in valid files: missing source columns ('absent') and extra ones ('undocumented').

    Validation requires only three columns, so a renamed metric would silently load as null.
    Each finding includes the number of affected `files` and `records` and its first and last delivery.
    """
    columns_by_table = F.create_map(
        *(F.lit(part) for s in SOURCES for part in (s.name, list(s.columns)))
    )
    expected = columns_by_table[F.col("table_name")]
    findings = F.create_map(
        F.lit("absent"),
        F.array_except(expected, "header"),
        F.lit("undocumented"),
        F.array_except("header", expected),
    )
    return (
        validate_deliveries(summarise_files(parse_records(records)))
        .filter(F.col("status") == "ok")
        .select("*", F.explode(findings).alias("finding", "names"))
        .withColumn("column_name", F.explode("names"))
        .groupBy("table_name", "column_name", "finding")
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("delivery_id").alias("first_delivery"),
            F.max("delivery_id").alias("last_delivery"),
        )
    )


def reserve_row_ids(files: DataFrame, used: int = 0) -> DataFrame:
    """Add the row id offset `ids_before`: the ids already `used` plus those of the table's earlier deliveries.

    A record's id is the offset plus its position, so ids increase across deliveries and within each file.
    Staging therefore keeps the later record when it deduplicates by key.
    """
    reserved = with_running_aggregates(
        files, ["table_name"], ["delivery_id"], ids_before=sum_before("last_position")
    )
    return reserved.withColumn("ids_before", F.col("ids_before") + used)


def join_to_files(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join records to their file's metadata. `files` must include `last_position`.

    Each file row is replicated per bucket of record positions to spread a large file across tasks.
    """

    def get_bucket(position: str) -> Column:
        return F.floor(F.zeroifnull(position) / RECORDS_PER_STRETCH)

    buckets = files.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), get_bucket("last_position")))
    )
    return (
        parsed.withColumn("stretch", get_bucket("position"))
        .join(buckets, [*FILE_KEY, "stretch"])
        .drop("stretch")
    )


def raw_rows(
    source: Source, parsed: DataFrame, files: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Return a source's records from accepted files, mapped to its schema using each file's header.

    Undocumented columns are preserved as strings in the `extra_columns` map.
    """
    matches_source = F.col("table_name") == source.name
    offsets = F.transform(F.lit(list(source.columns)), _header_offset)
    undocumented = F.array_except("header", F.lit(list(source.columns)))
    layouts = files.filter(matches_source & F.col("accepted")).select(
        *FILE_KEY,
        "header_position",
        "last_position",
        "ids_before",
        offsets.alias("offsets"),
        undocumented.alias("extra_names"),
        F.transform(undocumented, _header_offset).alias("extra_offsets"),
    )
    extra_values = F.transform("extra_offsets", lambda offset: F.get("fields", offset))
    return (
        join_to_files(parsed.filter(matches_source), layouts)
        .filter(F.col("position") > F.col("header_position"))
        .select(
            (F.col("ids_before") + F.col("position")).alias("row_id"),
            F.lit(loaded_at).alias("loaded_at"),
            *(
                F.expr(f"get(fields, offsets[{n}]) AS `{name}`")
                for n, name in enumerate(source.columns)
            ),
            "delivery_id",
            F.map_from_arrays("extra_names", extra_values).alias("extra_columns"),
        )
    )


def load_accepted(
    transaction: Transaction, parsed: DataFrame, files: DataFrame, replace: bool
) -> dict[str, int]:
    """Write the accepted files' records to the raw tables, then verify and return the row counts."""
    loaded_at = datetime.now(timezone.utc)
    write_table = transaction.replace if replace else transaction.append
    accepted_counts = [
        sum_or_zero(
            F.when(
                F.col("accepted") & (F.col("table_name") == s.name), F.col("records")
            )
        ).alias(s.name)
        for s in SOURCES
    ]
    last_row_id = F.max(F.col("ids_before") + F.col("last_position"))
    totals = files.agg(last_row_id.alias(LAST_ROW_ID), *accepted_counts).first()
    transaction.notes[LAST_ROW_ID] = max(
        totals[LAST_ROW_ID] or 0, transaction.notes.get(LAST_ROW_ID, 0)
    )

    def load_source(source: Source) -> tuple[str, int]:
        row_count = write_table(
            Table(source.name), raw_rows(source, parsed, files, loaded_at)
        ).count()
        if row_count != totals[source.name]:
            raise RowCountError(
                f"{source.name}: the files hold {totals[source.name]} records, {row_count} were stored"
            )
        return source.name, row_count

    return dict(map_concurrently(transaction.spark, load_source, SOURCES))


def ingest(
    transaction: Transaction, records: DataFrame, require_all: bool = False
) -> dict[str, int]:
    """Overwrite the raw tables with the accepted deliveries and return the row count per table.

    Rejection reasons are recorded in the `delivery_files` table. With `require_all`, raise if any
    delivery is rejected or there are no deliveries, leaving the existing tables unchanged.
    """
    parsed = materialize(parse_records(records), partition_by="table_name")
    files = transaction.replace(
        DELIVERY_FILES, reserve_row_ids(validate_deliveries(summarise_files(parsed)))
    )
    if require_all:
        _require_accepted(files)
    if FINISHED_LOADS.name in transaction:
        transaction.replace(
            FINISHED_LOADS, transaction.read(FINISHED_LOADS.name).limit(0)
        )
    return load_accepted(transaction, parsed, files, replace=True)


def load_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the validation result and stored row count per delivery and expected file of the last ingest."""
    stored = union_all(
        snapshot.read(s.name).select("delivery_id", F.lit(s.name).alias("table_name"))
        for s in SOURCES
    )
    return (
        snapshot.read(DELIVERY_FILES.name)
        .join(stored.groupBy(*FILE_KEY).count(), FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "status",
            "first_bad_line",
            "accepted",
            F.zeroifnull("count").alias("stored_rows"),
        )
    )


def reconcile_row_counts(
    snapshot: Snapshot, validation_results: DataFrame
) -> DataFrame:
    """Compare each readable file's record count with its stored row count. A missing table is an error."""
    existing_tables = [source.name for source in SOURCES if source.name in snapshot]
    files = validation_results.filter(F.isnotnull("records")).select(
        *FILE_KEY, F.col("records").alias("source_rows"), F.lit(0).alias("stored_rows")
    )
    stored = [
        snapshot.read(name).select(
            "delivery_id",
            F.lit(name).alias("table_name"),
            F.lit(1).alias("stored_rows"),
        )
        for name in existing_tables
    ]
    is_reconciled = (F.col("missing_rows") == 0) & F.col("table_name").isin(
        existing_tables
    )
    return (
        union_all([files, *stored], fill_missing=True)
        .groupBy(*FILE_KEY)
        .agg(
            sum_or_zero("source_rows").alias("source_rows"),
            F.sum("stored_rows").alias("stored_rows"),
        )
        .withColumn("missing_rows", F.col("source_rows") - F.col("stored_rows"))
        .withColumn("severity", F.when(is_reconciled, "ok").otherwise("error"))
    )


def column_totals(snapshot: Snapshot) -> DataFrame:
    """Return control totals for the raw tables: rows, non-empty values and characters per source column."""

    def build_totals(column: str) -> Column:
        return F.expr(
            f"struct('{column}' AS column_name, count(*) AS loaded_rows, "
            f"count_if(`{column}` != '') AS filled_values, coalesce(sum(length(`{column}`)), 0) AS characters)"
        )

    return union_all(
        snapshot.read(source.name)
        .agg(F.array(*map(build_totals, source.columns)).alias("columns"))
        .select(F.lit(source.name).alias("table_name"), F.inline("columns"))
        for source in SOURCES
    )


def _require_accepted(files: DataFrame) -> None:
    if files.isEmpty():
        raise RejectedDeliveryError("there is no delivery", 0)
    invalid_files = files.filter(F.col("status") != "ok")
    if rejected := invalid_files.select("delivery_id").distinct().count():
        path = F.concat_ws("/", "delivery_id", F.concat("table_name", F.lit(".csv")))
        message = F.concat_ws(
            " ",
            path,
            "status",
            "missing_columns",
            F.concat(F.lit("in line "), "first_bad_line"),
        )
        details = "\n".join(
            row[0]
            for row in invalid_files.orderBy(*FILE_KEY)
            .select(message)
            .take(MAX_NAMED_FILES)
        )
        raise RejectedDeliveryError(
            f"rejected deliveries: {rejected}; nothing was replaced\n{details}",
            rejected,
        )


def _header_offset(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the header, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")
