"""Audit the raw tables. Rows are checked as exported: duplicates are included and keys are not trimmed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_midnight
from feedmart.functions.parsing import ColumnKind, is_blank, is_full_match
from feedmart.functions.ratios import sum_or_zero
from feedmart.functions.sentiment import LABELS
from feedmart.operators.checks import Check, Probe, count_failures, with_overall_status
from feedmart.operators.frames import create_local_df, union_all
from feedmart.operators.joins import salted_join
from feedmart.period import Period
from feedmart.sources.tables import (
    CHILD_SOURCES,
    COMMENT_SOURCES,
    DATED_SOURCES,
    SOURCES,
    RawTables,
    Source,
)

ERROR = "error"
WARNING = "warning"

_LABEL_SCHEMA = (
    "check_name string, table_name string, column_name string, severity string"
)


def has_blank_key(source: Source) -> Column:
    """Check whether a raw row's primary key or its foreign key to a post is blank."""
    return reduce(or_, (is_blank(F.col(column)) for column in source.id_columns))


def has_invalid_sentiment(source: Source) -> Column:
    """Check whether a raw row's label is blank or not an accepted value, ignoring case and padding."""
    if source not in COMMENT_SOURCES:
        return F.lit(False)
    return ~F.coalesce(
        F.lower(source.typed("predicted_sentiment")).isin(*LABELS), F.lit(False)
    )


def date_finding(source: Source, period: Period) -> Column:
    """Flag a raw timestamp as 'date_format' or 'out_of_period'; return null if it is valid or blank.

    This is stricter than staging: a parseable timestamp in an unexpected format suggests the export changed.
    """
    if not source.time_column:
        return F.lit(None).cast("string")
    raw_timestamp = F.col(source.time_column)
    if source.columns[source.time_column] is ColumnKind.EPOCH:
        has_valid_format = is_full_match(raw_timestamp, r"[0-9]++(?:\.[0-9]++)?")
        seconds = F.substring_index(raw_timestamp, ".", 1).try_cast("long")
        start, end = (
            F.unix_seconds(utc_midnight(day)) for day in (period.start, period.end)
        )
        in_period = F.coalesce(seconds.between(start, end - 1), F.lit(False))
    else:
        has_valid_format = raw_timestamp.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ")
        in_period = period.contains(source.typed(source.time_column))
    return (
        F.when(is_blank(raw_timestamp) | (has_valid_format & in_period), F.lit(None))
        .when(has_valid_format & ~in_period, "out_of_period")
        .otherwise("date_format")
    )


def audit_report(
    spark: SparkSession,
    raw: RawTables,
    period: Period,
    delivered_files: DataFrame | None = None,
) -> DataFrame:
    """Return the `violations` count for each check and whether the audit passed. Warnings never fail it.

    A missing table is an error, and checks that depend on it are skipped. Pass `delivered_files`, with
    the `table_name` and `records` count of each source file, to also reconcile row counts.
    """
    present_sources = [source for source in SOURCES if source.name in raw]
    tables = {
        source.name: raw[source.name].withColumns(
            {
                "invalid_sentiment": has_invalid_sentiment(source),
                "date_finding": date_finding(source, period),
            }
        )
        for source in present_sources
    }
    checks = {
        labels: check
        for source in present_sources
        for labels, check in _build_source_checks(source).items()
        if check.tables <= tables.keys()
    }
    findings = [
        count_failures(spark, tables, checks, _LABEL_SCHEMA).withColumnRenamed(
            "failures", "violations"
        )
    ]
    missing = [
        ("missing_table", source.name, None, ERROR, 1)
        for source in SOURCES
        if source not in present_sources
    ]
    if missing:
        findings.append(
            create_local_df(spark, missing, f"{_LABEL_SCHEMA}, violations long")
        )
    if delivered_files is not None:
        findings.extend(
            _check_row_count(source, raw, delivered_files) for source in present_sources
        )
    is_non_blocking = (F.col("severity") != ERROR) | (F.col("violations") == 0)
    return with_overall_status(union_all(findings), "audit_passed", is_non_blocking)


def suspect_dates(raw: RawTables, period: Period) -> DataFrame:
    """Return raw timestamps that have an unexpected format or fall outside the period."""
    return union_all(
        _select_violation_details(
            raw[source.name],
            source,
            source.time_column,
            check_name=date_finding(source, period),
        )
        for source in DATED_SOURCES
    ).filter(F.col("check_name").isNotNull())


def blank_keys(raw: RawTables) -> DataFrame:
    """Return raw primary and foreign keys that are null, empty or only spaces."""
    return union_all(
        _select_violation_details(
            raw[source.name].filter(is_blank(F.col(column))), source, column
        )
        for source in SOURCES
        for column in source.id_columns
    )


def invalid_sentiments(raw: RawTables) -> DataFrame:
    """Return raw sentiment labels that are blank or not an accepted value."""
    return union_all(
        _select_violation_details(
            raw[source.name].filter(has_invalid_sentiment(source)),
            source,
            "predicted_sentiment",
        )
        for source in COMMENT_SOURCES
    )


def orphans(raw: RawTables) -> DataFrame:
    """Return raw insights and comment rows whose non-blank foreign key matches no raw content key."""
    return union_all(_find_source_orphans(source, raw) for source in CHILD_SOURCES)


def find_duplicate_keys(raw: RawTables) -> DataFrame:
    """Return duplicate keys with their row, load and variant counts. One variant means exact duplicates."""
    return union_all(
        _find_source_duplicate_keys(source, raw[source.name]) for source in SOURCES
    )


def _build_source_checks(source: Source) -> dict[tuple, Check]:
    table = source.name

    def build_row_check(condition: str) -> Check:
        return Check("rows", (Probe(table, condition),))

    def key_probe(table_source: Source, column: str, is_parent: bool = False) -> Probe:
        return Probe(table_source.name, f"trim({column}) != ''", column, is_parent)

    checks = {
        ("blank_key", table, column, ERROR): build_row_check(
            f"{column} IS NULL OR trim({column}) = ''"
        )
        for column in source.id_columns
    }
    checks["duplicate_key", table, source.key, WARNING] = Check(
        "repeated_values", (key_probe(source, source.key),)
    )
    if source in COMMENT_SOURCES:
        checks["invalid_sentiment", table, "predicted_sentiment", ERROR] = (
            build_row_check("invalid_sentiment")
        )
    if source.parent:
        probes = (
            key_probe(source, source.parent_column),
            key_probe(source.parent, source.parent.key, is_parent=True),
        )
        checks["orphan", table, source.parent_column, WARNING] = Check("rows", probes)
    if source.time_column:
        for finding in ("date_format", "out_of_period"):
            checks[finding, table, source.time_column, WARNING] = build_row_check(
                f"date_finding = '{finding}'"
            )
    return checks


def _check_row_count(
    source: Source, raw: RawTables, delivered_files: DataFrame
) -> DataFrame:
    file_counts = delivered_files.filter(F.col("table_name") == source.name).select(
        F.col("records").alias("rows")
    )
    negated_stored_count = raw[source.name].agg((-F.count("*")).alias("rows"))
    return file_counts.unionByName(negated_stored_count).agg(
        F.lit("row_count").alias("check_name"),
        F.lit(source.name).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(ERROR).alias("severity"),
        F.abs(sum_or_zero("rows")).alias("violations"),
    )


def _select_violation_details(
    df: DataFrame, source: Source, column: str, **details: Column
) -> DataFrame:
    return df.select(
        F.lit(source.name).alias("table_name"),
        "row_id",
        F.lit(column).alias("column_name"),
        *(value.alias(name) for name, value in details.items()),
        F.col(column).alias("raw_value"),
    )


def _find_source_orphans(source: Source, raw: RawTables) -> DataFrame:
    foreign_key = source.parent_column
    children = (
        raw[source.name]
        .filter(~is_blank(F.col(foreign_key)))
        .select("row_id", foreign_key)
    )
    parents = raw[source.parent.name].select(
        F.col(source.parent.key).alias(foreign_key), F.lit(True).alias("known")
    )
    joined = salted_join(
        children, parents.distinct(), [foreign_key], spread_by=["row_id"], how="left"
    )
    return _select_violation_details(
        joined.filter(F.col("known").isNull()), source, foreign_key
    )


def _find_source_duplicate_keys(source: Source, df: DataFrame) -> DataFrame:
    non_key_values = F.struct(
        *(column for column in source.columns if column != source.key)
    )
    return (
        df.filter(~is_blank(F.col(source.key)))
        .groupBy(
            F.lit(source.name).alias("table_name"), F.col(source.key).alias("key_value")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loaded_at").alias("loads"),
            F.count_distinct(non_key_values).alias("variants"),
        )
        .filter(F.col("row_count") > 1)
    )
