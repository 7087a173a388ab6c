"""Audit raw rows as they arrive, so that a bad load is detected before the next build."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parsing import is_blank
from feedmart.incremental.changes import (
    increment_counts,
    merge_earliest,
    to_signed_rows,
)
from feedmart.operators.frames import union_all
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.quality.audit import (
    ERROR,
    WARNING,
    date_finding,
    has_blank_key,
    has_invalid_sentiment,
)
from feedmart.sources.tables import LINEAGE_COLUMNS, SOURCES, RawTables, Source
from feedmart.sources.warehouse import Snapshot, Table, Transaction
from feedmart.streaming.job import RawStreamJob

FIRST_SEEN_KEYS = Table("first_sightings", ["key_value", "table_name"])
LOAD_FINDINGS = Table("load_findings", ["loaded_at", "table_name"])


@dataclass
class LoadAudit(RawStreamJob):
    """Counts blank keys, duplicate keys, invalid sentiment labels and suspect dates per load.

    Every row with a key is counted as a duplicate, then one is subtracted for each key from the load
    where it first occurred. Keys are retained indefinitely, so they are kept in a table, not a state store.
    """

    period: Period = ANALYSIS_PERIOD

    name = "load_audit"
    sources = SOURCES

    def merge(self, transaction: Transaction, raw_tables: RawTables) -> None:
        findings_df = union_all(
            self._findings(source, raw_tables[source.name]) for source in SOURCES
        )
        keys_df = findings_df.filter(F.col("repeated_keys") == 1).select(
            *FIRST_SEEN_KEYS.key, *LINEAGE_COLUMNS
        )
        first_seen_changes_df = to_signed_rows(
            merge_earliest(transaction, FIRST_SEEN_KEYS, keys_df)
        )
        adjustments_df = first_seen_changes_df.select(
            *LOAD_FINDINGS.key, (-F.col("sign")).alias("repeated_keys")
        )
        deltas_df = union_all(
            [findings_df.drop("key_value", "row_id"), adjustments_df], fill_missing=True
        )
        increment_counts(transaction, LOAD_FINDINGS, deltas_df)

    def result(self, snapshot: Snapshot) -> DataFrame:
        severity = (
            F.when(F.greatest("blank_keys", "invalid_sentiments") > 0, ERROR)
            .when(F.greatest("repeated_keys", "suspect_dates") > 0, WARNING)
            .otherwise("ok")
        )
        return snapshot.read(LOAD_FINDINGS.name).withColumn("severity", severity)

    def _findings(self, source: Source, raw_df: DataFrame) -> DataFrame:
        flags = {
            "row_count": F.lit(True),
            "blank_keys": has_blank_key(source),
            "repeated_keys": ~is_blank(F.col(source.key)),
            "invalid_sentiments": has_invalid_sentiment(source),
            "suspect_dates": F.isnotnull(date_finding(source, self.period)),
        }
        return raw_df.select(
            F.lit(source.name).alias("table_name"),
            *LINEAGE_COLUMNS,
            F.col(source.key).alias("key_value"),
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )
