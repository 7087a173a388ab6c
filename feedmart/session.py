"""Spark session setup for the CLI.

The library works in any session: no result depends on the session's time zone or on
`SETTINGS`. These settings only improve performance or reduce memory use.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

FORCE_SETTING = "spark.feedmart.force"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A job has more stages than the default codegen cache holds, and a streaming query's isolated
    # class loader would recompile them all on every start.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("feedmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_force_enabled(spark: SparkSession) -> bool:
    """Return whether the user allows marts that are stale or have failed their data tests."""
    return spark.conf.get(FORCE_SETTING, "false").lower() == "true"
