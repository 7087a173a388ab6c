"""SCD Type 2 history of the metrics that deduplication discards, used to compare content at the same age."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import shift_timestamp
from feedmart.functions.ratios import ratio
from feedmart.models import staging
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.frames import explode_non_null, union_all
from feedmart.operators.ranking import keep_latest
from feedmart.period import Period
from feedmart.sources.tables import LINEAGE_COLUMNS, RawTables
from feedmart.sources.warehouse import Table

METRIC_HISTORY = Table("metric_history")
TRACKED_METRICS = ("likes", "reach", "views")
EARLY_AGE = timedelta(hours=72)


def metric_history(raw: RawTables) -> DataFrame:
    """Return every version of each content item's likes, reach and views with its load-time validity interval.

    Snapshots are first deduplicated to one per load, so each window partition is bounded by the number of loads.
    """
    exports = (
        staging.insight_versions(raw),
        staging.post_versions(raw).withColumnRenamed("video_views", "views"),
    )
    snapshots_df = keep_latest(
        union_all(
            df.select(*CONTENT_KEY, *TRACKED_METRICS, *LINEAGE_COLUMNS)
            for df in exports
        ),
        [*CONTENT_KEY, "loaded_at"],
        ["row_id"],
    )
    load_window = Window.partitionBy(*CONTENT_KEY).orderBy("loaded_at")
    metrics = F.struct(*TRACKED_METRICS)
    return (
        snapshots_df.withColumn(
            "opens_version", ~metrics.eqNullSafe(F.lag(metrics).over(load_window))
        )
        .filter("opens_version")
        .select(
            "platform",
            "content_id",
            F.row_number().over(load_window).alias("version"),
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(load_window).alias("valid_to"),
            *TRACKED_METRICS,
        )
    )


def early_reach(
    content_df: DataFrame,
    history_df: DataFrame,
    period: Period,
    age: timedelta = EARLY_AGE,
) -> DataFrame:
    """Compare each content item's reach as of `age` after publication with its latest reach."""
    as_of_time = shift_timestamp("published_at", age)
    versions_df = history_df.select(
        *(F.col(column).alias(f"version_{column}") for column in CONTENT_KEY),
        F.col("valid_from").alias("known_since"),
        "valid_to",
        F.col("reach").alias("early_reach"),
    )
    join_conditions = [
        *(F.col(column) == F.col(f"version_{column}") for column in CONTENT_KEY),
        F.col("known_since") <= as_of_time,
        F.isnull("valid_to") | (F.col("valid_to") > as_of_time),
    ]
    return (
        content_df.filter(period.contains("published_at"))
        .join(versions_df, join_conditions, "left")
        .select(
            "platform",
            "content_id",
            "account_name",
            "known_since",
            "early_reach",
            F.col("reach").alias("latest_reach"),
            ratio(F.col("early_reach"), F.col("reach")).alias("early_share"),
        )
    )


def metric_regressions(history_df: DataFrame) -> DataFrame:
    """Find loads where a content item's likes, reach or views decreased, which cumulative counts should never do."""
    version_window = Window.partitionBy(*CONTENT_KEY).orderBy("version")
    regression_exprs = (
        F.when(
            F.col(metric) < F.col(f"earlier.{metric}"),
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(f"earlier.{metric}").alias("previous_value"),
                F.col(metric).alias("value"),
            ),
        )
        for metric in TRACKED_METRICS
    )
    lag_df = history_df.withColumn(
        "earlier", F.lag(F.struct(*TRACKED_METRICS)).over(version_window)
    )
    return explode_non_null(
        lag_df,
        regression_exprs,
        "platform",
        "content_id",
        F.col("valid_from").alias("loaded_at"),
    )
