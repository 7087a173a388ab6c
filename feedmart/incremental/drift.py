"""Detect drift between the current raw tables and previously stored marts or report results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.models.layers import MARTS, Models
from feedmart.operators.frames import union_all
from feedmart.period import Period
from feedmart.reports import questions
from feedmart.sources.warehouse import Snapshot, Table


def restated_answers(previous: Models, current: Models, period: Period) -> DataFrame:
    """Return accounts whose best weekday, best format or most negative platform differs between two data versions.

    The `change` column marks each answer as 'new', 'withdrawn' or 'changed'.
    """
    sides = {"earlier": previous, "current": current}
    # Wrap the answer in a struct to distinguish a null value (e.g. a null format) from a missing answer.
    answers_df = union_all(
        (
            _compute_report_results(models, period).withColumn(side, F.struct("answer"))
            for side, models in sides.items()
        ),
        fill_missing=True,
    )
    change_type = (
        F.when(F.isnull("earlier"), "new")
        .when(F.isnull("current"), "withdrawn")
        .otherwise("changed")
    )
    return (
        answers_df.groupBy("report", "account_name")
        .agg(*(F.max(side).alias(side) for side in sides))
        .filter(~F.col("earlier").eqNullSafe(F.col("current")))
        .select(
            "report",
            "account_name",
            change_type.alias("change"),
            *(F.col(f"{side}.answer").alias(f"{side}_answer") for side in sides),
        )
    )


def detect_mart_drift(stored: Snapshot, rebuilt: Snapshot) -> DataFrame:
    """Return mart rows that are 'missing', 'surplus' or 'stale' compared with a full build.

    Incremental merges match a full build only if every load was merged, which this check verifies.
    """
    return union_all(
        _diff_mart(mart, stored.read(mart.name), rebuilt.read(mart.name))
        for mart in MARTS
    )


def _compute_report_results(models: Models, period: Period) -> DataFrame:
    content_df = models.content_performance
    counts_df = models.sentiment_counts
    reports = {
        "best_weekday": (questions.best_weekday(content_df, period), "weekday_name"),
        "best_format": (questions.best_format(content_df, period), "content_format"),
        "most_negative_platform": (
            questions.most_negative_platform(content_df, counts_df, period),
            "platform",
        ),
    }
    return union_all(
        report_df.select(
            F.lit(report_name).alias("report"),
            "account_name",
            F.col(answer_column).alias("answer"),
        )
        for report_name, (report_df, answer_column) in reports.items()
    )


def _diff_mart(mart: Table, stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    id_column, platform = mart.key
    row_struct = F.struct(*rebuilt_df.columns)
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rebuilt"), "surplus")
        .when(F.col("stored") != F.col("rebuilt"), "stale")
    )
    return (
        stored_df.select(*mart.key, row_struct.alias("stored"))
        .join(
            rebuilt_df.select(*mart.key, row_struct.alias("rebuilt")), mart.key, "full"
        )
        .select(
            F.lit(mart.name).alias("mart"),
            platform,
            F.col(id_column).alias("record_id"),
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )
