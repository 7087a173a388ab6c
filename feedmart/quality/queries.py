"""Entry points for running data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.models import staging
from feedmart.models.layers import CachedModels, open_models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.quality import (
    arrivals,
    audit,
    classifier,
    coverage,
    monitoring,
    violations,
)
from feedmart.quality.data_tests import run_tests
from feedmart.sources.raw import RawFolder
from feedmart.sources.warehouse import Warehouse


def raw_audit_report(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Report blank and duplicate keys, invalid labels, orphans and suspect dates in raw tables, with a status."""
    return audit.audit_report(spark, RawFolder(spark, folder), period)


def audit_dates(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return raw timestamps that have an unexpected format or fall outside the period."""
    return audit.suspect_dates(RawFolder(spark, folder), period)


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate raw keys, distinguishing exact duplicates from conflicting versions."""
    return audit.find_duplicate_keys(RawFolder(spark, folder))


def audit_blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows with a blank primary key or a blank foreign key to a post."""
    return audit.blank_keys(RawFolder(spark, folder))


def audit_invalid_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw comment rows whose sentiment label is blank or not an accepted value."""
    return audit.invalid_sentiments(RawFolder(spark, folder))


def audit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw insight and comment rows whose foreign key, as exported, matches no content."""
    return audit.orphans(RawFolder(spark, folder))


def check_staging_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts for the 39 data tests of the staging layer."""
    return run_tests(spark, open_models(spark, folder), ["staging"]).drop("layer")


def check_harmonised_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts for the 24 data tests of the cross-platform layer."""
    return run_tests(spark, open_models(spark, folder), ["intermediate"]).drop("layer")


def check_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts for the 24 data tests of the marts."""
    return run_tests(spark, open_models(spark, folder, CachedModels), ["marts"]).drop(
        "layer"
    )


def missing_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return content and comments with a null in a required column."""
    models = open_models(spark, folder)
    return violations.missing_required_values(
        models.publications, models.comment_sentiment
    )


def shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return ids that violate uniqueness in the marts because they occur on both platforms."""
    models = open_models(spark, folder)
    return violations.shared_ids(models.publications, models.comment_versions)


def unaccepted_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and time range of each sentiment label outside the three accepted values."""
    return violations.unaccepted_labels(open_models(spark, folder).comment_sentiment)


def staged_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return insights and comments excluded from the reports because they match no content."""
    models = open_models(spark, folder)
    return violations.staged_orphans(
        models.publications,
        models.insights,
        models.comment_sentiment,
        models.comment_versions,
    )


def confidence_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments whose classifier confidence is outside [0, 1]."""
    return violations.confidence_out_of_range(
        open_models(spark, folder).comment_sentiment
    )


def negative_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return every negative value among the tested content metrics."""
    models = open_models(spark, folder)
    return violations.negative_metrics(models.media, models.posts).drop("platform")


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and cleanliness of every source column in the raw tables."""
    return monitoring.profile_columns(spark, RawFolder(spark, folder))


def row_funnel(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Reconcile raw row counts: how many rows reach the reports and how many each step drops."""
    return coverage.row_funnel(RawFolder(spark, folder), period)


def zeroed_engagement(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return content reported with an engagement rate of 0 only because a metric is missing."""
    return coverage.zeroed_engagement(
        open_models(spark, folder).unified_content, period
    )


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late content and comments first arrive, to size the lookback window of incremental runs."""
    return arrivals.load_lateness(RawFolder(spark, folder))


def load_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each table's daily row count with its baseline to detect missing, low or high volume loads."""
    return arrivals.load_volumes(RawFolder(spark, folder))


def parent_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often, and by how long, insights and comments arrive before their parent content."""
    return arrivals.parent_waits(RawFolder(spark, folder))


def metric_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return content whose like or comment counts differ between the exports."""
    models = open_models(spark, folder)
    return monitoring.metric_disagreements(
        models.instagram_metrics, models.posts, models.sentiment_counts
    )


def label_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report how sentiment labels change when comments are re-exported."""
    return classifier.label_revisions(
        staging.comment_versions(RawFolder(spark, folder))
    )


def sentiment_drift(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Measure month-over-month drift in the classifier's label distribution and confidence."""
    return classifier.sentiment_drift(
        open_models(spark, folder).comment_sentiment, period
    )


def label_review_sample(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return a deterministic, weighted, stratified sample of comments for manual label review."""
    return classifier.label_review_sample(
        open_models(spark, folder, CachedModels).comment_sentiment, period
    )
