"""Entry points for fitting models on a data folder.

Predictive models train on content published before `holdout_start` and score the later content.
Models and metrics are written to the `output` warehouse, by default a new one in the shared scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedmart.learning import (
    anomalies,
    backlash,
    effects,
    engagement,
    forecast,
    reach,
    segments,
)
from feedmart.learning.evaluation import (
    HOLDOUT_START,
    area_under_roc,
    published_before,
    report_quality,
)
from feedmart.models.layers import open_models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.sources.scratch import materialize
from feedmart.sources.warehouse import Table, Warehouse


def adjusted_effects(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Estimate the effects of account, weekday and format on engagement, which are confounded in raw means."""
    return effects.estimate_adjusted_effects(
        open_models(spark, folder).content_performance, period
    )


def predict_engagement_rate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the engagement rate of holdout content from pre-publication features."""
    models = open_models(spark, folder)
    train_df, holdout_df = _split_train_holdout(
        engagement.examples(models.content_performance, models.media, period),
        holdout_start,
    )
    with Warehouse(spark, output).transaction() as transaction:
        scored_df = engagement.EngagementModel.train(transaction, train_df).predict(
            holdout_df
        )
        columns = ("platform", "content_id", "engagement_rate", "predicted_rate")
        predictions = transaction.replace(
            Table("engagement_predictions"), scored_df.select(*columns)
        )
        report_quality(
            transaction,
            "engagement_model",
            engagement.evaluate_predictions(predictions, train_df),
        )
    return predictions


def recommend_posting_slots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Recommend three weekly posting slots per account, which may include slots it has never used."""
    models = open_models(spark, folder)
    train_df, _ = _split_train_holdout(
        engagement.examples(models.content_performance, models.media, period),
        holdout_start,
    )
    with Warehouse(spark, output).transaction() as transaction:
        return engagement.EngagementModel.train(transaction, train_df).best_slots()


def predict_negative_reception(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that each holdout content item receives at least 30% negative comments."""
    models = open_models(spark, folder)
    train_df, holdout_df = _split_train_holdout(
        backlash.build_examples(models.publications, models.sentiment_counts, period),
        holdout_start,
    )
    with Warehouse(spark, output).transaction() as transaction:
        scored_df = backlash.BacklashModel.train(transaction, train_df).predict(
            holdout_df
        )
        columns = ("platform", "content_id", "badly_received", "risk")
        predictions = transaction.replace(
            Table("backlash_predictions"), scored_df.select(*columns)
        )
        report_quality(
            transaction,
            "backlash_model",
            area_under_roc(predictions, "risk", "badly_received"),
        )
    return predictions


def impute_missing_reach(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Impute missing reach, and estimate reach for holdout content to measure the error."""
    estimates = reach.estimate_reach(
        open_models(spark, folder).content_performance, period, holdout_start
    )
    with Warehouse(spark, output).transaction() as transaction:
        estimates = transaction.replace(Table("reach_estimates"), estimates)
        report_quality(
            transaction, "reach_model", reach.evaluate_reach_estimates(estimates)
        )
    return estimates


def forecast_comment_volume(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Forecast each account's daily comments for the period's last four weeks from the preceding days."""
    models = open_models(spark, folder)
    forecasts = forecast.forecast_comments(
        models.publications, models.comment_sentiment, period
    )
    with Warehouse(spark, output).transaction() as transaction:
        forecasts = transaction.replace(Table("comment_forecasts"), forecasts)
        report_quality(
            transaction, "forecast_model", forecast.evaluate_forecasts(forecasts)
        )
    return forecasts.drop("last_week")


def segment_accounts(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Cluster accounts into five peer groups by format mix, audience, engagement and sentiment."""
    models = open_models(spark, folder)
    return segments.segment(
        segments.build_account_profiles(
            models.content_performance, models.sentiment_counts, period
        )
    )


def suspicious_engagement(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Flag content with anomalous likes, comments, saves or reach that may distort the rankings."""
    return anomalies.detect_engagement_anomalies(
        open_models(spark, folder).unified_content, period
    )


def _split_train_holdout(
    examples: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_training = published_before(holdout_start)
    return examples.filter(is_training), examples.filter(~is_training)
