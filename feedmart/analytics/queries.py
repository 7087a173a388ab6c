"""Query entry points that run each analysis against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.analytics import (
    accounts,
    engagement,
    evidence,
    formats,
    publishing,
    reception,
    sketches,
)
from feedmart.models import staging
from feedmart.models.layers import CachedModels, open_models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.reports.questions import top_content_per_account
from feedmart.sources.raw import RawFolder
from feedmart.sources.warehouse import Warehouse


def engagement_formula_comparison(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compare each account's mean rate across formula variants for shares, null handling and the denominator."""
    models = open_models(spark, folder)
    return engagement.compare_engagement_formulas(
        models.instagram_metrics, models.posts, period
    )


def engagement_rollup(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Aggregate reach and engagement by account, platform and format, including all subtotals."""
    return engagement.rollup(open_models(spark, folder).content_performance, period)


def monthly_account_trend(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute each account's monthly content count, reach, engagement and reach rank among all accounts."""
    return engagement.compute_monthly_trend(
        open_models(spark, folder).content_performance, period
    )


def rolling_engagement(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute trailing 7-day and 28-day engagement rates per platform and account."""
    return engagement.compute_rolling_engagement(
        open_models(spark, folder).content_performance, period
    )


def reach_concentration(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Measure how concentrated each account's reach is in its top content items."""
    return engagement.compute_reach_concentration(
        open_models(spark, folder).content_performance, period
    )


def best_weekday_evidence(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Test whether each account's best weekday significantly outperforms its other days."""
    return evidence.best_weekday_evidence(
        open_models(spark, folder).content_performance, period
    )


def engagement_intervals(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the mean engagement rate per account and format."""
    return evidence.bootstrap_engagement_intervals(
        open_models(spark, folder).content_performance, period
    )


def confidence_threshold_sweep(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Check whether each account's most negative platform is stable across sentiment confidence thresholds."""
    models = open_models(spark, folder)
    return evidence.confidence_threshold_sweep(
        models.publications, models.comment_sentiment, period
    )


def content_benchmarks(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Benchmark each content item's rate within its platform and format, both per account and overall."""
    return evidence.content_benchmarks(
        open_models(spark, folder).content_performance, period
    )


def posting_time_heatmap(
    spark: SparkSession,
    folder: str,
    period: Period = ANALYSIS_PERIOD,
    zone: str = publishing.AUDIENCE_TIMEZONE,
) -> DataFrame:
    """Compute each account's engagement by weekday and hour of publication in the audience's local time."""
    return publishing.build_posting_heatmap(
        open_models(spark, folder).content_performance, period, zone
    )


def posting_cadence(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute each account's active days, longest streak, longest inactive period and median posting gap."""
    return publishing.compute_posting_cadence(
        open_models(spark, folder).publications, period
    )


def cross_posted_videos(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Match each TikTok video to the reel that its account published at about the same time."""
    return publishing.cross_posted_videos(
        open_models(spark, folder).content_performance, period
    )


def renamed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the aliases of renamed or misspelt accounts so that their history can be merged."""
    return accounts.renamed_accounts(RawFolder(spark, folder))


def top_content_across_renames(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return each account's top three content items by engagement, including those published under former names."""
    groups = accounts.renamed_accounts(RawFolder(spark, folder))
    content = accounts.apply_current_account_names(
        open_models(spark, folder, CachedModels).content_performance, groups
    )
    return top_content_per_account(content, period)


def tiktok_watch_by_duration(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute TikTok viewer retention by account and video duration band."""
    return formats.tiktok_watch_by_duration(open_models(spark, folder).posts, period)


def tiktok_conversions(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Aggregate profile views, new followers, clicks and leads from TikTok videos by account and month."""
    return formats.tiktok_conversions(open_models(spark, folder).posts, period)


def instagram_format_mix(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute Instagram save, share, reply and follow rates by account, format and media type."""
    return formats.instagram_format_mix(
        open_models(spark, folder).instagram_metrics, period
    )


def account_platform_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of comment sentiment per platform and account."""
    models = open_models(spark, folder)
    return reception.account_sentiment(models.publications, models.sentiment_counts)


def most_criticised_content(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return each account's three content items with the most negative comment sentiment."""
    models = open_models(spark, folder)
    return reception.rank_by_negative_share(
        models.publications, models.sentiment_counts, period
    )


def negative_spike_days(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Find days when an account's negative comment share spiked above its trailing baseline."""
    models = open_models(spark, folder)
    return reception.detect_negative_spikes(
        models.publications, models.comment_sentiment, period
    )


def comment_delay_curve(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute comment volume and negative share by time since publication."""
    models = open_models(spark, folder)
    return reception.compute_comment_delay_distribution(
        models.publications, models.comment_sentiment, period, models.comment_versions
    )


def sentiment_engagement_correlation(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute each account's rank correlation between engagement rate and negative comment share."""
    models = open_models(spark, folder)
    return reception.compute_engagement_correlation(
        models.content_performance, models.sentiment_counts, period
    )


def approx_engagement_quantiles(
    spark: SparkSession, folder: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Estimate the median and upper percentiles of the engagement rate per platform and format."""
    return sketches.estimate_engagement_quantiles(
        open_models(spark, folder).content_performance, period
    )


def approx_commented_content(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Write daily sketches and use them to estimate active content and comment counts per day, month and period."""
    versions = staging.comment_versions(RawFolder(spark, folder))
    daily = Warehouse(spark, output).replace(
        sketches.DAILY_ACTIVITY, sketches.build_daily_sketches(versions, period)
    )
    return sketches.roll_up_activity(daily, period)


def approx_hot_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter posts that dominate raw comment volume."""
    return sketches.find_hot_posts(RawFolder(spark, folder))
