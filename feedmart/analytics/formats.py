"""Performance by content type, based on platform-specific metrics."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_month
from feedmart.functions.ratios import ratio, sum_or_zero
from feedmart.models.selections import filter_known_account_content
from feedmart.period import Period

DURATION_BANDS = (0, 15, 30, 60, 180)
CONVERSION_METRICS = (
    "app_download_clicks",
    "lead_submissions",
    "phone_number_clicks",
    "website_clicks",
)


def tiktok_watch_by_duration(posts: DataFrame, period: Period) -> DataFrame:
    """Compute watch time per view and view-weighted completion rate by account and video duration band."""
    views, watch_time, completion_rate = map(
        F.col, ("video_views", "total_time_watched", "full_video_watched_rate")
    )
    band = F.greatest(
        *(F.when(F.col("video_duration") >= start, start) for start in DURATION_BANDS)
    )
    return (
        filter_known_account_content(posts, period)
        .filter((F.col("video_duration") > 0) & (views > 0))
        .groupBy("account_name", band.alias("band_start_seconds"))
        .agg(
            F.count("*").alias("videos"),
            F.sum(views).alias("views"),
            _pooled_ratio(watch_time, views, watch_time >= 0).alias("seconds_per_view"),
            _pooled_ratio(
                completion_rate * views, views, completion_rate.between(0, 1)
            ).alias("completion_rate"),
        )
    )


def tiktok_conversions(posts: DataFrame, period: Period) -> DataFrame:
    """Aggregate profile views, new followers, clicks and leads by account and month.

    Negative counts are treated as null. Conversions are null, not 0, if no video in the group tracks them.
    """
    conversion_cols = [_null_if_negative(name) for name in CONVERSION_METRICS]
    is_tracked = F.isnotnull(F.coalesce(*conversion_cols))
    conversions = F.when(is_tracked, reduce(add, map(F.zeroifnull, conversion_cols)))
    return (
        filter_known_account_content(posts, period)
        .filter(F.col("reach") > 0)
        .groupBy("account_name", utc_month("published_at").alias("publish_month"))
        .agg(
            F.count("*").alias("videos"),
            *(
                sum_or_zero(_null_if_negative(name)).alias(name)
                for name in ("reach", "profile_views", "new_followers")
            ),
            F.count_if(is_tracked).alias("tracked_videos"),
            F.sum(conversions).alias("conversions"),
            _pooled_ratio(conversions, F.col("reach"), is_tracked, per=1000).alias(
                "conversions_per_1000"
            ),
        )
    )


def instagram_format_mix(instagram_metrics: DataFrame, period: Period) -> DataFrame:
    """Compute saves, shares, replies and follows per 1,000 people reached, by account, format and media type."""
    metrics = {
        "saves": "saved",
        "shares": "shares",
        "replies": "replies",
        "follows": "follows",
    }
    rates = [
        _pooled_ratio(
            F.col(metric), F.col("reach"), F.col(metric) >= 0, per=1000
        ).alias(f"{name}_per_1000")
        for name, metric in metrics.items()
    ]
    return (
        filter_known_account_content(instagram_metrics, period)
        .filter(F.col("reach") > 0)
        .groupBy("account_name", "content_format", "media_type")
        .agg(F.count("*").alias("contents"), F.sum("reach").alias("reach"), *rates)
    )


def _pooled_ratio(
    numerator: Column, denominator: Column, is_valid: Column, per: int = 1
) -> Column:
    """Return a ratio of sums, excluding invalid rows from both the numerator and the denominator."""
    return ratio(
        F.sum(F.when(is_valid, numerator.cast("double"))),
        F.sum(F.when(is_valid, denominator)),
        per,
    )


def _null_if_negative(col_name: str) -> Column:
    return F.when(F.col(col_name) >= 0, F.col(col_name))
