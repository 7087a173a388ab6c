"""Reports that answer the five business questions.

Null account names form their own group. Rows are ranked before values are rounded for display.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import weekday_name
from feedmart.functions.ratios import fraction_sort_key, rounded_ratio
from feedmart.models.layers import Models
from feedmart.models.selections import filter_rated_content
from feedmart.models.staging import CONTENT_KEY
from feedmart.operators.ranking import first_per_group, top_n_per_group
from feedmart.period import Period

TOP_OVERALL = 10
TOP_PER_ACCOUNT = 3


def round_mean_for_ranking(mean_column: str) -> Column:
    """Round a mean to nine decimals so that floating-point summation order cannot break a tie."""
    return F.col(mean_column).cast("decimal(38,9)")


def best_weekday(content: DataFrame, period: Period) -> DataFrame:
    """Return each account's weekday with the highest mean engagement rate. Ties go to the earlier day."""
    return _best_by_mean_rate(content, period, "weekday").select(
        "account_name",
        weekday_name(F.col("weekday")).alias("weekday_name"),
        "weekday",
        "avg_engagement_rate",
    )


def best_format(content: DataFrame, period: Period) -> DataFrame:
    """Return each account's format with the highest mean engagement rate, breaking ties alphabetically."""
    return _best_by_mean_rate(content, period, "content_format")


def negative_share_sort_order() -> list[Column]:
    """Return sort keys for comment totals: exact negative share descending, with Instagram first on a tie."""
    share_keys = fraction_sort_key(F.col("negative_comments"), F.col("total_comments"))
    return [*(key.desc() for key in share_keys), F.asc("platform")]


def most_negative_platform(
    publications: DataFrame, sentiment_counts: DataFrame, period: Period
) -> DataFrame:
    """Return each account's platform with the highest share of negative comments.

    The period filters content by publish time; its comments are counted regardless of their timestamps.
    """
    totals = (
        publications.filter(period.contains("published_at"))
        .join(sentiment_counts, CONTENT_KEY)
        .groupBy("account_name", "platform")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_comments", "negative_comments")
            )
        )
    )
    rate = rounded_ratio(F.col("negative_comments"), F.col("total_comments"), digits=4)
    return (
        first_per_group(totals, ["account_name"], negative_share_sort_order())
        .withColumn("negative_comment_rate", rate)
        .orderBy(F.asc_nulls_last("account_name"))
    )


def engagement_sort_order() -> list[Column]:
    """Return sort keys for content: exact engagement rate descending, then newest first, then platform and id."""
    rate_keys = fraction_sort_key(F.col("engagement_total"), F.col("reach"))
    return [
        *(key.desc() for key in rate_keys),
        F.desc("published_at"),
        F.asc("platform"),
        F.asc("content_id"),
    ]


def rounded_engagement_rate() -> Column:
    """Return the exact engagement rate as a percentage rounded to two decimals."""
    return rounded_ratio(F.col("engagement_total"), F.col("reach"), digits=2, per=100)


def top_content(content: DataFrame, period: Period, n: int = TOP_OVERALL) -> DataFrame:
    """Return the top `n` content items by engagement rate across both platforms, highest first."""
    return _select_report_columns(
        filter_rated_content(content, period).orderBy(*engagement_sort_order()).limit(n)
    )


def get_top_content_per_account(
    rated_content: DataFrame, n: int = TOP_PER_ACCOUNT
) -> DataFrame:
    """Return each account's top `n` content items by engagement rate, with their rank in `position`."""
    return top_n_per_group(rated_content, ["account_name"], engagement_sort_order(), n)


def top_content_per_account(
    content: DataFrame, period: Period, n: int = TOP_PER_ACCOUNT
) -> DataFrame:
    """Return each account's top `n` content items by engagement rate in the period, highest first."""
    ranked = get_top_content_per_account(filter_rated_content(content, period), n)
    return _select_report_columns(
        ranked.orderBy(F.asc_nulls_last("account_name"), "position")
    )


# Report builders by name. They depend only on the three marts.
REPORTS: dict[str, Callable[[Models, Period], DataFrame]] = {
    "best_weekday": lambda models, period: best_weekday(
        models.content_performance, period
    ),
    "most_negative_platform": lambda models, period: most_negative_platform(
        models.content_performance,
        _select_comment_totals(models.content_with_sentiment),
        period,
    ),
    "top_content": lambda models, period: top_content(
        models.content_performance, period
    ),
    "top_content_per_account": lambda models, period: top_content_per_account(
        models.content_performance, period
    ),
    "best_format": lambda models, period: best_format(
        models.content_performance, period
    ),
}


def _best_by_mean_rate(content: DataFrame, period: Period, dimension: str) -> DataFrame:
    means = (
        filter_rated_content(content, period)
        .groupBy("account_name", dimension)
        .agg(F.avg("engagement_rate").alias("mean_rate"))
    )
    mean = round_mean_for_ranking("mean_rate")
    return (
        first_per_group(
            means, ["account_name"], [mean.desc(), F.asc_nulls_last(dimension)]
        )
        .select(
            "account_name",
            dimension,
            F.round(mean, 2).cast("double").alias("avg_engagement_rate"),
        )
        .orderBy(F.asc_nulls_last("account_name"))
    )


def _select_comment_totals(content_with_sentiment: DataFrame) -> DataFrame:
    total = F.col("total_comments_with_sentiment")
    return content_with_sentiment.filter(total > 0).select(
        *CONTENT_KEY, total.alias("total_comments"), "negative_comments"
    )


def _select_report_columns(content: DataFrame) -> DataFrame:
    return content.select(
        "platform",
        "content_id",
        "account_name",
        "content_format",
        "published_at",
        "engagement_total",
        "reach",
        rounded_engagement_rate().alias("engagement_rate"),
    )
