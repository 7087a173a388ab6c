"""The three marts used by reports and dashboards. None of them filters by period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import utc_date, utc_weekday
from feedmart.functions.ratios import ratio
from feedmart.functions.sentiment import LABEL_COUNTS, sentiment_count_aggregates
from feedmart.models.staging import CONTENT_KEY

COMMENT_COUNTS = ["total_comments", *LABEL_COUNTS]


def content_performance(unified_content: DataFrame) -> DataFrame:
    """Return one row per post, reel, story or video, with its engagement metrics and UTC publication date."""
    return unified_content.select(
        "platform",
        "content_id",
        "account_name",
        "published_at",
        utc_date("published_at").alias("publish_date"),
        utc_weekday("published_at").alias("weekday"),
        "content_format",
        "likes",
        "comments",
        "shares",
        "reach",
        "views",
        "engagement_total",
        "engagement_rate",
        "video_duration",
    )


def sentiment_counts(comments: DataFrame) -> DataFrame:
    """Count comments by sentiment label for each content id, including ids with no matching content.

    The total includes missing and unknown labels, so it may exceed the sum of the three label counts.
    """
    return (
        comments.filter(F.col("content_id").isNotNull())
        .groupBy(*CONTENT_KEY)
        .agg(*sentiment_count_aggregates("total_comments"))
        .select("platform", "content_id", *COMMENT_COUNTS)
    )


def with_sentiment_counts(content: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each content item's `sentiment_counts` (0 if it has no comments) and negative comment rate.

    Comments are aggregated before the join, so a viral post contributes one row and cannot skew it.
    """
    return (
        content.join(counts, CONTENT_KEY, "left")
        .fillna(0, COMMENT_COUNTS)
        .withColumn(
            "negative_comment_rate",
            ratio(F.col("negative_comments"), F.col("total_comments")),
        )
    )


def content_with_sentiment(content: DataFrame, counts: DataFrame) -> DataFrame:
    """Return every content item with its engagement rate and comment counts by sentiment."""
    return with_sentiment_counts(content, counts).select(
        "platform",
        "content_id",
        "account_name",
        "content_format",
        "engagement_rate",
        F.col("total_comments").alias("total_comments_with_sentiment"),
        *LABEL_COUNTS,
        "negative_comment_rate",
    )
