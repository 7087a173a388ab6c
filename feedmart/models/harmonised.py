"""The cross-platform layer: Instagram and TikTok content in a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.engagement import (
    ENGAGEMENT_TERMS,
    engagement_rate,
    engagement_total,
)
from feedmart.models.staging import INSIGHT_COUNTERS

PUBLICATION_COLUMNS = (
    "platform",
    "content_id",
    "account_name",
    "published_at",
    "content_format",
)


def publications(media: DataFrame, posts: DataFrame) -> DataFrame:
    """Union both platforms' publication metadata, so analyses that need no metrics can skip the insights."""
    return media.select(*PUBLICATION_COLUMNS).unionByName(
        posts.select(*PUBLICATION_COLUMNS)
    )


def instagram_content_metrics(media: DataFrame, insights: DataFrame) -> DataFrame:
    """Left-join insight counters to staged media. Missing counters are null, and orphan insights are dropped."""
    counters = insights.select("content_id", *INSIGHT_COUNTERS)
    return media.join(counters, "content_id", "left").select(
        *media.columns, *INSIGHT_COUNTERS
    )


def unify_content(
    instagram: DataFrame, tiktok: DataFrame, instagram_shares: bool = False
) -> DataFrame:
    """Union both platforms' content, with every engagement input and the resulting total and rate.

    The standard formula counts Instagram shares as 0; set `instagram_shares` to read them from the
    insights instead. Instagram likes come from the insights, and comment counts from the media.
    """
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    shares = F.col("shares") if instagram_shares else F.lit(0).cast("long")
    # Output column -> (Instagram expression, TikTok expression).
    column_mapping = {
        "likes": (F.col("likes"), F.col("likes")),
        "comments": (F.col("comments_count"), F.col("comments")),
        "shares": (shares, F.col("shares")),
        "views": (F.col("views"), F.col("video_views")),
        "reach": (F.col("reach"), F.col("reach")),
        "saves_or_favorites": (F.col("saved"), F.col("favorites")),
        "profile_visits_or_profile_views": (
            F.col("profile_visits"),
            F.col("profile_views"),
        ),
        "new_followers_or_follows": (F.col("follows"), F.col("new_followers")),
        "total_interactions": (F.col("total_interactions"), null_long),
        "video_duration": (null_double, F.col("video_duration")),
    }
    instagram_aligned, tiktok_aligned = (
        df.select(
            *PUBLICATION_COLUMNS,
            *(
                exprs[platform_index].alias(name)
                for name, exprs in column_mapping.items()
            )
        )
        for platform_index, df in enumerate((instagram, tiktok))
    )
    total = engagement_total(F.col("total_interactions"), map(F.col, ENGAGEMENT_TERMS))
    return (
        instagram_aligned.unionByName(tiktok_aligned)
        .withColumn("engagement_total", total)
        .withColumn(
            "engagement_rate",
            engagement_rate(F.col("engagement_total"), F.col("reach")),
        )
    )
