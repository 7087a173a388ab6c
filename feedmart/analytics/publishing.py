"""Posting time, cadence and cross-posting analyses."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import dates
from feedmart.models.selections import filter_known_account_content
from feedmart.operators.distribution import value_distribution, median
from feedmart.operators.running import max_before, min_after, with_running_aggregates
from feedmart.period import Period
from feedmart.sources.tables import INSTAGRAM, TIKTOK

AUDIENCE_TIMEZONE = "-03:00"
CROSS_POST_GAP = timedelta(hours=3)


def build_posting_heatmap(
    content: DataFrame, period: Period, timezone: str = AUDIENCE_TIMEZONE
) -> DataFrame:
    """Compute each account's content count and mean rate by weekday and hour in `timezone` (name or UTC offset)."""
    local_time = F.from_utc_timestamp("published_at", timezone)
    account_window = Window.partitionBy("account_name")
    account_total = F.sum("contents").over(account_window)
    return (
        filter_known_account_content(content, period)
        .filter(F.isnotnull("engagement_rate"))
        .groupBy(
            "account_name",
            dates.utc_weekday(local_time).alias("local_weekday"),
            dates.utc_hour(local_time).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("contents"), F.avg("engagement_rate").alias("mean_rate")
        )
        .withColumn(
            "account_mean_rate",
            F.sum(F.col("contents") * F.col("mean_rate")).over(account_window)
            / account_total,
        )
        .withColumn("content_share", F.col("contents") / account_total)
    )


def compute_posting_cadence(publications: DataFrame, period: Period) -> DataFrame:
    """Compute active days, longest streak, longest inactive period and median posting gap per platform and account."""
    account_keys = ["platform", "account_name"]
    publish_times = filter_known_account_content(publications, period).select(
        *account_keys, "published_at", "content_id"
    )
    publish_times = with_running_aggregates(
        publish_times,
        account_keys,
        ["published_at", "content_id"],
        previous_at=max_before("published_at"),
    )
    gaps = publish_times.withColumn(
        "gap", dates.micros_between("previous_at", "published_at")
    )
    median_gaps = (
        value_distribution(gaps, account_keys, "gap")
        .groupBy(*account_keys)
        .agg((median("gap") / dates.MICROS_PER_HOUR).alias("median_gap_hours"))
    )

    # Gaps and islands: day minus row number is constant across consecutive days, so it identifies the streak.
    day = F.col("day")
    day_window = Window.partitionBy(*account_keys).orderBy("day")
    streaks = (
        publish_times.groupBy(
            *account_keys,
            F.unix_date(dates.utc_date("published_at")).cast("long").alias("day")
        )
        .agg(F.count("*").alias("contents"))
        .withColumns(
            {
                "streak": day - F.row_number().over(day_window),
                "silence": day - F.lag(day).over(day_window) - 1,
            }
        )
        .groupBy(*account_keys, "streak")
        .agg(
            F.sum("contents").alias("contents"),
            F.count("*").alias("days"),
            F.max("silence").alias("silence"),
        )
    )
    cadence = streaks.groupBy(*account_keys).agg(
        F.sum("contents").alias("contents"),
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak_days"),
        F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence_days"),
    )
    return cadence.join(median_gaps, account_keys, "left")


def cross_posted_videos(
    content: DataFrame, period: Period, max_gap: timedelta = CROSS_POST_GAP
) -> DataFrame:
    """Match each TikTok video in the period to the same account's nearest reel within `max_gap`, if any.

    This as-of join unions videos and reels into one timeline and compares each video with the
    previous and next reel, avoiding a pairwise join even when an account publishes many items at
    once. Ties are broken by the earlier reel, then by the smaller id.
    """
    timeline_cols = ["account_name", "published_at", "platform"]
    videos = filter_known_account_content(content, period).filter(
        F.col("platform") == TIKTOK
    )
    reels = (
        content.filter(
            (F.col("platform") == INSTAGRAM) & (F.col("content_format") == "REELS")
        )
        .filter(F.isnotnull("account_name") & F.isnotnull("published_at"))
        .groupBy(*timeline_cols)
        .agg(
            F.min(F.struct("published_at", "content_id", "engagement_rate")).alias(
                "reel"
            )
        )
    )
    timeline = with_running_aggregates(
        videos.select(*timeline_cols, "content_id", "engagement_rate").unionByName(
            reels, allowMissingColumns=True
        ),
        ["account_name"],
        ["published_at", "platform", "content_id"],
        earlier=max_before("reel"),
        later=min_after("reel"),
    )
    previous_gap = dates.micros_between("earlier.published_at", "published_at")
    next_gap = dates.micros_between("published_at", "later.published_at")
    nearest_reel = F.when(
        F.isnull("earlier") | (next_gap < previous_gap), F.col("later")
    ).otherwise(F.col("earlier"))
    gap_seconds = (
        dates.micros_between("reel.published_at", "published_at")
        / dates.MICROS_PER_SECOND
    )
    return (
        timeline.filter(F.col("platform") == TIKTOK)
        .withColumn("reel", nearest_reel)
        .filter(F.abs(gap_seconds) <= max_gap.total_seconds())
        .select(
            F.col("content_id").alias("tiktok_id"),
            F.col("reel.content_id").alias("instagram_id"),
            "account_name",
            gap_seconds.alias("gap_seconds"),
            F.col("engagement_rate").alias("tiktok_rate"),
            F.col("reel.engagement_rate").alias("instagram_rate"),
        )
    )
