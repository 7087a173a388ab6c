"""Tests for analytics boundary conditions, ties and parameters, using hand-computed expected values."""

from datetime import date

import pytest

from feedmart.analytics import accounts, engagement, publishing, reception
from feedmart.models.layers import Models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.quality.arrivals import load_volumes
from feedmart.reports import questions
from tests.builders import (
    make_comment,
    media,
    post,
    make_raw_tables,
    collect_sorted_rows,
    utc,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_video(
    video_id: str,
    published_at: str,
    likes: int = 1,
    reach: int = 10,
    account: str = "ana",
) -> dict:
    return post(
        video_id,
        likes,
        reach,
        create_time=str(int(utc(published_at).timestamp())),
        business_username=account,
    )


def test_top_content_distinguishes_rates_equal_at_double_precision(spark):
    reach = 10**15 - 1
    videos = [
        make_video("lower", "2025-06-02", reach - 2, reach - 1),
        make_video("higher", "2025-06-01", reach - 1, reach),
    ]
    content = Models(make_raw_tables(spark, tiktok_posts=videos)).content_performance
    assert collect_sorted_rows(
        questions.top_content(content, ANALYSIS_PERIOD, n=1), "content_id"
    ) == [("higher",)]


def test_heatmap_handles_daylight_saving_in_named_time_zone(spark):
    videos = [
        make_video("winter", "2025-03-03 03:30"),
        make_video("summer", "2025-06-02 04:30"),
    ]
    content = Models(make_raw_tables(spark, tiktok_posts=videos)).content_performance
    heatmap = publishing.build_posting_heatmap(
        content, ANALYSIS_PERIOD, "America/New_York"
    )
    assert collect_sorted_rows(
        heatmap, "local_weekday", "local_hour", "content_share"
    ) == [(0, 22, 0.5), (1, 0, 0.5)]


def test_cross_post_matches_nearest_reel_within_three_hours_and_earlier_on_tie(spark):
    reels = [
        media(reel_id, timestamp=f"2025-06-01 {post_time}", media_product_type="REELS")
        for reel_id, post_time in (
            ("b", "09:00:00"),
            ("a", "09:00:00"),
            ("c", "15:00:00"),
        )
    ]
    post_times = {
        "between": "12:00:00",
        "nearer": "12:00:01",
        "same": "15:00:00",
        "too_late": "18:00:01",
    }
    videos = [
        make_video(video_id, f"2025-06-01 {post_time}")
        for video_id, post_time in post_times.items()
    ]
    videos.append(make_video("other_account", "2025-06-01 09:00", account="bia"))
    content = Models(
        make_raw_tables(spark, instagram_media=reels, tiktok_posts=videos)
    ).content_performance
    pairs = publishing.cross_posted_videos(content, ANALYSIS_PERIOD)
    assert collect_sorted_rows(pairs, "tiktok_id", "instagram_id", "gap_seconds") == [
        ("between", "a", 10_800),
        ("nearer", "c", -10_799),
        ("same", "c", 0),
    ]


def test_monthly_trend_covers_all_months_in_period_and_ranks_ties_equally(spark):
    videos = [
        make_video("a", "2025-05-20"),
        make_video("b", "2025-07-01", account="bia"),
        make_video("early", "2025-05-14"),
    ]
    content = Models(make_raw_tables(spark, tiktok_posts=videos)).content_performance
    trend = engagement.compute_monthly_trend(
        content, Period(date(2025, 5, 15), date(2025, 7, 2))
    )
    assert collect_sorted_rows(
        trend, "account_name", "publish_month", "cumulative_reach", "reach_rank"
    ) == [
        ("ana", date(2025, 5, 1), 10, 1),
        ("ana", date(2025, 6, 1), 10, 1),
        ("ana", date(2025, 7, 1), 10, 2),
        ("bia", date(2025, 5, 1), 0, 2),
        ("bia", date(2025, 6, 1), 0, 1),
        ("bia", date(2025, 7, 1), 10, 1),
    ]


def test_reach_concentration_80_percent_threshold_is_inclusive(spark):
    reach_by_account = {"equal": [7] * 5, "exact": [80, 20], "short": [79, 21]}
    videos = [
        make_video(f"{account}{n}", "2025-06-01", reach=reach, account=account)
        for account, values in reach_by_account.items()
        for n, reach in enumerate(values)
    ]
    content = Models(make_raw_tables(spark, tiktok_posts=videos)).content_performance
    concentration = engagement.compute_reach_concentration(content, ANALYSIS_PERIOD)
    actual = collect_sorted_rows(concentration, "top_content_id", "contents_for_80_pct")
    assert actual == [("equal0", 4), ("exact0", 1), ("short0", 2)]


def test_spike_baseline_spans_exactly_28_days_including_days_before_period(spark):
    daily_counts = {"2025-01-31": (9, 0), "2025-02-01": (5, 25), "2025-03-01": (5, 10)}
    comments = [
        make_comment(
            f"{day}:{n}", "m", "negativo" if n < negative_count else None, at=day
        )
        for day, (negative_count, other_count) in daily_counts.items()
        for n in range(negative_count + other_count)
    ]
    models = Models(
        make_raw_tables(
            spark, instagram_media=[media("m")], instagram_comments=comments
        )
    )
    spikes = reception.detect_negative_spikes(
        models.publications, models.comment_sentiment, ANALYSIS_PERIOD
    )
    assert collect_sorted_rows(spikes) == [
        ("instagram", "ana", date(2025, 3, 1), 15, 5, 30, 5)
    ]


def test_accounts_link_across_platforms_by_name_not_content_id(spark):
    raw = make_raw_tables(
        spark,
        instagram_media=[
            media("1", username="a"),
            media("1", "2025-07-01", username="b"),
        ],
        tiktok_posts=[
            post("2", 1, 1, business_username="b"),
            post("2", 1, 1, "2025-08-01", business_username="c"),
            post("1", 1, 1, business_username="stranger"),
        ],
    )
    assert collect_sorted_rows(accounts.renamed_accounts(raw)) == [
        *((name, "a", 3, "c") for name in "abc"),
        ("stranger", "stranger", 1, "stranger"),
    ]


def test_flags_missing_low_and_high_load_volumes(spark):
    row_counts = [8, 8, 8, 0, 1, 33]
    rows = [
        media("m", f"2025-06-0{day}")
        for day, count in enumerate(row_counts, start=1)
        for _ in range(count)
    ]
    volumes = load_volumes(make_raw_tables(spark, instagram_media=rows)).filter(
        "table_name = 'instagram_media'"
    )
    statuses = [
        status for _, status in collect_sorted_rows(volumes, "load_date", "status")
    ]
    assert statuses == ["no_baseline", "ok", "ok", "missing", "low", "high"]
