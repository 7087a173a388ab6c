"""Check queries against hand-computed rows for a small synthetic dataset with ties, boundary values and nulls."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt

import pytest

from feedmart.catalog import get_all_queries
from tests.builders import (
    make_comment,
    insights,
    media,
    post,
    collect_sorted_rows,
    utc,
    write_raw_folder,
)

IG, TT = "instagram", "tiktok"
MEDIA = "instagram_media"
INSIGHTS = "instagram_media_insights"
POSTS = "tiktok_posts"
IG_COMMENTS = "instagram_comments"
TT_COMMENTS = "tiktok_comments"
CONTENT = "content_performance"
COMMENTS = "comment_sentiment"
COMBINED = "content_with_sentiment"
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)
JANUARY = date(2026, 1, 1)

# Ana's engagement rates are 20 (a, a Sunday), 5 (b), 20 (c, a Sunday) and 0 (d). Both of Bia's videos have a rate of 10.
_UPDATED_METRICS = {"likes": "12", "views": "200", "saved": "5", "shares": "0"}
_WATCH_METRICS = {
    "video_views": "100",
    "video_duration": "15",
    "total_time_watched": "500",
    "full_video_watched_rate": "1",
}
TABLES = {
    MEDIA: [
        media("a", comments_count="2", like_count="10", media_type="IMAGE"),
        media(
            "b", "2025-06-05 12:00", timestamp="2025-06-02 12:00:00", media_type="IMAGE"
        ),
        media(
            "c",
            "2025-06-12 12:00",
            timestamp="2025-06-08 12:00:00",
            media_type="IMAGE",
            comments_count="1",
        ),
        media(
            "d", "2025-06-09", timestamp="2025-06-09 12:00:00", media_product_type=None
        ),
        media("x", username=None, timestamp="31/05/2025"),
        media(" ", username=None, timestamp="2026-04-01 00:00:00"),
    ],
    INSIGHTS: [
        insights("a", 5, 200),
        insights("a", 20, 100, "2025-06-04 12:00", **_UPDATED_METRICS),
        insights("a", 20, 100, "2025-06-10", **_UPDATED_METRICS),
        insights(
            "b",
            None,
            100,
            "2025-06-03",
            likes="4",
            saved="1",
            profile_visits="0",
            follows="0",
            shares="5",
        ),
        insights("c", 20, 100, "2025-06-12 12:00"),
        insights("d", None, 100, "2025-06-10", likes="3"),
        insights("ghost", 1, None),
    ],
    POSTS: [
        post("x", 10, 100, website_clicks="0", lead_submissions="2", **_WATCH_METRICS),
        post("y", 1, 300),
        post("y", 30, 300, "2026-01-01", video_views="300", video_duration="14.9"),
    ],
    IG_COMMENTS: [
        make_comment("c1", "a"),
        make_comment(
            "c1", "a", "negativo", loaded="2026-01-07", confidence_sentiment="0.5"
        ),
        make_comment(
            "c2", " a ", None, "2025-06-01 12:30:00", confidence_sentiment="1"
        ),
        make_comment(
            "c3",
            "b",
            "negativo",
            "2025-06-02 11:00:00",
            "2025-06-03",
            confidence_sentiment="1.2",
        ),
        make_comment("c4", "c", "Misto", None, "2025-06-13", confidence_sentiment=None),
        make_comment(
            "c5",
            "ghost",
            "neutro",
            "2025-07-01 00:00:00",
            "2025-07-02",
            confidence_sentiment="0.2",
        ),
    ],
    TT_COMMENTS: [
        make_comment("c1", "x", "negativo"),
        make_comment("t2", "x", loaded="2026-01-02"),
        make_comment("t3", None, confidence_sentiment="0"),
    ],
}
TABLES[POSTS] = [video | {"business_username": "bia"} for video in TABLES[POSTS]]

# Row filter and projection for queries where only a subset of the output is compared.
EXCERPTS = {
    "raw_column_profile": ("column_name IN ('id', 'post_id', 'replies')", "*"),
    "load_lateness": ("table_name NOT LIKE '%comments'", "*"),
    "metric_history": ("content_id IN ('a', 'ghost')", "*"),
    "engagement_rollup": (
        "NOT by_account AND NOT by_platform",
        "* EXCEPT (by_account, by_platform)",
    ),
    "merge_content_performance": (
        "action != 'unchanged' OR content_id = 'x'",
        "platform",
        "content_id",
        "action",
    ),
    "merge_comment_sentiment": (
        "action != 'unchanged' OR sentiment IS NULL",
        "platform",
        "comment_id",
        "action",
    ),
    "merge_content_with_sentiment": (
        "action != 'unchanged'",
        "platform",
        "content_id",
        "action",
    ),
    "read_models_by_name": (
        "model IN ('stg_tiktok__posts', 'int_comments__unified', 'mart_comment_sentiment')",
        "*",
    ),
}

EXPECTED = {
    "audit_blank_keys": [(MEDIA, 6, "id", " "), (TT_COMMENTS, 3, "post_id", None)],
    "audit_invalid_sentiment": [
        (IG_COMMENTS, 3, "predicted_sentiment", None),
        (IG_COMMENTS, 5, "predicted_sentiment", "Misto"),
    ],
    "audit_orphans": [
        (IG_COMMENTS, 3, "post_id", " a "),
        (IG_COMMENTS, 6, "post_id", "ghost"),
        (INSIGHTS, 7, "id", "ghost"),
    ],
    "audit_dates": [
        (MEDIA, 5, "timestamp", "date_format", "31/05/2025"),
        (MEDIA, 6, "timestamp", "out_of_period", "2026-04-01 00:00:00"),
    ],
    "audit_duplicate_keys": [
        (IG_COMMENTS, "c1", 2, 2, 2),
        (INSIGHTS, "a", 3, 3, 2),
        (POSTS, "y", 2, 2, 2),
    ],
    "missing_required_values": [
        (COMMENTS, IG, "c2", "sentiment"),
        (COMMENTS, IG, "c4", "comment_timestamp"),
        (COMMENTS, TT, "t3", "content_id"),
        (CONTENT, IG, "d", "content_format"),
        (CONTENT, IG, "x", "account_name"),
        (CONTENT, IG, "x", "published_at"),
    ],
    "shared_ids": [("comment_id", "c1", 2), ("content_id", "x", 2)],
    "unaccepted_labels": [(IG, "misto", 1, None, None)],
    "staged_orphans": [
        ("stg_instagram__comments", "c5", "ghost"),
        ("stg_instagram__insights", "ghost", "ghost"),
    ],
    "confidence_out_of_range": [(IG, "c3", 1.2)],
    "raw_column_profile": [
        (IG_COMMENTS, "post_id", 6, 0, 0, 1, 5, 5),
        (MEDIA, "id", 6, 0, 1, 0, 6, 1),
        (INSIGHTS, "id", 7, 0, 0, 0, 5, 5),
        (INSIGHTS, "replies", 7, 7, 0, 0, 0, None),
        (TT_COMMENTS, "post_id", 3, 1, 0, 0, 1, 1),
    ],
    "load_lateness": [
        (MEDIA, JUNE, 5, 1, 1, 1, 72.0, 96.0),
        (POSTS, JUNE, 2, 0, 0, 0, 12.0, 12.0),
    ],
    "parent_waits": [
        (IG_COMMENTS, 4, 1, 1, 60.0, 60.0),
        (INSIGHTS, 5, 1, 1, 60.0, 60.0),
        (TT_COMMENTS, 1, 0, 0, None, None),
    ],
    "metric_disagreements": [
        (IG, "a", "likes", "ana", 10, 12, 2),
        (IG, "b", "comment_rows", "ana", 0, 1, 1),
        (TT, "x", "comment_rows", "bia", 0, 2, 2),
    ],
    "label_revisions": [(IG, "positivo", "negativo", 1, 1.0)],
    "sentiment_drift": [
        (IG, JUNE, 1, 1.0, 0.5, None),
        (IG, JULY, 1, 0.0, 0.2, log(2) / 8),
        (TT, JUNE, 3, 1 / 3, 0.6, None),
    ],
    "label_review_sample": [
        (IG, "c1", "a", JUNE, "negativo", 0.5, 2, 1.0),
        (IG, "c3", "b", JUNE, "negativo", 1.2, 2, 1.0),
        (IG, "c5", "ghost", JULY, "neutro", 0.2, 1, 1.0),
        (TT, "c1", "x", JUNE, "negativo", 0.9, 1, 1.0),
        (TT, "t2", "x", JUNE, "positivo", 0.9, 2, 1.0),
        (TT, "t3", None, JUNE, "positivo", 0.0, 2, 1.0),
    ],
    "metric_history": [
        (IG, "a", 1, utc("2025-06-02"), utc("2025-06-04 12:00"), None, 200, None),
        (IG, "a", 2, utc("2025-06-04 12:00"), None, 12, 100, 200),
        (IG, "ghost", 1, utc("2025-06-02"), None, None, None, None),
    ],
    "early_reach": [
        (IG, "a", "ana", utc("2025-06-04 12:00"), 100, 100, 1.0),
        (IG, "b", "ana", utc("2025-06-03"), 100, 100, 1.0),
        (IG, "c", "ana", None, None, 100, None),
        (IG, "d", "ana", utc("2025-06-10"), 100, 100, 1.0),
        (TT, "x", "bia", utc("2025-06-02"), 100, 100, 1.0),
        (TT, "y", "bia", utc("2025-06-02"), 300, 300, 1.0),
    ],
    "metric_regressions": [(IG, "a", utc("2025-06-04 12:00"), "reach", 200, 100)],
    "stream_account_sentiment": [(IG, "ana", 4, 0, 0, 2), (TT, "bia", 2, 1, 0, 1)],
    "merge_content_performance": [
        (IG, "x", "unchanged"),
        (TT, "x", "unchanged"),
        (TT, "y", "updated"),
    ],
    "merge_comment_sentiment": [
        (IG, "c1", "updated"),
        (IG, "c2", "unchanged"),
        (TT, "t2", "inserted"),
    ],
    "merge_content_with_sentiment": [
        (IG, "a", "updated"),
        (TT, "x", "updated"),
        (TT, "y", "updated"),
    ],
    "roll_back_loads": [
        (COMMENTS, IG, "c1", "reverted", 1, 0),
        (COMMENTS, TT, "t2", "deleted", 0, None),
        (CONTENT, TT, "y", "reverted", 30, 1),
        (COMBINED, IG, "a", "reverted", 1, 0),
        (COMBINED, TT, "x", "reverted", 1, 1),
        (COMBINED, TT, "y", "reverted", 0, 0),
    ],
    "archive_superseded_rows": [
        (IG_COMMENTS, JUNE, 4, 0, 0),
        (IG_COMMENTS, JULY, 1, 0, 0),
        (IG_COMMENTS, JANUARY, 1, 0, 0),
        (MEDIA, JUNE, 5, 0, 1),
        (INSIGHTS, JUNE, 5, 2, 0),
        (TT_COMMENTS, JUNE, 2, 0, 0),
        (TT_COMMENTS, JANUARY, 1, 0, 0),
        (POSTS, JUNE, 2, 0, 0),
        (POSTS, JANUARY, 1, 0, 0),
    ],
    "erase_accounts": [
        (COMMENTS, IG, 5, 1, 4),
        (COMMENTS, TT, 3, 1, 2),
        (CONTENT, IG, 5, 1, 4),
        (CONTENT, TT, 2, 0, 2),
        (COMBINED, IG, 5, 1, 4),
        (COMBINED, TT, 2, 0, 2),
        (IG_COMMENTS, IG, 6, 1, 5),
        (MEDIA, IG, 6, 2, 4),
        (INSIGHTS, IG, 7, 1, 6),
        (TT_COMMENTS, TT, 3, 1, 2),
        (POSTS, TT, 3, 0, 3),
    ],
    "read_models_by_name": [
        ("built", "int_comments__unified", "intermediate", 7, 2, False),
        ("built", "mart_comment_sentiment", "marts", 7, 2, False),
        ("built", "stg_tiktok__posts", "staging", 2, 11, False),
        ("loaded", "int_comments__unified", "intermediate", 8, 3, False),
        ("loaded", "mart_comment_sentiment", "marts", 7, 2, True),
        ("loaded", "stg_tiktok__posts", "staging", 2, 40, False),
        ("rebuilt", "int_comments__unified", "intermediate", 8, 3, False),
        ("rebuilt", "mart_comment_sentiment", "marts", 8, 3, False),
        ("rebuilt", "stg_tiktok__posts", "staging", 2, 40, False),
    ],
    "engagement_formula_comparison": [
        (IG, "ana", "null_as_zero", 4, 12.0),
        (IG, "ana", "per_view", 1, 10.0),
        (IG, "ana", "standard", 4, 11.25),
        (IG, "ana", "with_shares", 4, 12.5),
        *(
            (TT, "bia", variant, 2, 10.0)
            for variant in ("null_as_zero", "per_view", "standard", "with_shares")
        ),
    ],
    "engagement_rollup": [
        (False, None, None, None, 6, 85, 6, 800, 65 / 6, 10.625),
        (True, None, None, "FEED", 3, 45, 3, 300, 15.0, 15.0),
        (True, None, None, "VIDEO", 2, 40, 2, 400, 10.0, 10.0),
        (True, None, None, None, 1, 0, 1, 100, 0.0, 0.0),
    ],
    "rolling_engagement": [
        (IG, "ana", date(2025, 6, 1), 1, 20.0, 1, 20.0),
        (IG, "ana", date(2025, 6, 2), 2, 12.5, 2, 12.5),
        (IG, "ana", date(2025, 6, 8), 2, 12.5, 3, 15.0),
        (IG, "ana", date(2025, 6, 9), 2, 10.0, 4, 11.25),
        (TT, "bia", date(2025, 6, 1), 2, 10.0, 2, 10.0),
    ],
    "best_weekday_evidence": [
        ("ana", 0, 2, 20.0, 2, 2.5, 2.5, True),
        ("bia", 0, 2, 10.0, 0, None, None, False),
    ],
    "confidence_threshold_sweep": [
        row
        for percent, counts in (
            (0, (2, 1, 0.5)),
            (50, (2, 1, 0.5)),
            *((p, (1, 0, 0.0)) for p in (60, 70, 80, 90)),
        )
        for row in (
            (percent, "ana", IG, *counts, True),
            (percent, "bia", TT, 2, 1, 0.5, True),
        )
    ],
    "content_benchmarks": [
        (IG, "a", "ana", "FEED", 20.0, 1.0, 1.0, 3, 20.0),
        (IG, "b", "ana", "FEED", 5.0, 1 / 3, 1 / 3, 3, 20.0),
        (IG, "c", "ana", "FEED", 20.0, 1.0, 1.0, 3, 20.0),
        (IG, "d", "ana", None, 0.0, 1.0, 1.0, 1, 0.0),
        (TT, "x", "bia", "VIDEO", 10.0, 1.0, 1.0, 2, 10.0),
        (TT, "y", "bia", "VIDEO", 10.0, 1.0, 1.0, 2, 10.0),
    ],
    "posting_cadence": [(IG, "ana", 4, 4, 2, 5, 24.0), (TT, "bia", 2, 1, 1, 0, 0.0)],
    "tiktok_watch_by_duration": [
        ("bia", 0, 1, 300, None, None),
        ("bia", 15, 1, 100, 5.0, 1.0),
    ],
    "tiktok_conversions": [("bia", JUNE, 2, 400, 0, 0, 1, 2, 20.0)],
    "instagram_format_mix": [
        ("ana", "FEED", "IMAGE", 3, 300, 30.0, 25.0, None, 0.0),
        ("ana", None, None, 1, 100, None, None, None, None),
    ],
    "account_platform_sentiment": [
        (IG, "ana", 4, 3, 4, 0.0, 0.0, 0.5, 0.5),
        (IG, None, 1, 0, 0, None, None, None, None),
        (TT, "bia", 2, 1, 2, 0.5, 0.0, 0.5, 0.0),
    ],
    "most_criticised_content": [
        ("ana", 1, IG, "b", 1, 1, 0.206543),
        ("ana", 2, IG, "a", 2, 1, 0.094529),
        ("bia", 1, TT, "x", 2, 1, 0.094529),
    ],
    "comment_delay_curve": [
        (IG, "FEED", "before", 1, 1.0, 1 / 3),
        (IG, "FEED", "hour", 1, 0.0, 2 / 3),
        (IG, "FEED", "six_hours", 1, 1.0, 1.0),
        (TT, "VIDEO", "six_hours", 2, 0.5, 1.0),
    ],
    "sentiment_engagement_correlation": [
        (IG, "ana", 3, 15.0, 0.5, -sqrt(3) / 2),
        (TT, "bia", 1, 10.0, 0.5, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected queries in a thread pool and yield their futures, keyed by query name."""
    folder = write_raw_folder(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_query(name: str) -> list[tuple]:
        condition, *columns = EXCERPTS.get(name, ("true", "*"))
        return collect_sorted_rows(
            get_all_queries()[name](spark, folder)
            .filter(condition)
            .selectExpr(*columns)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    expected = [
        [pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row]
        for row in EXPECTED[name]
    ]
    assert list(map(list, results[name].result())) == expected


def test_top_content_is_ranked_under_current_account_name(spark, tmp_path):
    videos = [
        post("a", 5, 10),
        post("b", 1, 10),
        post("b", 2, 10, "2025-07-01", business_username="bia"),
    ]
    videos += [post(key, 2, 10, business_username="bia") for key in "cd"] + [
        post("e", 1, 10, business_username=None)
    ]
    ranked_df = get_all_queries()["top_content_across_renames"](
        spark, write_raw_folder(tmp_path, tiktok_posts=videos)
    )
    assert collect_sorted_rows(ranked_df, "account_name", "content_id") == [
        ("bia", "a"),
        ("bia", "b"),
        ("bia", "c"),
        (None, "e"),
    ]
