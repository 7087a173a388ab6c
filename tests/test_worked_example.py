"""End-to-end tests on a small dirty delivery with hand-computed results. Accounts and numbers are synthetic."""

import pytest

from feedmart.models.layers import StoredModels
from feedmart.period import ANALYSIS_PERIOD
from feedmart.plans import elt
from feedmart.quality.queries import raw_audit_report, row_funnel, zeroed_engagement
from feedmart.reports.questions import REPORTS
from feedmart.sources.warehouse import Warehouse
from tests.builders import collect_sorted_rows, write_deliveries

DELIVERY = {
    "instagram_media.csv": """
content_source,id,username,timestamp,like_count,media_type,comments_count,is_comment_enabled,media_product_type
media,i1,alpha,2025-03-02 10:00:00 UTC,99,IMAGE,5,true,FEED
media,i1,alpha,2025-03-02 10:00:00 UTC,99,IMAGE,5,true,FEED
MEDIA, i2 ,alpha,2025-03-03 23:59:59 UTC,99,video,2,False,reels
story,i3,alpha,2025-03-09 08:00:00 UTC,0,IMAGE,,,STORY
media,i4,beta,2025-03-01 00:00:00 UTC,1,IMAGE,0,yes,FEED
media,i5,beta,2026-04-01 00:00:00 UTC,1,IMAGE,0,true,FEED
media,i6,beta,2025-03-04 12:00:00 UTC,1,IMAGE,0,true,FEED
media,,beta,2025-03-04 12:00:00 UTC,1,IMAGE,0,true,FEED
""",
    "instagram_media_insights.csv": """
content_source,id,likes,reach,saved,views,shares,follows,comments,replies,profile_visits,total_interactions
media,i1,10,160,1,300,4,0,5,,3,23
media,i2,10,100,3,200,50,1,77,,4,
story,i3,,50,,60,2,1,,4,2,
media,i4,1,10,0,10,0,0,0,,0,1
media,i5,9,10,0,10,0,0,0,,0,9
media,i9,1,10,0,10,0,0,0,,0,1
""",
    "tiktok_posts.csv": """
item_id,create_time,business_username,likes,comments,shares,video_views,reach,favorites,profile_views,new_followers
t1,1741089600,alpha,20,3,2,500,200,3,1,1
t2,1741176000.5,beta,5,1,1,80,80,1,0,0
t3,1741262400,beta,2,1,0,10,0,0,0,0
t4,1741348800,alpha,30,2,1,90,40,,1,1
""",
    "instagram_comments.csv": """
social_media,post_id,comment_id,comment_timestamp,predicted_sentiment,confidence_sentiment
instagram,i1,c1,2025-03-02 12:00:00 UTC, NEGATIVO ,0.80
instagram,i1,c1,2025-03-02 11:00:00 UTC,positivo,0.91
instagram,i1,c2,2025-03-02 13:00:00 UTC,neutro,0.55
instagram,i1,c3,2026-05-01 00:00:00 UTC,positivo,1
instagram,i4,c4,2025-03-01 01:00:00 UTC,negativo,0.7
instagram,i5,c5,2026-04-02 00:00:00 UTC,positivo,0.6
instagram,i8,c6,2025-03-05 00:00:00 UTC,negativo,0.9
""",
    "tiktok_comments.csv": """
social_media,post_id,comment_id,comment_timestamp,predicted_sentiment,confidence_sentiment
tiktok,t1,d1,2025-03-04 13:00:00 UTC,negativo,0.88
tiktok,t1,d2,2025-03-04 14:00:00 UTC,positivo,0
tiktok,t3,d3,2025-03-06 13:00:00 UTC,negativo,1.2
""",
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> Warehouse:
    folder = tmp_path_factory.mktemp("example")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    assert not elt.EltJob(
        write_deliveries(folder / "in", {1: DELIVERY}), warehouse
    ).run()
    return warehouse


def collect_report_rows(
    warehouse: Warehouse, report_name: str, *columns: str
) -> list[tuple]:
    report_df = REPORTS[report_name](
        StoredModels(warehouse.snapshot()), ANALYSIS_PERIOD
    )
    return [tuple(row) for row in report_df.select(*columns or "*").collect()]


def test_content_mart(finished):
    columns = ("content_id", "weekday", "engagement_total", "engagement_rate")
    assert collect_sorted_rows(finished.read("content_performance"), *columns) == [
        ("i1", 0, 23, 14.375),
        ("i2", 1, 20, 20.0),
        ("i3", 0, 0, 0.0),
        ("i4", 6, 1, 10.0),
        ("i5", 3, 9, 90.0),
        ("i6", 2, 0, None),
        ("t1", 2, 30, 15.0),
        ("t2", 3, 8, 10.0),
        ("t3", 4, 3, None),
        ("t4", 5, 0, 0.0),
    ]


def test_combined_mart(finished):
    commented_df = finished.read("content_with_sentiment").filter(
        "negative_comment_rate IS NOT NULL"
    )
    counts = collect_sorted_rows(
        commented_df, "content_id", "total_comments_with_sentiment", "negative_comments"
    )
    assert counts == [
        ("i1", 3, 1),
        ("i4", 1, 1),
        ("i5", 1, 0),
        ("t1", 2, 1),
        ("t3", 1, 1),
    ]


def test_audit_findings(spark, finished):
    findings_df = raw_audit_report(spark, finished.root.path).filter("violations > 0")
    assert collect_sorted_rows(
        findings_df, "check_name", "table_name", "violations"
    ) == [
        ("blank_key", "instagram_media", 1),
        ("duplicate_key", "instagram_comments", 1),
        ("duplicate_key", "instagram_media", 1),
        ("orphan", "instagram_comments", 1),
        ("orphan", "instagram_media_insights", 2),
        ("out_of_period", "instagram_comments", 2),
        ("out_of_period", "instagram_media", 1),
    ]


def test_row_funnel_accounts_for_every_raw_row(spark, finished):
    assert collect_sorted_rows(
        row_funnel(spark, finished.root.path), "table_name", "outcome", "row_count"
    ) == [
        ("instagram_comments", "no_content", 1),
        ("instagram_comments", "out_of_period", 1),
        ("instagram_comments", "reported", 4),
        ("instagram_comments", "superseded", 1),
        ("instagram_media", "blank_key", 1),
        ("instagram_media", "out_of_period", 1),
        ("instagram_media", "reported", 4),
        ("instagram_media", "superseded", 1),
        ("instagram_media", "unrated", 1),
        ("instagram_media_insights", "no_content", 1),
        ("instagram_media_insights", "out_of_period", 1),
        ("instagram_media_insights", "reported", 4),
        ("tiktok_comments", "reported", 3),
        ("tiktok_posts", "reported", 3),
        ("tiktok_posts", "unrated", 1),
    ]


def test_zeroed_engagement_reports_null_metrics(spark, finished):
    zeroed_rows = collect_sorted_rows(
        zeroed_engagement(spark, finished.root.path),
        "content_id",
        "unknown_terms",
        "known_rate",
    )
    assert zeroed_rows == [
        ("i3", "likes, comments, saves_or_favorites", 6.0),
        ("t4", "saves_or_favorites", 87.5),
    ]
