"""Incremental jobs must be idempotent and match a full build regardless of run order."""

from datetime import date

import pytest

from feedmart.incremental.append import append_loads
from feedmart.incremental.backfill import backfill_month
from feedmart.incremental.drift import detect_mart_drift, restated_answers
from feedmart.incremental.merge import (
    merge_content,
    merge_marts,
    merge_sentiment_counts,
)
from feedmart.models.layers import MARTS, Models
from feedmart.plans.build import build_content_mart, build_marts
from feedmart.plans.ingest import ingest
from feedmart.sources.deliveries import read_deliveries
from tests.builders import (
    make_comment,
    insights,
    media,
    post,
    make_raw_tables,
    collect_sorted_rows,
    make_valid_delivery,
    write_deliveries,
)


def test_merge_writes_only_changed_content(spark, warehouse):
    existing_raw = make_raw_tables(
        spark,
        instagram_media=[media("a"), media("b")],
        instagram_media_insights=[insights("c", 1, 4)],
        tiktok_posts=[post("c", 1, 2)],
    )
    incoming_raw = make_raw_tables(
        spark, instagram_media=[media("b", "2025-07-01"), media("c", "2025-07-01")]
    )
    with warehouse.transaction() as transaction:
        build_content_mart(transaction, existing_raw)
        base_folders = transaction.folders("content_performance")
        changes_df = merge_content(transaction, incoming_raw)
    assert collect_sorted_rows(changes_df, "content_id", "engagement_rate") == [
        ("c", 25.0)
    ]
    assert transaction.folders("content_performance")[:-1] == base_folders


def test_moved_comment_is_retracted_from_old_counts_once(spark, warehouse):
    original_raw = make_raw_tables(
        spark, tiktok_comments=[make_comment("c", "old", "negativo")]
    )
    moved_raw = make_raw_tables(
        spark, tiktok_comments=[make_comment("c", "new", "neutro", loaded="2025-07-01")]
    )
    undated_raw = make_raw_tables(
        spark,
        tiktok_comments=[make_comment("c", "other", at=None, loaded="2025-08-01")],
    )
    for raw in (original_raw, moved_raw, moved_raw, undated_raw):
        with warehouse.transaction() as transaction:
            merge_sentiment_counts(transaction, raw)
    assert collect_sorted_rows(warehouse.read("sentiment_counts")) == [
        ("tiktok", "new", 1, 0, 1, 0),
        ("tiktok", "old", 0, 0, 0, 0),
    ]


def test_backfill_deduplicates_before_filtering_by_month(spark, warehouse):
    june, july = "1748779200", "1751371200"
    existing_posts = [
        post("stays", 1, 9),
        post("leaves", 1, 9),
        post("stale", 1, 9, create_time=july),
    ]
    corrected_times = {"stays": june, "leaves": july, "stale": july}
    updated_posts = [
        post(key, 2, 9, "2025-09-01", create_time=time)
        for key, time in corrected_times.items()
    ]
    with warehouse.transaction() as transaction:
        build_content_mart(
            transaction, make_raw_tables(spark, tiktok_posts=existing_posts)
        )
    for _ in range(2):
        with warehouse.transaction() as transaction:
            backfill_month(
                transaction,
                make_raw_tables(spark, tiktok_posts=existing_posts + updated_posts),
                date(2025, 6, 15),
            )
        assert collect_sorted_rows(
            warehouse.read("content_performance"), "content_id", "likes"
        ) == [("stale", 1), ("stays", 2)]


def test_merge_after_backfill_updates_combined_mart(spark, warehouse):
    existing_posts = [post("grown", 1, 10)]
    late_posts = [post("grown", 2, 10, "2025-09-01"), post("new", 3, 10, "2025-09-01")]
    with warehouse.transaction() as transaction:
        build_marts(
            transaction,
            make_raw_tables(
                spark,
                tiktok_posts=existing_posts,
                tiktok_comments=[make_comment("c", "new")],
            ),
        )
        backfill_month(
            transaction,
            make_raw_tables(spark, tiktok_posts=existing_posts + late_posts),
            date(2025, 6, 1),
        )
        merge_marts(transaction, make_raw_tables(spark, tiktok_posts=late_posts))
    columns = ("content_id", "engagement_rate", "total_comments_with_sentiment")
    assert collect_sorted_rows(warehouse.read("content_with_sentiment"), *columns) == [
        ("grown", 20.0, 0),
        ("new", 30.0, 1),
    ]


def test_load_can_be_reappended_after_ingest_overwrites_it(spark, warehouse, tmp_path):
    load = make_raw_tables(spark, instagram_media=[media("appended") | {"row_id": 99}])
    with warehouse.transaction() as transaction:
        append_loads(transaction, load)
        ingest(
            transaction,
            read_deliveries(
                spark, write_deliveries(tmp_path / "in", {1: make_valid_delivery()})
            ),
        )
        append_loads(transaction, load)
    assert collect_sorted_rows(warehouse.read("instagram_media"), "id") == [
        ("appended",),
        ("ia",),
    ]


def test_append_drops_exact_duplicates_and_skips_finished_loads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("feedmart.sources.warehouse.PREFILTER_BYTES", 0)
    first_load = [media("m"), media("m"), media(None)]
    second_load = [
        media(key, "2025-06-03") | {"row_id": 10 + n}
        for n, key in enumerate(["m", "m ", "", None])
    ]
    for rows in (first_load, first_load + second_load, second_load):
        with warehouse.transaction() as transaction:
            append_loads(transaction, make_raw_tables(spark, instagram_media=rows))
    assert len(transaction.folders("instagram_media")) == 2
    assert collect_sorted_rows(warehouse.read("instagram_media"), "row_id", "id") == [
        (1, "m"),
        (3, None),
        (11, "m "),
        (12, ""),
    ]
    assert collect_sorted_rows(
        warehouse.read("finished_loads"), "received", "appended", "duplicates"
    ) == [(3, 2, 1), (4, 2, 2)]


def test_drift_detection_reports_missing_surplus_and_stale_rows(spark, warehouse):
    previous_raw = make_raw_tables(
        spark,
        tiktok_posts=[post("same", 1, 0), post("grown", 1, 9), post("gone", 1, 9)],
    )
    current_raw = make_raw_tables(
        spark,
        tiktok_posts=[post("same", 1, 0), post("grown", 2, 9)],
        tiktok_comments=[make_comment("c", None)],
    )
    snapshots = []
    for raw in (previous_raw, current_raw):
        with warehouse.transaction() as transaction:
            build_marts(transaction, raw)
        snapshots.append(warehouse.snapshot())
    assert collect_sorted_rows(
        detect_mart_drift(*snapshots), "mart", "record_id", "finding"
    ) == [
        ("comment_sentiment", "c", "missing"),
        ("content_performance", "gone", "surplus"),
        ("content_performance", "grown", "stale"),
        ("content_with_sentiment", "gone", "surplus"),
        ("content_with_sentiment", "grown", "stale"),
    ]
