"""Tests that the warehouse returns correct rows or reports stale models after any sequence of jobs."""

from datetime import date

import pytest

from feedmart.errors import ConfigurationError
from feedmart.incremental import retention
from feedmart.incremental.append import append_loads
from feedmart.incremental.backfill import backfill_month
from feedmart.incremental.merge import merge_marts
from feedmart.models import queries as models
from feedmart.models.layers import MARTS, find_stale_models
from feedmart.operators.frames import create_local_df
from feedmart.period import Period
from feedmart.plans import build
from feedmart.plans.ingest import ingest
from feedmart.sources.deliveries import read_deliveries
from feedmart.sources.warehouse import Warehouse
from tests.builders import (
    make_comment,
    post,
    make_raw_tables,
    collect_sorted_rows,
    make_valid_delivery,
    write_deliveries,
)

MAY = "1746100800"
JUNE = "1748779200"
JULY = "1751371200"
STORED_POSTS = [
    post("may", 1, 10, create_time=MAY),
    post("june", 2, 10),
    post("july", 1, 10, create_time=JULY),
]


def commit(warehouse: Warehouse, job, *args) -> None:
    with warehouse.transaction() as transaction:
        job(transaction, *args)


@pytest.fixture
def built(spark, warehouse) -> Warehouse:
    build.load_and_build(
        warehouse,
        make_raw_tables(
            spark,
            tiktok_posts=STORED_POSTS,
            tiktok_comments=[make_comment("c", "june")],
        ),
    )
    return warehouse


def test_ingest_updates_staging_and_leaves_marts_stale(spark, built, tmp_path):
    commit(
        built,
        ingest,
        read_deliveries(
            spark, write_deliveries(tmp_path / "in", {1: make_valid_delivery()})
        ),
    )
    assert collect_sorted_rows(
        models.stage_tiktok_posts(spark, built.root.path), "content_id"
    ) == [("ta",)]
    assert {mart.name for mart in MARTS} < set(find_stale_models(built.snapshot()))


def test_backfill_after_merge_is_idempotent_and_preserves_other_partitions(
    spark, built
):
    merged_posts = [
        post("june", 3, 10, "2025-08-01"),
        post("may", 4, 10, "2025-08-01", create_time=MAY),
    ]
    commit(built, merge_marts, make_raw_tables(spark, tiktok_posts=merged_posts))
    other_partitions = {
        folder
        for folder in built.snapshot().folders("content_performance")
        if "=2025-0" in folder
    }
    other_partitions -= {
        folder for folder in other_partitions if folder.endswith("06-01")
    }

    late_posts = [
        post("july", 5, 10, "2025-09-01", create_time=JUNE),
        post("june", 6, 10, "2025-09-01"),
    ]
    for _ in range(3):
        commit(
            built,
            backfill_month,
            make_raw_tables(
                spark, tiktok_posts=STORED_POSTS + merged_posts + late_posts
            ),
            date(2025, 6, 1),
        )
        rates = [
            collect_sorted_rows(built.read(mart), "content_id", "engagement_rate")
            for mart in (MARTS[0].name, MARTS[2].name)
        ]
        assert rates[0] == [
            ("july", 10.0),
            ("july", 50.0),
            ("june", 60.0),
            ("may", 40.0),
        ]
        assert rates[1] == rates[0][1:]
    assert len(other_partitions) == 2 and other_partitions < set(
        built.snapshot().folders("content_performance")
    )
    assert find_stale_models(built.snapshot()) == []


def test_archive_is_idempotent_and_blocks_rollback_of_archived_period(spark, warehouse):
    build.load_and_build(
        warehouse,
        make_raw_tables(
            spark, tiktok_posts=[post("t", 1, 10), post("t", 2, 10, "2025-06-03")]
        ),
    )
    for _ in range(2):
        commit(warehouse, retention.archive_superseded, date(2025, 7, 1))
        likes = [
            collect_sorted_rows(warehouse.read(name), "likes")
            for name in ("tiktok_posts", "archived_tiktok_posts")
        ]
        assert likes == [[("2",)], [("1",)]]
    assert find_stale_models(warehouse.snapshot()) == []
    with pytest.raises(ConfigurationError, match="archived"):
        commit(
            warehouse, retention.roll_back, Period(date(2025, 6, 3), date(2025, 6, 4))
        )


def test_account_erasure_removes_all_comment_versions(spark, warehouse):
    videos = [post("gone", 1, 10), post("stays", 1, 10, business_username="bia")]
    comments = [
        make_comment("moved", "stays"),
        make_comment("moved", "gone", loaded="2025-07-01"),
        make_comment("own", "stays"),
    ]
    source = build.load_and_build(
        warehouse, make_raw_tables(spark, tiktok_posts=videos, tiktok_comments=comments)
    )
    accounts_to_erase = create_local_df(spark, [["ana"]], "account_name string")
    with Warehouse(spark).transaction() as target_transaction:
        retention.copy_without_accounts(source, target_transaction, accounts_to_erase)
    assert collect_sorted_rows(
        target_transaction.read("tiktok_comments"), "comment_id"
    ) == [("own",)]
    with pytest.raises(
        ConfigurationError, match="new warehouse"
    ), warehouse.transaction() as in_place_transaction:
        retention.copy_without_accounts(source, in_place_transaction, accounts_to_erase)
