"""Incremental updates to a few keys must avoid shuffling all unaffected rows and must match a full build."""

from datetime import date

import pytest

from feedmart.incremental import retention
from feedmart.incremental.changes import with_merge_actions
from feedmart.incremental.merge import merge_comments
from feedmart.models import layers, views
from feedmart.operators import joins, key_filter
from feedmart.operators.frames import create_local_df
from feedmart.period import Period
from feedmart.plans import build
from feedmart.sources import warehouse as storage
from feedmart.sources.raw import split_loads, write_raw_tables, read_raw_tables
from feedmart.sources.tables import SOURCES
from feedmart.sources.warehouse import Snapshot, Warehouse
from feedmart.streaming.marts import LiveAccountSentiment
from feedmart.streaming.reception import EarlyComments
from tests.builders import (
    make_comment,
    insights,
    media,
    post,
    make_raw_tables,
    collect_sorted_rows,
)
from tests.work import measured

pytestmark = pytest.mark.usefixtures("many_partitions")

NUM_UNAFFECTED_ROWS = 5000
LATER_LOAD_DATE = "2025-06-03"
LATER_LOAD_PERIOD = Period(date(2025, 6, 3), date(2025, 6, 4))


@pytest.fixture
def history(spark):
    """Build synthetic loads: many unchanged comments, plus a later load that updates, reassigns and inserts a few rows."""
    return make_raw_tables(
        spark,
        instagram_media=[
            media("i"),
            media("j", username="bia"),
            media("new", LATER_LOAD_DATE),
        ],
        instagram_media_insights=[
            insights("i", 5, 50),
            insights("i", 9, 60, LATER_LOAD_DATE),
            insights("j", 1, 10, LATER_LOAD_DATE),
        ],
        tiktok_posts=[
            post("t", 1, 10),
            post("t", 2, 20, LATER_LOAD_DATE),
            post("j", 3, 30),
        ],
        instagram_comments=[
            *(make_comment(f"c{i}", "i") for i in range(NUM_UNAFFECTED_ROWS)),
            make_comment("moved", "i", "negativo"),
            make_comment("moved", "j", loaded=LATER_LOAD_DATE),
        ],
        tiktok_comments=[
            make_comment("moved", "j"),
            make_comment("added", "t", loaded=LATER_LOAD_DATE),
            make_comment(None, "t", loaded=LATER_LOAD_DATE),
        ],
    )


@pytest.fixture(params=[key_filter.FILTER_WORDS, 1], ids=["roomy", "crowded"])
def any_filter(request, monkeypatch):
    """Run with the default key filter size and with a one-word filter, which yields many false positives."""
    monkeypatch.setattr(key_filter, "FILTER_WORDS", request.param)


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every table and every set of keys as large."""
    monkeypatch.setattr(storage, "PREFILTER_BYTES", 0)
    monkeypatch.setattr(storage, "SMALL_PATCH_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_DENSE_KEYS", 0)


def assert_matches_full_build(snapshot: Snapshot) -> None:
    full_build = build.load_and_build(
        Warehouse(snapshot.spark), read_raw_tables(snapshot)
    )
    assert not layers.find_stale_models(snapshot)
    for table in layers.STORED_MODELS:
        actual, expected = (
            collect_sorted_rows(source.read(table.name, with_hidden=True))
            for source in (snapshot, full_build)
        )
        assert actual == expected, table.name


@pytest.mark.usefixtures("any_filter")
def test_rollback_shuffles_only_affected_keys(spark, warehouse, history):
    original_snapshot = build.load_and_build(warehouse, history)
    with measured(spark) as metrics, warehouse.transaction() as transaction:
        affected_keys = retention.roll_back(transaction, LATER_LOAD_PERIOD)
        reverted_rows = collect_sorted_rows(
            retention.get_reverted_rows(original_snapshot, transaction, affected_keys)
        )
    assert 0 < metrics.rows_shuffled < NUM_UNAFFECTED_ROWS / 2
    assert reverted_rows == collect_sorted_rows(
        retention.get_reverted_rows(original_snapshot, transaction)
    )
    assert_matches_full_build(warehouse.snapshot())


def test_rollback_rebuilds_marts_built_from_other_raw_tables(spark, warehouse, history):
    build.load_and_build(warehouse, history)
    with warehouse.transaction() as transaction:
        build.build_marts(
            transaction, make_raw_tables(spark, tiktok_posts=[post("foreign", 1, 10)])
        )
        retention.roll_back(transaction, LATER_LOAD_PERIOD)
    assert_matches_full_build(warehouse.snapshot())


def assert_views_match_raw_tables(warehouse: Warehouse) -> None:
    views.register_models(warehouse.spark, warehouse.root.path)
    models = layers.Models(read_raw_tables(warehouse.snapshot()))
    for name, get_model in views.MODEL_ACCESSORS.items():
        if not name.startswith("mart_"):
            assert collect_sorted_rows(
                warehouse.spark.table(name)
            ) == collect_sorted_rows(get_model(models)), name


def test_model_views_shuffle_only_rows_appended_since_build(spark, warehouse, history):
    earlier_loads, later_loads = split_loads(history, SOURCES, LATER_LOAD_PERIOD.start)
    build.load_and_build(warehouse, earlier_loads)
    with measured(spark) as metrics:
        views.model_totals(spark, warehouse.root.path).collect()
        with warehouse.transaction() as transaction:
            write_raw_tables(transaction, later_loads, append=True)
        views.model_totals(spark, warehouse.root.path).collect()
    assert 0 < metrics.rows_shuffled < NUM_UNAFFECTED_ROWS / 2
    assert_views_match_raw_tables(warehouse)
    with warehouse.transaction() as transaction:
        write_raw_tables(transaction, later_loads)
    assert_views_match_raw_tables(warehouse)


@pytest.mark.usefixtures("any_filter")
def test_erasure_shuffles_only_candidate_rows(spark, warehouse, history):
    original_snapshot = build.load_and_build(Warehouse(spark), history)
    with measured(spark) as metrics, warehouse.transaction() as transaction:
        retention.copy_without_accounts(
            original_snapshot,
            transaction,
            create_local_df(spark, [("bia",)], "account_name string"),
        )
    assert 0 < metrics.rows_shuffled < NUM_UNAFFECTED_ROWS / 2
    assert collect_sorted_rows(warehouse.read("instagram_media"), "id") == [
        ("i",),
        ("new",),
    ]
    assert (
        collect_sorted_rows(warehouse.read("instagram_comments"), "post_id")
        == [("i",)] * NUM_UNAFFECTED_ROWS
    )
    assert collect_sorted_rows(
        warehouse.read("tiktok_comments")
    ) == collect_sorted_rows(history["tiktok_comments"])
    assert_matches_full_build(warehouse.snapshot())


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark):
    filtered_df = joins.prefilter_by_keys(
        spark.range(10_000), spark.range(0, 10_000, 20), ["id"], max_broadcast=0
    )
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 10_000, 20))
    assert len(ids) < 600


@pytest.mark.usefixtures("large_tables")
def test_early_comments_are_shuffled_once_for_write_and_once_for_join(spark, warehouse):
    batches = [
        {
            "instagram_media": [media("i"), media("j")],
            "instagram_comments": [make_comment("moved", "j", loaded=LATER_LOAD_DATE)],
        },
        {
            "instagram_comments": [
                make_comment("relabelled", "i", loaded=LATER_LOAD_DATE),
                make_comment("kept", "j"),
            ]
        },
        {
            "instagram_comments": [
                make_comment("moved", "i"),
                make_comment("relabelled", "i", "negativo"),
                *(make_comment(f"c{i}", "i") for i in range(NUM_UNAFFECTED_ROWS)),
            ]
        },
    ]
    for batch in batches:
        with measured(spark) as metrics, warehouse.transaction() as transaction:
            EarlyComments().merge(transaction, make_raw_tables(spark, **batch))
    assert NUM_UNAFFECTED_ROWS < metrics.rows_shuffled < 3.5 * NUM_UNAFFECTED_ROWS
    actual = collect_sorted_rows(
        EarlyComments().result(warehouse.snapshot()),
        "content_id",
        "comments",
        "negative_comments",
    )
    assert actual == [("i", NUM_UNAFFECTED_ROWS + 2, 1), ("j", 1, 0)]


@pytest.mark.usefixtures("large_tables")
def test_account_totals_read_changed_comments_once(spark, warehouse, history):
    job = LiveAccountSentiment(layers.Models(history).publications)
    for batch in reversed(split_loads(history, SOURCES, LATER_LOAD_PERIOD.start)):
        with measured(spark) as metrics, warehouse.transaction() as transaction:
            job.merge(transaction, batch)
    assert NUM_UNAFFECTED_ROWS < metrics.rows_read < 1.5 * NUM_UNAFFECTED_ROWS
    actual = collect_sorted_rows(
        job.result(warehouse.snapshot()), "platform", "account_name", "total_comments"
    )
    assert actual == [
        ("instagram", "ana", NUM_UNAFFECTED_ROWS),
        ("instagram", "bia", 1),
        ("tiktok", "ana", 2),
    ]


@pytest.mark.usefixtures("large_tables", "any_filter")
def test_merge_and_report_do_not_shuffle_unchanged_comments(spark, warehouse, history):
    earlier_loads, later_loads = split_loads(history, SOURCES, LATER_LOAD_PERIOD.start)
    with warehouse.transaction() as transaction:
        build.build_comment_mart(transaction, earlier_loads)
    with measured(spark) as metrics, warehouse.transaction() as transaction:
        changes = merge_comments(transaction, later_loads)
        report = collect_sorted_rows(
            with_merge_actions(transaction, layers.COMMENT_SENTIMENT, changes)
        )
    assert 0 < metrics.rows_shuffled < NUM_UNAFFECTED_ROWS / 2
    assert [row[:-1] for row in report] == collect_sorted_rows(
        layers.Models(history).comment_sentiment
    )
    changed_rows = [
        (row[0], row[2], row[-1]) for row in report if row[-1] != "unchanged"
    ]
    assert changed_rows == [
        ("instagram", "moved", "updated"),
        ("tiktok", "added", "inserted"),
    ]
