"""Test warehouse commits, upserts and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from feedmart.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from feedmart.operators.frames import create_local_df
from feedmart.sources import warehouse as storage
from feedmart.sources.folders import Location
from feedmart.sources.scratch import materialize, get_checkpoint_dir, temporary_scratch
from feedmart.sources.warehouse import Table, Warehouse
from tests.builders import collect_sorted_rows, utc

SCORES = Table("scores", key=["name"])


@pytest.fixture
def scores(spark):
    return lambda *rows: create_local_df(
        spark, rows, "name string, score long"
    ).coalesce(1)


def test_commit_publishes_tables_atomically(warehouse, scores):
    with warehouse.transaction() as transaction:
        transaction.replace(SCORES, scores(("a", 1)))
        transaction.append(Table("log"), scores(("b", 2)))
        assert warehouse.snapshot().names() == []
    assert warehouse.snapshot().names() == ["log", "scores"]


def test_failed_transaction_leaves_tables_unchanged(warehouse, scores):
    with warehouse.transaction() as transaction:
        transaction.replace(SCORES, scores(("a", 1)))
    with pytest.raises(MissingTableError), warehouse.transaction() as transaction:
        transaction.replace(SCORES, scores(("a", 2)))
        transaction.read("absent")
    assert collect_sorted_rows(warehouse.read("scores")) == [("a", 1)]
    assert warehouse.unreferenced_folders() == [
        (warehouse.root / transaction.folders("scores")[0]).path
    ]


def test_snapshot_is_isolated_from_later_commits(spark, warehouse, scores):
    snapshots = []
    for score in (1, 2):
        with warehouse.transaction() as transaction:
            transaction.replace(SCORES, scores(("a", score)))
        snapshots.append(Warehouse(spark, warehouse.root.path).snapshot())
    assert [collect_sorted_rows(snapshot.read("scores")) for snapshot in snapshots] == [
        [("a", 1)],
        [("a", 2)],
    ]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as slow_transaction:
        slow_transaction.notes["writer"] = "slower"
        with Warehouse(spark, warehouse.root.path).transaction() as fast_transaction:
            fast_transaction.notes["writer"] = "faster"
    assert warehouse.snapshot().notes == {"writer": "faster"}


@pytest.mark.parametrize(("patch_share", "bulk_is_kept"), [(100, True), (0, False)])
def test_compaction_preserves_upserts(
    warehouse, scores, monkeypatch, patch_share, bulk_is_kept
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    monkeypatch.setattr(storage, "MAX_PATCH_SHARE", patch_share)
    monkeypatch.setattr(storage, "PREFILTER_BYTES", 0)
    expected, base_folders = {}, set()
    for patch in (
        {"a": 1, "b": 1, None: 1},
        {"a": 2},
        {"a": 3, "c": 3},
        {None: 4},
        {"c": None},
    ):
        with warehouse.transaction() as transaction:
            transaction.upsert(SCORES, scores(*patch.items()))
        expected |= patch
        base_folders.add(transaction.folders("scores")[0])
        assert collect_sorted_rows(warehouse.read("scores")) == collect_sorted_rows(
            scores(*expected.items())
        )
        assert len(transaction.folders("scores")) <= 3
    assert (len(base_folders) == 1) == bulk_is_kept
    assert collect_sorted_rows(
        transaction.lookup("scores", scores(("a", 0), (None, 0), ("z", 0)))
    ) == [("a", 3), (None, 4)]


def test_small_key_lookup_scans_small_fraction_of_large_table(
    spark, warehouse, scores, settings, monkeypatch
):
    monkeypatch.setattr(storage, "PREFILTER_BYTES", 0)
    stored_df = (
        spark.range(2_000_000)
        .selectExpr("string(17000000 + id) AS name", "id AS score")
        .repartition(2, "name")
    )
    warehouse.replace(SCORES, stored_df)
    recent_and_late_ids = [*range(1_995_000, 2_000_000, 5), 700_000]
    candidates_df = warehouse.snapshot().candidates(
        "scores", scores(*((str(17_000_000 + n), 0) for n in recent_and_late_ids))
    )

    settings({"spark.sql.adaptive.enabled": False})
    assert sorted(row.score for row in candidates_df.collect()) == sorted(
        recent_and_late_ids
    )
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 0.05 * 2_000_000


def test_compaction_enables_file_skipping_for_small_loads(
    spark, warehouse, many_partitions, settings
):
    settings({"spark.sql.shuffle.partitions": 20})
    warehouse.replace(
        SCORES,
        spark.range(100_000)
        .selectExpr("string(17000000 + id) AS name")
        .repartition("name"),
    )
    recent_and_late_filter = (ds.field("name") >= "17099900") | (
        ds.field("name") == "17042000"
    )

    def count_unpruned_files() -> int:
        (folder,) = warehouse.snapshot().folders("scores")
        files = ds.dataset((warehouse.root / folder).path).get_fragments()
        return sum(
            bool(file.split_by_row_group(recent_and_late_filter)) for file in files
        )

    assert count_unpruned_files() == 20
    layouts = []
    for _ in range(2):
        with warehouse.transaction() as transaction:
            transaction.compact("scores")
        layouts.append(transaction.folders("scores"))
    assert count_unpruned_files() == 2
    assert (
        len(warehouse.read("scores").inputFiles()) == 20
        and warehouse.read("scores").count() == 100_000
    )
    assert layouts[0] == layouts[1]


def test_append_supports_schema_evolution(warehouse, scores):
    with warehouse.transaction() as transaction:
        transaction.append(Table("log"), scores(("a", 1)).drop("score"))
        transaction.append(Table("log"), scores(("b", 2)))
    assert collect_sorted_rows(warehouse.read("log")) == [("a", None), ("b", 2)]


def test_new_reader_sees_latest_commit(spark, warehouse):
    for commit_number in range(20):
        with warehouse.transaction() as transaction:
            transaction.notes["number"] = commit_number
        assert Warehouse(spark, warehouse.root.path).snapshot().notes == {
            "number": commit_number
        }


def test_appended_folder_count_is_bounded(warehouse, scores, monkeypatch):
    monkeypatch.setattr(storage, "MAX_APPENDED_FOLDERS", 4)
    with warehouse.transaction() as transaction:
        for score in range(7):
            transaction.append(Table("log"), scores(("a", score)))
    assert collect_sorted_rows(warehouse.read("log")) == [
        ("a", score) for score in range(7)
    ]
    assert len(transaction.folders("log")) == 4


def test_replace_month_does_not_rewrite_other_partitions(spark, warehouse):
    table = Table("posts", ["id"], by_month_of="at")
    posts = [(1, utc("2025-11-30 23:59")), (2, utc("2025-12-01")), (3, None)]
    posts_df = create_local_df(spark, posts, "id int, at timestamp")
    with warehouse.transaction() as transaction:
        transaction.replace(table, posts_df)
    original_folders = set(transaction.folders("posts"))
    with warehouse.transaction() as transaction:
        transaction.replace_month(table, date(2025, 12, 1), posts_df.limit(0))
    assert collect_sorted_rows(warehouse.read("posts"), "id") == [(1,), (3,)]
    assert set(transaction.folders("posts")) < original_folders


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3
    assert not any(Location(spark, file).exists() for file in temp_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_reuses_checkpoint_dir_without_changing_session_config():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert (
        Path(get_checkpoint_dir(session).removeprefix("file:")).is_dir()
        and session.conf == {}
    )
