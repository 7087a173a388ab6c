"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

from argparse import Namespace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmart.commands import give_up_deliveries
from feedmart.errors import ConfigurationError
from feedmart.sources.deliveries import EXPORTS_TABLE
from feedmart.sources.tables import MEDIA
from feedmart.streaming.alerts import CommentBursts, NegativeAlerts
from feedmart.streaming.audit import LoadAudit
from feedmart.streaming.deliveries import DeliveryIngest, get_unloaded_deliveries
from feedmart.streaming.inbox import Inbox
from feedmart.streaming.job import StreamJob
from feedmart.streaming.marts import LiveContentMart, LiveLeaderboard
from feedmart.streaming.reception import EarlyComments, HourlySentiment
from feedmart.streaming.replay import END_OF_HISTORY
from tests.builders import (
    make_arrow_table,
    make_comment,
    make_exports_table,
    insights,
    media,
    post,
    make_raw_tables,
    collect_sorted_rows,
    make_valid_delivery,
    utc,
)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def feed(spark, inbox, warehouse):
    """Deliver rows, run a job from its checkpoint until it has caught up, and return its result."""

    def deliver_and_run(job: StreamJob, **rows_by_table):
        tables = make_raw_tables(spark, **rows_by_table)
        inbox.deliver({name: tables[name] for name in rows_by_table})
        job.catch_up(inbox, warehouse, partitions=2)
        return job.result(warehouse.snapshot())

    return deliver_and_run


def make_comments_at(
    minute_offsets: list[float], loaded_at: str = "2025-06-02", label: str = "negativo"
) -> list[dict]:
    start = utc("2025-06-01 12:00")
    return [
        make_comment(f"c{m}", "p", label, str(start + timedelta(minutes=m)), loaded_at)
        for m in minute_offsets
    ]


def test_content_mart_buffers_early_insights_and_ignores_stale_rows(feed):
    job = LiveContentMart()
    columns = ("content_id", "engagement_rate")
    initial_df = feed(
        job,
        instagram_media=[media("a")],
        instagram_media_insights=[insights("b", 1, 2, "2025-09-01")],
    )
    assert collect_sorted_rows(initial_df, *columns) == [("a", None)]
    updated_df = feed(
        job,
        instagram_media=[media("b")],
        instagram_media_insights=[insights("b", 9, 9), insights("a", 1, 4)],
    )
    assert collect_sorted_rows(updated_df, *columns) == [("a", 25.0), ("b", 50.0)]


def test_leaderboard_reranks_when_top_content_is_demoted_or_removed(feed):
    job = LiveLeaderboard()
    columns = ("account_name", "position", "content_id")
    other_posts = [
        post("moves", 1, 9, business_username="bia"),
        post("unrated", 1, 9, business_username="caio"),
    ]
    feed(
        job,
        tiktok_posts=[post(f"t{likes}", likes, 9) for likes in (1, 2, 3, 4)]
        + other_posts,
    )
    updated_posts = [
        post("t4", 0, 9, "2025-07-01"),
        post("moves", 1, 9, "2025-07-01", business_username=None),
        post("unrated", 1, 0, "2025-07-01", business_username="caio"),
    ]
    leaders = collect_sorted_rows(feed(job, tiktok_posts=updated_posts), *columns)
    assert leaders == [
        ("ana", 1, "t3"),
        ("ana", 2, "t2"),
        ("ana", 3, "t1"),
        (None, 1, "moves"),
    ]


def test_load_can_span_batches_in_any_row_order(feed, warehouse):
    job = HourlySentiment()
    invalid_comments = [
        make_comment(None, "p"),
        make_comment("f", "p", at="2052-01-01"),
        make_comment("l", "p", at="2025-01-01"),
    ]
    feed(
        job,
        tiktok_comments=[
            make_comment("c", "p", "positivo", row_id=9),
            *invalid_comments,
        ],
    )
    hourly_df = feed(
        job,
        tiktok_comments=[
            make_comment("c", "p", "negativo", row_id=8),
            make_comment("c", "p", "neutro", row_id=10),
        ],
    )
    assert collect_sorted_rows(hourly_df) == [
        ("tiktok", utc("2025-06-01 13:00"), 1, 0, 0, 1)
    ]
    assert collect_sorted_rows(warehouse.read("untimely_comments"), "reason") == [
        ("future_dated",),
        ("incomplete",),
        ("late",),
    ]


def test_early_comments_can_arrive_before_content_and_use_its_first_version(feed):
    job = EarlyComments()
    last_second_in_window = "2025-06-02 11:59:59"
    assert feed(job, instagram_comments=[make_comment("a", "m", "negativo")]).isEmpty()
    feed(job, instagram_media=[media("m", "2025-06-04")])
    result_df = feed(
        job,
        instagram_media=[
            media(
                "m", "2025-06-05 11:59:59", username="renamed", timestamp="2025-06-04"
            )
        ],
        instagram_comments=[
            make_comment(
                "b", "m", at=last_second_in_window, loaded="2025-06-05 11:59:59"
            ),
            make_comment(
                "c", "m", at="2025-06-02 12:00:00", loaded="2025-06-05 11:59:59"
            ),
        ],
    )
    assert collect_sorted_rows(result_df) == [
        (
            "instagram",
            "m",
            "ana",
            utc("2025-06-01 12:00"),
            2,
            1,
            utc("2025-06-01 13:00"),
        )
    ]


def test_event_exactly_72_hours_late_merges_two_sessions(feed, inbox):
    job = CommentBursts()
    deadline = "2025-06-04 13:00:00"
    latest_comments = [make_comment("newest", "other", at=deadline, loaded=deadline)]
    session_comments = make_comments_at([0, 30, 90, 120, 150.001])
    assert feed(
        job,
        tiktok_comments=session_comments + latest_comments,
        instagram_comments=latest_comments,
    ).isEmpty()
    feed(job, tiktok_comments=make_comments_at([60], deadline))
    inbox.advance_clock(END_OF_HISTORY)
    assert collect_sorted_rows(feed(job)) == [
        ("tiktok", "p", utc("2025-06-01 12:00"), utc("2025-06-01 14:00"), 5, 5)
    ]


def test_event_time_skew_between_platforms_does_not_make_rows_late(feed, inbox):
    job = NegativeAlerts()
    newer_comments = [make_comment("ahead", "q", at="2025-12-01", loaded="2025-12-01")]
    feed(
        job,
        instagram_comments=newer_comments,
        tiktok_comments=[make_comment("future", "q", at="2052-01-01")],
    )
    assert feed(
        job,
        tiktok_comments=make_comments_at(range(5))
        + make_comments_at(range(300, 305), label="neutro"),
    ).isEmpty()
    alerts_df = feed(
        job, instagram_comments=newer_comments, tiktok_comments=newer_comments
    )
    assert collect_sorted_rows(alerts_df) == [
        ("tiktok", "p", utc("2025-06-01 12:00"), 10, 5)
    ]


def test_load_audit_detects_duplicate_keys_across_batches_and_loads(feed):
    job = LoadAudit()
    feed(job, instagram_media=[media("m") | {"row_id": 9}])
    findings_df = feed(
        job,
        instagram_media=[
            media("m"),
            media("m ", "2026-06-01"),
            media("m", "2027-06-01"),
        ],
    )
    assert collect_sorted_rows(
        findings_df, "loaded_at", "row_count", "repeated_keys", "severity"
    ) == [
        (utc("2025-06-02"), 2, 1, "warning"),
        (utc("2026-06-01"), 1, 0, "ok"),
        (utc("2027-06-01"), 1, 1, "warning"),
    ]


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "job", [HourlySentiment(), CommentBursts()], ids=lambda job: job.name
)
def test_output_is_exactly_once_despite_crash_before_or_after_commit(
    feed, inbox, monkeypatch, job, committed
):
    original_commit = StreamJob._commit

    def failing_commit(self, warehouse, batch_df, batch_id):
        if committed:
            original_commit(self, warehouse, batch_df, batch_id)
        if not committed or not self.result(warehouse.snapshot()).isEmpty():
            raise OSError("power cut")

    inbox.advance_clock(END_OF_HISTORY)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamJob, "_commit", failing_commit)
        feed(job, tiktok_comments=make_comments_at(range(5)))
    assert collect_sorted_rows(feed(job), "comments", "negative_comments") == [(5, 5)]


def test_running_job_processes_new_rows_and_preserves_session_config(
    spark, inbox, warehouse
):
    job = HourlySentiment()
    query = job.start(inbox, warehouse, every="200 milliseconds", partitions=2)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for count, row in enumerate(make_comments_at([1, 2]), start=1):
            inbox.deliver(
                {
                    "tiktok_comments": make_raw_tables(spark, tiktok_comments=[row])[
                        "tiktok_comments"
                    ]
                }
            )
            query.processAllAvailable()
            assert collect_sorted_rows(
                job.result(warehouse.snapshot()), "comments"
            ) == [(count,)]
    finally:
        query.stop()


def test_job_restart_fails_when_checkpoint_is_missing(feed, warehouse):
    with warehouse.transaction() as transaction:
        transaction.notes["load_audit_batch"] = 3
    with pytest.raises(ConfigurationError, match="checkpoint is gone"):
        feed(LoadAudit())


def test_delivery_loads_exactly_once_when_last_file_arrives(spark, inbox, warehouse):
    deliveries = {
        1: make_valid_delivery("a"),
        2: make_valid_delivery("b"),
        3: make_valid_delivery("c", tiktok_posts=""),
    }
    files = {
        delivery_id: [(delivery_id, *file) for file in contents.items()]
        for delivery_id, contents in deliveries.items()
    }
    batches = [
        (files[1][:4] + files[3][:3] + files[2], [2]),
        (files[1][2:] + files[3][3:] + [(4, *files[1][0][1:])], [1, 2]),
        (files[1] + files[3] + [(2, "notes.txt", "late stray file")], [1, 2]),
    ]
    job = DeliveryIngest()
    for batch, expected_ids in batches:
        inbox.deliver({EXPORTS_TABLE: spark.createDataFrame(make_exports_table(batch))})
        job.catch_up(inbox, warehouse)
        stored_counts = collect_sorted_rows(
            job.result(warehouse.snapshot()), "delivery_id", "stored_rows"
        )
        assert stored_counts == [
            (delivery_id, 1) for delivery_id in expected_ids for _ in range(5)
        ]
    assert (
        len(set(collect_sorted_rows(warehouse.read("instagram_media"), "row_id"))) == 2
    )
    unloaded_df = get_unloaded_deliveries(warehouse.snapshot())
    assert set(collect_sorted_rows(unloaded_df, "delivery_id", "state")) == {
        (3, "rejected"),
        (4, "incomplete"),
    }
    # The buffer holds the first batch's files for deliveries 1 and 3 (one is empty), plus one file for delivery 4.
    buffered_counts = collect_sorted_rows(
        warehouse.read("waiting_records").groupBy("delivery_id").count()
    )
    assert buffered_counts == [(1, 8), (3, 5), (4, 2)]


def test_expired_delivery_is_evicted_from_buffer_and_never_loaded(
    spark, inbox, warehouse
):
    files = {
        delivery_id: [
            (delivery_id, *file)
            for file in make_valid_delivery(str(delivery_id)).items()
        ]
        for delivery_id in (1, 2, 3)
    }
    job = DeliveryIngest()

    def ingest_batch(batch):
        inbox.deliver({EXPORTS_TABLE: spark.createDataFrame(make_exports_table(batch))})
        job.catch_up(inbox, warehouse, partitions=2)

    ingest_batch([(1, "notes.txt", "only a stray file"), *files[2][:4], *files[3][:4]])
    give_up_deliveries(
        spark, Namespace(warehouse=warehouse.root.path, before=3, rows=10)
    )
    assert collect_sorted_rows(
        warehouse.read("waiting_records").groupBy("delivery_id").count()
    ) == [(3, 8)]

    ingest_batch(files[1] + files[2] + files[3][4:])
    assert (
        collect_sorted_rows(
            job.result(warehouse.snapshot()), "delivery_id", "stored_rows"
        )
        == [(3, 1)] * 5
    )
    unloaded_df = get_unloaded_deliveries(warehouse.snapshot())
    assert set(collect_sorted_rows(unloaded_df, "delivery_id", "state")) == {
        (1, "expired"),
        (2, "expired"),
    }


def test_reads_files_with_special_characters_in_path(spark, warehouse, tmp_path):
    folder = tmp_path / "landing zone" / MEDIA.name
    folder.mkdir(parents=True)
    names = ["a b+c", "load[1]{2}", "100%25", "março"]
    for name in names:
        pq.write_table(
            make_arrow_table(MEDIA, [media(name)]), folder / f"{name}.parquet"
        )
    EarlyComments().catch_up(Inbox(spark, str(folder.parent)), warehouse)
    assert collect_sorted_rows(
        EarlyComments().result(warehouse.snapshot()), "content_id"
    ) == [(name,) for name in sorted(names)]
