"""Tests for building, resuming, publishing and exporting marts. The corrupted values are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from feedmart.errors import (
    ConfigurationError,
    DataTestError,
    MissingColumnsError,
    RowCountError,
    UnreadableValueError,
)
from feedmart.models.layers import MARTS, Models
from feedmart.operators.frames import create_local_df
from feedmart.period import ANALYSIS_PERIOD
from feedmart.plans import build, publish
from feedmart.quality.audit import audit_report
from feedmart.sources.database import Database, configured_or_embedded
from feedmart.sources.warehouse import Warehouse
from tests.builders import (
    make_comment,
    insights,
    media,
    post,
    make_raw_tables,
    collect_sorted_rows,
    utc,
)


def test_build_reports_all_missing_columns(spark, warehouse):
    raw = dict(make_raw_tables(spark))
    raw["tiktok_posts"] = raw["tiktok_posts"].drop("reach", "favorites")
    with pytest.raises(
        MissingColumnsError, match="tiktok_posts lacks columns: favorites, reach"
    ):
        with warehouse.transaction() as transaction:
            build.build_marts(transaction, raw)


def test_strict_build_fails_on_unparseable_value_in_superseded_row(spark, warehouse):
    raw = make_raw_tables(
        spark,
        instagram_media=[media("m", like_count="12.0"), media("m", like_count="12")],
    )
    with pytest.raises(
        UnreadableValueError, match="instagram_media.like_count of row 1"
    ):
        with warehouse.transaction() as transaction:
            build.build_marts(transaction, raw, strict=True)


def test_rebuild_with_empty_input_overwrites_marts(spark, warehouse):
    for raw in (
        make_raw_tables(spark, tiktok_posts=[post("t", 1, 2)]),
        make_raw_tables(spark),
    ):
        with warehouse.transaction() as transaction:
            build.build_marts(transaction, raw, strict=True)
    totals = collect_sorted_rows(
        build.control_totals(warehouse.snapshot()),
        "row_count",
        "contents",
        "control_total",
    )
    assert totals == [(0, 0, 0)] * 6


def test_audit_skips_checks_that_depend_on_missing_table(spark):
    raw = {
        name: df
        for name, df in make_raw_tables(spark).items()
        if name != "instagram_media"
    }
    report = audit_report(spark, raw, ANALYSIS_PERIOD)
    assert collect_sorted_rows(report.filter("table_name = 'instagram_media'")) == [
        ("missing_table", "instagram_media", None, "error", 1, False)
    ]
    assert collect_sorted_rows(
        report.filter("check_name = 'orphan'"), "table_name"
    ) == [("tiktok_comments",)]
    assert (
        collect_sorted_rows(audit_report(spark, {}, ANALYSIS_PERIOD), "check_name")
        == [("missing_table",)] * 5
    )


def test_publishes_valid_rows_and_quarantines_invalid_rows(spark, warehouse):
    raw = make_raw_tables(
        spark,
        instagram_media=[
            media("good"),
            media("both"),
            media("negative", like_count="-1"),
        ],
        instagram_media_insights=[insights("good", 5, 10)],
        tiktok_posts=[post("both", 1, 2, business_username=" ")],
        instagram_comments=[
            make_comment("a", "good"),
            make_comment("b", "good", "misto"),
            make_comment("c", "negative"),
        ],
    )
    with warehouse.transaction() as transaction:
        publish.publish_clean_marts(transaction, Models(raw))
    published_df = warehouse.read("content_with_sentiment")
    assert collect_sorted_rows(
        published_df, "content_id", "total_comments_with_sentiment"
    ) == [("good", 1)]
    assert collect_sorted_rows(
        warehouse.read("quarantined_content_performance"), "content_id", "outcome"
    ) == [
        ("both", "incomplete"),
        ("both", "shared_id"),
        ("negative", "negative_metric"),
    ]
    quarantined_df = warehouse.read("quarantined_comment_sentiment")
    assert collect_sorted_rows(quarantined_df, "comment_id", "outcome") == [
        ("b", "bad_label"),
        ("c", "no_parent"),
    ]


def test_publish_aborts_when_data_test_fails(spark, warehouse):
    models = Models(make_raw_tables(spark, instagram_media=[media("m")]))
    models.content_performance = models.content_performance.replace(
        "instagram", "elsewhere", "platform"
    )
    with pytest.raises(
        DataTestError, match="accepted_values"
    ), warehouse.transaction() as transaction:
        publish.publish_clean_marts(transaction, models)
    assert warehouse.snapshot().names() == []


@pytest.fixture
def database(spark):
    with configured_or_embedded(spark) as db:
        yield db


def test_export_round_trips_values_and_is_idempotent(spark, database):
    rows = [
        ("a", " Ação \U0001f600\t", 2**62, utc("2025-06-01 12:00:00.000001"), 0.1),
        ("b", "x" * 100_000, -1, utc("1900-01-01"), 1e300),
        ("c", None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "id string, name string, reach long, at timestamp, rate double"
    )
    assert [database.replace({"trip": df}) for _ in range(2)] == [{"trip": 3}] * 2
    assert collect_sorted_rows(database.read("trip")) == rows


def test_export_over_existing_table_exposes_only_exported_columns(spark, database):
    spark.range(1).write.save(format="jdbc", dbtable="shown", **database.options)
    database.replace(
        {"shown": create_local_df(spark, [("a", 1)], "name string, reach long")}
    )
    exported_df = spark.read.load(format="jdbc", dbtable="shown", **database.options)
    assert [row.asDict() for row in exported_df.collect()] == [
        {"name": "a", "reach": 1}
    ]


def test_export_retries_once_then_fails_on_row_count_mismatch(
    spark, database, monkeypatch
):
    counts = iter([3, 2, 3, 3])
    monkeypatch.setattr(Database, "count", lambda self, table: next(counts))
    assert database.replace({"counted": spark.range(2)}) == {"counted": 2}
    with pytest.raises(RowCountError):
        database.replace({"counted": spark.range(5, 7)})
    assert collect_sorted_rows(database.read("counted")) == [(0,), (1,)]


def test_database_tables_are_replaced_atomically(spark, database):
    database.replace({"plain": spark.range(1), "viewed": spark.range(1)})
    # A dependent view makes dropping the second table fail after the first has been swapped.
    with database._transaction() as connection:
        connection.createStatement().execute(
            "CREATE VIEW dashboard AS SELECT * FROM viewed"
        )
    with pytest.raises(Py4JJavaError, match="DASHBOARD"):
        database.replace({"plain": spark.range(2), "viewed": spark.range(2)})
    assert [database.count(table) for table in ("plain", "viewed")] == [1, 1]


def test_export_requires_jdbc_url(spark):
    with pytest.raises(ConfigurationError, match="spark.feedmart.jdbc.url"):
        Database.from_session(spark)
