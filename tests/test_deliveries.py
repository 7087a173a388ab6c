"""Tests for reading, validating and loading CSV deliveries. The malformed files are synthetic."""

import csv
import io
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from feedmart.errors import ConfigurationError, RowCountError
from feedmart.plans import ingest
from feedmart.sources.deliveries import read_delivery_folders, split_export_records
from feedmart.sources.tables import MEDIA
from feedmart.sources.warehouse import Table, Warehouse
from tests import awkward
from tests.builders import (
    make_exports_table,
    collect_sorted_rows,
    make_valid_delivery,
    write_deliveries,
)


@pytest.fixture(params=["table", "folders"])
def read(request, spark, settings, tmp_path):
    """Provide a table- or folder-based reader of delivery records. Files are read in very small splits."""

    def read_from_table(deliveries):
        files = [
            (delivery_id, *file)
            for delivery_id, bodies in deliveries.items()
            for file in bodies.items()
        ]
        return split_export_records(
            spark.createDataFrame(make_exports_table(files + files[:2]))
        )

    def read_from_folders(deliveries):
        size = sum(
            len(body) for files in deliveries.values() for body in files.values()
        )
        settings(
            {
                "spark.sql.files.maxPartitionBytes": max(size // 60, 30),
                "spark.sql.files.openCostInBytes": 0,
            }
        )
        records = read_delivery_folders(
            spark, write_deliveries(tmp_path / "in box", deliveries)
        ).toArrow()
        settings(
            {
                "spark.sql.files.maxPartitionBytes": "128m",
                "spark.sql.files.openCostInBytes": "4m",
            }
        )
        return spark.createDataFrame(records)

    return read_from_table if request.param == "table" else read_from_folders


def parse_with_standard_library(body: str) -> list[list[str]] | None:
    try:
        return [
            record
            for record in csv.reader(io.StringIO(body, newline=""), strict=True)
            if record
        ]
    except csv.Error:
        return None


def parse_with_spark(records) -> dict[int, list[list[str]] | None]:
    rows_by_delivery = defaultdict(list)
    malformed_ids = set()
    parsed = collect_sorted_rows(
        ingest.parse_records(records),
        "delivery_id",
        "position",
        "fields",
        "well_quoted",
    )
    for delivery_id, _, fields, well_quoted in parsed:
        rows_by_delivery[delivery_id] += [fields] if fields is not None else []
        if well_quoted is False:
            malformed_ids.add(delivery_id)
    return rows_by_delivery | dict.fromkeys(malformed_ids)


def test_parser_matches_standard_library_on_random_text(read):
    rng = Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
        '"x"',
        ',"',
        '",',
        '"\n',
    ]
    bodies = {n: "".join(rng.choices(tokens, k=rng.randrange(14))) for n in range(300)}
    parsed = parse_with_spark(
        read({n: {"instagram_media.csv": body} for n, body in bodies.items()})
    )
    assert parsed == {
        n: parse_with_standard_library(body) for n, body in bodies.items()
    }


def test_parses_quoted_fields_spanning_multiple_blocks(read):
    rng = Random(4)
    tokens = ["x", "\n", "\n", '"', ",", "\r\n", "plain line\n" * 40]
    records = [
        [str(n), "".join(rng.choices(tokens, k=rng.randrange(6))), "end"]
        for n in range(60)
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    unclosed_quote_csv = buffer.getvalue() + '"never closed\n' + "more\n" * 500
    files = {
        1: {"tiktok_posts.csv": buffer.getvalue()},
        2: {"tiktok_posts.csv": unclosed_quote_csv},
    }
    assert parse_with_spark(read(files)) == {1: records, 2: None}


def test_parses_very_long_fields_and_records(read):
    records = [['a"' * 200_000, *["b"] * 20_000]]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(records)
    assert parse_with_spark(read({1: {"tiktok_posts.csv": buffer.getvalue()}})) == {
        1: records
    }


def test_folder_and_table_readers_produce_same_validation_results(
    spark, tmp_path, awkward_folder
):
    folder_records = read_delivery_folders(
        spark, write_deliveries(tmp_path, awkward.deliveries())
    )
    table_records = split_export_records(
        spark.read.parquet(f"{awkward_folder}/csv_exports.parquet")
    )
    validation_rows = collect_sorted_rows(ingest.validate(folder_records))
    assert validation_rows == collect_sorted_rows(ingest.validate(table_records))
    assert {row[2] for row in validation_rows} == {
        "ok",
        "missing_file",
        "malformed",
        "missing_columns",
        "no_rows",
    }


def test_ingest_preserves_raw_values_and_orders_row_ids_by_delivery_and_record(
    read, warehouse
):
    first_csv = (
        '﻿note,timestamp,id,username,id\r\n"a,""b""\n",t, 1 ,NA,other\r\n\r\nshort\r\n'
    )
    deliveries = {
        7: make_valid_delivery(
            instagram_media="id,username,timestamp\n2,null,\n2,null,"
        ),
        5: make_valid_delivery(instagram_media=first_csv),
        6: make_valid_delivery(tiktok_posts="item_id\nrejected\n"),
    }
    with warehouse.transaction() as transaction:
        assert ingest.ingest(transaction, read(deliveries))[MEDIA.name] == 4
    stored_rows = collect_sorted_rows(
        warehouse.read(MEDIA.name),
        "row_id",
        "delivery_id",
        "id",
        "username",
        "extra_columns",
    )
    assert len({row[0] for row in stored_rows}) == 4
    assert [row[1:] for row in stored_rows] == [
        (5, " 1 ", "NA", [("note", 'a,"b"\n')]),
        (5, None, None, [("note", "short")]),
        (7, "2", "null", []),
        (7, "2", "null", []),
    ]


def test_large_file_is_distributed_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ingest, "RECORDS_PER_STRETCH", 10)
    body = "id,username,timestamp\n" + "1,ana,2025-06-01\n" * 899
    exports = spark.createDataFrame(
        make_exports_table([(1, "instagram_media.csv", body)] * 2)
    )
    parsed = ingest.parse_records(split_export_records(exports))
    for records in (
        parsed,
        ingest.join_to_files(parsed, ingest.summarise_files(parsed)),
    ):
        partition_sizes = [
            size
            for _, size in records.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 900 and max(partition_sizes) < 300


def test_column_drift_reports_rename_as_absent_and_undocumented_columns(spark):
    header = ",".join(MEDIA.columns)
    renamed_header = header.replace("like_count", "likes")
    bodies = [
        f"{header}\na\n",
        f"{renamed_header}\na\nb\n",
        f"{renamed_header},likes\na\n",
        f"{renamed_header}\n",
    ]
    exports = make_exports_table(
        (delivery_id, "instagram_media.csv", body)
        for delivery_id, body in enumerate(bodies, start=1)
    )
    assert collect_sorted_rows(
        ingest.detect_column_drift(split_export_records(spark.createDataFrame(exports)))
    ) == [
        ("instagram_media", "like_count", "absent", 2, 3, 2, 3),
        ("instagram_media", "likes", "undocumented", 2, 3, 2, 3),
    ]


def test_ingest_fails_on_row_count_mismatch(spark, warehouse, tmp_path, monkeypatch):
    original_raw_rows = ingest.raw_rows
    monkeypatch.setattr(
        ingest, "raw_rows", lambda *args: original_raw_rows(*args).limit(0)
    )
    records = read_delivery_folders(
        spark, write_deliveries(tmp_path / "in", {1: make_valid_delivery()})
    )
    with pytest.raises(RowCountError), warehouse.transaction() as transaction:
        ingest.ingest(transaction, records)
    assert warehouse.snapshot().names() == []


def test_reconciliation_reports_missing_rows_and_tables(spark, tmp_path):
    folder = write_deliveries(tmp_path, {".": make_valid_delivery(tiktok_posts="")})
    with Warehouse(spark).transaction() as transaction:
        transaction.replace(
            Table("instagram_media"), spark.range(1).toDF("delivery_id")
        )
        transaction.replace(
            Table("tiktok_comments"), spark.range(0).toDF("delivery_id")
        )
    counts = ingest.reconcile_row_counts(
        transaction, ingest.validate(read_delivery_folders(spark, folder))
    )
    assert collect_sorted_rows(counts, "table_name", "missing_rows", "severity") == [
        ("instagram_comments", 1, "error"),
        ("instagram_media", 0, "ok"),
        ("instagram_media_insights", 1, "error"),
        ("tiktok_comments", 1, "error"),
        ("tiktok_posts", 0, "error"),
    ]


@pytest.mark.parametrize("folders", [("7", "007"), ("latest",), ("1/nested",)])
def test_rejects_ambiguous_folders(spark, tmp_path, folders):
    folder = write_deliveries(tmp_path, dict.fromkeys(folders, make_valid_delivery()))
    with pytest.raises(ConfigurationError):
        read_delivery_folders(spark, folder)


def test_ignores_nested_copy_of_delivery(spark, tmp_path):
    folder = write_deliveries(
        tmp_path, {"1": make_valid_delivery(), "1/old": make_valid_delivery()}
    )
    assert (
        collect_sorted_rows(
            ingest.validate(read_delivery_folders(spark, folder)), "accepted", "records"
        )
        == [(True, 1)] * 5
    )


def test_handles_special_characters_in_folders_and_reads_root_files_as_delivery_zero(
    spark, tmp_path, caplog
):
    folder = write_deliveries(
        tmp_path,
        dict.fromkeys([".", "entrega 17", "ação+%5", "latest"], make_valid_delivery()),
    )
    (tmp_path / "notes.txt").write_text("no delivery")
    (tmp_path / "entrega 17" / "tiktok_posts.csv").write_text("")
    validation_df = ingest.validate(read_delivery_folders(spark, folder)).filter(
        "table_name = 'tiktok_posts'"
    )
    assert collect_sorted_rows(validation_df, "delivery_id", "status") == [
        (0, "ok"),
        (5, "ok"),
        (17, "missing_columns"),
    ]
    assert "5 files outside numbered folders" in caplog.text


def test_multiline_record_between_stray_quotes_is_bounded_by_max_record_bytes(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedmart.sources.csv_blocks.MAX_RECORD_BYTES", 1_000)
    settings(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    deliveries = {
        line_count: make_valid_delivery(
            instagram_media='id,username,timestamp\n1,"a\n'
            + "2,ana,t\n" * line_count
            + 'z",t\n4,bo,t\n'
        )
        for line_count in (100, 1_000)
    }
    records = read_delivery_folders(spark, write_deliveries(tmp_path, deliveries))
    validation_df = ingest.validate(records).filter("table_name = 'instagram_media'")
    assert collect_sorted_rows(validation_df, "delivery_id", "status", "records") == [
        (100, "ok", 2),
        (1_000, "malformed", None),
    ]
    assert 800 < records.agg(F.max(F.length("record"))).first()[0] < 1_000


def test_rejects_non_utf8_file_and_reports_first_bad_line(spark, settings, tmp_path):
    body = (
        'id,username,timestamp\n1,"two\nlines",t\n'
        + "\n2,ana,t\n" * 20
        + "3,joão,t\n4,joão,t\n"
    )
    deliveries = {
        1: make_valid_delivery(instagram_media=body + "5,\ufffd,t\n"),
        2: make_valid_delivery(),
    }
    folder = write_deliveries(tmp_path, deliveries)
    (tmp_path / "2" / "instagram_media.csv").write_bytes(body.encode("latin-1"))
    settings(
        {"spark.sql.files.maxPartitionBytes": 100, "spark.sql.files.openCostInBytes": 0}
    )
    validation_df = ingest.validate(read_delivery_folders(spark, folder)).filter(
        "table_name = 'instagram_media'"
    )
    assert collect_sorted_rows(
        validation_df, "status", "first_bad_line", "accepted"
    ) == [("ok", None, True), ("undecodable", 44, False)]
