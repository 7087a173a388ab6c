"""Tests for CLI commands and their exit codes. The invalid deliveries are synthetic."""

import csv

import pytest

from feedmart.cli import main
from feedmart.session import FORCE_SETTING
from feedmart.streaming.inbox import Inbox
from tests.builders import (
    media,
    make_raw_tables,
    collect_sorted_rows,
    make_valid_delivery,
    write_deliveries,
    write_raw_folder,
)


@pytest.fixture
def feedmart(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns (exit code, stdout + stderr)."""
    monkeypatch.setattr("feedmart.cli.build_session", lambda master, settings: spark)

    def run_cli(*args: object) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args])
        spark.conf.unset(FORCE_SETTING)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_invalid_delivery_can_fail_load_without_modifying_tables(
    feedmart, warehouse, tmp_path
):
    output_dir = warehouse.root.path
    erased_dir = tmp_path / "erased"
    valid_dir = write_deliveries(tmp_path / "good", {1: make_valid_delivery()})
    invalid_dir = write_deliveries(
        tmp_path / "bad", {2: make_valid_delivery("b", tiktok_posts="item_id\n1\n")}
    )
    assert feedmart("reload", "--input", valid_dir, "--output", output_dir)[0] == 0
    for command in (["reload"], ["ingest", "--require-all"], ["run", "--require-all"]):
        exit_code, output = feedmart(
            *command, "--input", invalid_dir, "--output", output_dir
        )
        assert (
            exit_code == 1
            and "2/tiktok_posts.csv missing_columns business_username, create_time"
            in output
        )
    assert (
        "14.375"
        in feedmart(
            "sql", "--warehouse", output_dir, "SELECT * FROM int_content__unified"
        )[1]
    )

    assert (
        feedmart("erase", "ana", "--warehouse", output_dir, "--output", erased_dir)[0]
        == 0
    )
    assert (
        "14.375"
        not in feedmart(
            "sql", "--warehouse", erased_dir, "SELECT * FROM mart_content_performance"
        )[1]
    )
    assert (
        feedmart("archive", "--warehouse", output_dir, "--before", "2000-01-01")[0] == 0
    )
    exit_code, output = feedmart(
        "rollback",
        "--warehouse",
        output_dir,
        "--start",
        "2000-01-01",
        "--end",
        "2999-01-01",
    )
    assert exit_code == 0 and output.count("deleted") == 6


def test_audit_error_stops_run_before_build(feedmart, warehouse, tmp_path):
    blank_key_delivery = make_valid_delivery(
        tiktok_posts="item_id,create_time,business_username\n ,1748865600,ana\n"
    )
    folder = write_deliveries(tmp_path / "in", {1: blank_key_delivery})
    exit_code, output = feedmart(
        "run", "--audit", "--input", folder, "--output", warehouse.root.path
    )
    assert exit_code == 1 and "blank_key" in output
    assert "content_performance" not in warehouse.snapshot()
    exit_code, output = feedmart("status", "--warehouse", warehouse.root.path)
    assert exit_code == 1 and "skipped" in output


def test_data_errors_print_message_and_exit_nonzero(feedmart, tmp_path):
    folder = write_raw_folder(
        tmp_path / "raw", instagram_media=[media("m", like_count="3,5k")]
    )
    exit_code, output = feedmart(
        "build", "--input", folder, "--output", tmp_path / "out", "--strict"
    )
    assert exit_code == 1 and "'3,5k'" in output
    assert feedmart("test", "--warehouse", tmp_path / "out")[0] == 1
    assert feedmart("status", "--warehouse", tmp_path / "out")[0] == 1
    assert feedmart("audit", "--input", folder, "--start", "2030-01-01")[0] == 1
    assert (
        feedmart(
            "ingest", "--input", tmp_path / "absent", "--output", tmp_path / "out"
        )[0]
        == 1
    )


def test_stream_processes_available_data_and_exits(
    spark, feedmart, warehouse, tmp_path
):
    Inbox(spark, str(tmp_path / "inbox")).deliver(
        make_raw_tables(spark, instagram_media=[media(None)])
    )
    assert (
        feedmart(
            "stream",
            "load_audit",
            "--input",
            tmp_path / "inbox",
            "--output",
            warehouse.root.path,
        )[0]
        == 0
    )
    assert collect_sorted_rows(warehouse.read("load_findings"), "blank_keys") == [(1,)]
