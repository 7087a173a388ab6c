"""Test rollbacks, erasures and reloads against reference SQL run on the expected tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedmart.incremental import queries as incremental
from feedmart.models.layers import MARTS
from feedmart.plans.queries import reload_all_or_nothing
from feedmart.sources.tables import COMMENT_SOURCES, SOURCES
from feedmart.statements import statement
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def write_filtered_copy(folder: str, target: Path, build_predicate) -> Path:
    for source in SOURCES:
        table = run_sql(folder, f"FROM {source.name} WHERE {build_predicate(source)}")
        pq.write_table(table, target / f"{source.name}.parquet")
    return target


def read_mart_rows(folder: Path | str) -> dict[tuple, dict]:
    return {
        (mart.name, row["platform"], row[mart.key[0]]): row
        for mart in MARTS
        for row in run_sql(folder, statement(mart.name)).to_pylist()
    }


def get_row_counts(folder: Path | str) -> dict[str, int]:
    tables = {source.name: source.name for source in SOURCES} | {
        m.name: f"({statement(m.name)})" for m in MARTS
    }
    return {
        name: run_sql(folder, f"SELECT count(*) FROM {table}")[0][0].as_py()
        for name, table in tables.items()
    }


def test_rollback_changes_match_rebuild_without_rolled_back_loads(
    spark, folder, tmp_path
):
    load_filter = "loaded_at < '2026-01-01' OR loaded_at >= '2026-01-08'"
    before = read_mart_rows(folder)
    after = read_mart_rows(write_filtered_copy(folder, tmp_path, lambda _: load_filter))
    expected = [
        (*key, "reverted" if key in after else "deleted")
        for key in before
        if before[key] != after.get(key)
    ]
    result_df = incremental.roll_back_loads(spark, folder)
    assert collect_sorted_rows(
        result_df, "mart", "platform", "record_id", "action"
    ) == sorted(expected)


def test_erasure_preserves_rows_of_other_accounts(spark, folder, tmp_path):
    accounts_sql = f"""SELECT account_name FROM ({statement("renamed_accounts")}) WHERE group_name NOT IN (
        SELECT group_name FROM ({statement("renamed_accounts")})
        JOIN ({statement("content_performance")}) USING (account_name) WHERE published_at >= '2026-04-01')"""

    def build_retention_predicate(source) -> str:
        parent = source.parent or source
        content_ids_sql = f"""SELECT nullif(trim({parent.key}, ' '), '') FROM {parent.name}
            WHERE trim({parent.account_column}, ' ') IN ({accounts_sql})"""
        erasure_queries = {
            source.parent_column or source.key: content_ids_sql,
            source.account_column: accounts_sql,
        }
        if source in COMMENT_SOURCES:
            erasure_queries[
                source.key
            ] = f"""SELECT comment_id FROM ({statement("comment_sentiment")})
                WHERE platform = '{source.platform}' AND content_id IN ({content_ids_sql})"""
        return " AND ".join(
            f"(trim({column}, ' ') IN ({query})) IS NOT TRUE"
            for column, query in erasure_queries.items()
            if column
        )

    before = get_row_counts(folder)
    after = get_row_counts(
        write_filtered_copy(folder, tmp_path, build_retention_predicate)
    )
    result_df = incremental.erase_accounts(spark, folder, cutoff=date(2026, 4, 1))
    totals = collect_sorted_rows(
        result_df.groupBy("table_name").sum("rows_before", "rows_after")
    )
    assert totals == sorted((name, before[name], after[name]) for name in before)


def test_reload_fails_atomically_and_succeeds_after_repair(spark, folder):
    validation_results = run_sql(folder, statement("validate_deliveries")).to_pylist()
    rejected_count = len(
        {row["delivery_id"] for row in validation_results if not row["accepted"]}
    )
    reload_results = {
        (row.attempt, row.table_name): row[2:]
        for row in reload_all_or_nothing(spark, folder).collect()
    }
    for name, count in get_row_counts(folder).items():
        assert reload_results[1, name] == ("failed", rejected_count, count, count)
        assert reload_results[2, name][:3] == ("replaced", 0, count)
    for source in SOURCES:
        record_counts = [
            row["records"]
            for row in validation_results
            if row["accepted"] and row["table_name"] == source.name
        ]
        assert reload_results[2, source.name][3] == sum(record_counts)
