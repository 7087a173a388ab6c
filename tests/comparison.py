"""Helpers for comparing query results with reference SQL run by DuckDB over the same files."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.statements import statement


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the folder's Parquet files registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return pa.table(connection.sql(sql))


def expected_frame(folder: Path | str, name: str) -> pd.DataFrame:
    """Return the result of the named SQL statement as a pandas DataFrame."""
    return run_sql(folder, statement(name)).to_pandas()


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """Convert a query result to pandas, keeping timestamps in UTC."""
    return result.toArrow().to_pandas()


def assert_matches_statement(
    result: DataFrame, folder: Path | str, name: str, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match the named SQL statement, within floating-point tolerance."""
    actual = result.toArrow()
    expected = run_sql(folder, statement(name))
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_comparable_rows(actual, ordered)
    expected_rows = _to_comparable_rows(expected, ordered)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{name}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_comparable_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = list(zip(*(column.to_pylist() for column in columns)))
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]
    return (
        rows
        if ordered
        else sorted(
            rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
        )
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
