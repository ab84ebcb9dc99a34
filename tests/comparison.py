"""Helpers for order-insensitive table comparison and query plan inspection."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.catalog import with_shared_views

TABLES = (
    "app_events",
    "intraday_events",
    "export_lines",
    "content_rules",
    "store_styles",
    "report_requests",
)


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that ignores small floating-point differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other or repr(one) == repr(other)


def assert_rows(actual: pa.Table | DataFrame, expected: list[tuple]) -> None:
    """Assert that the table contains exactly the expected rows, in any order."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in t.schema] for t in tables
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema}, not {expected_schema}"
    assert_rows(tables[0], to_sorted_rows(tables[1]))


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement with the shared cross-check views and return its sorted rows."""
    return to_sorted_rows(run_duckdb_query(data_dir, with_shared_views(statement)))


def explain(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan that `df.explain` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
