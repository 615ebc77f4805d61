"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "card_csv_lines",
    "card_history",
    "txn_messages",
    "stored_transactions",
    "fraud_alerts",
    "model_bundles",
    "model_trees",
)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the Parquet tables in ``data_dir`` loaded by name."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
    return connection


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so floating-point error cannot reorder keyed rows."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact_key = [
        "float" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    differences = [pair for pair in zip(left, right) if not _values_match(*pair)]
    assert not differences, f"{len(differences)} rows differ, such as {differences[0]}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        columns = list(zip(expected.columns, spark_types))
        assert actual_df.dtypes == columns, f"{actual_df.dtypes} instead of {columns}"
        assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
