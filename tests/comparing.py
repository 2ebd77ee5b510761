"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kilowatch.sources.tables import ALL_TABLES, Table

# Summation order differs between engines, which can also change a value rounded to 9 decimals.
TOLERANCE = {"rtol": 1e-11, "atol": 1.01e-9}


def connect_duckdb(
    data_dir: str, tables: Sequence[Table] = ALL_TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in tables:
        path = Path(table.path(data_dir))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(table.name)
    return connection


def run_sql(
    query: str, data_dir: str, tables: Sequence[Table] = ALL_TABLES
) -> pa.Table:
    with connect_duckdb(data_dir, tables) as connection:
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                **TOLERANCE,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=name
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort by all columns, floating-point columns last."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
