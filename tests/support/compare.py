"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import ALL_TABLES


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as tuples, in row order."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]


def to_multiset(rows: Iterable[dict]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(repr(sorted(row.items())) for row in rows)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, in order if the SQL is ordered."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if re.search(rf"\b{table.name}\b", sql):
                conn.read_parquet(str(files)).create_view(table.name)
        expected = conn.sql(sql).to_arrow_table()

    assert _get_column_types(actual) == _get_column_types(expected)
    ordered = re.search(r"^ORDER BY", sql, re.MULTILINE) is not None
    actual_exact, actual_doubles = _split_exact_and_double_columns(actual, ordered)
    expected_exact, expected_doubles = _split_exact_and_double_columns(
        expected, ordered
    )
    assert actual_exact == expected_exact
    np.testing.assert_allclose(actual_doubles, expected_doubles, rtol=1e-12)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _split_exact_and_double_columns(
    table: pa.Table, ordered: bool
) -> tuple[list[dict], list[np.ndarray]]:
    """Return the exact columns as rows and the double columns as arrays, in the same row order."""
    double_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in double_columns]
    if not ordered:
        table = table.sort_by([(name, "ascending") for name in exact_columns])
    return table.select(exact_columns).to_pylist(), [
        table[name].to_numpy() for name in double_columns
    ]
