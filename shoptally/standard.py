"""Shared constants and discovery helpers for the standard queries.

Each package has a `queries` module whose functions take only a session and a data directory. All
other parameters, including the current time, are fixed, so results are deterministic. If a query
can be expressed in SQL, the package's `sql` directory has a DuckDB statement of the same name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Fixed as-of timestamp for the standard queries.
NOW = datetime(2026, 1, 21, 12, 0)
TODAY = NOW.date()

_PACKAGES = ("reports", "evidence", "loading", "plans", "streaming", "insights")


def standard_queries() -> dict[str, Query]:
    """Return all standard queries, keyed by name."""
    modules = (import_module(f"shoptally.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to a standard query, or None if there is none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
