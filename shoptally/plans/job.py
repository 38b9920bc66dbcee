"""Shared utilities for batch jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptally.model import Table
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store


class ControlError(RuntimeError):
    """A job's output does not match its control totals, so it was not published."""


def open_input_and_output(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[Shop, Store]:
    """Open a job's input dataset and output store.

    The output is opened first. If both use the same directory and a concurrent writer publishes in
    between, the job fails to publish instead of overwriting that version with stale data.
    """
    store = Store(spark, output_dir)
    return Shop.read(spark, data_dir), store


def copy_missing(source: Shop, store: Store, tables: Sequence[Table]) -> None:
    """Copy each of `tables` from the source to the store, unless it already exists there."""
    store.replace_all(
        {table.name: source[table] for table in tables if table.name not in store}
    )


def overlay_written_tables(source: Shop, store: Store) -> Shop:
    """Return a dataset that reads tables already in the store and falls back to the source."""
    written_names = set(store.names())
    return Shop(
        lambda table: (
            store.read(table.name) if table.name in written_names else source[table]
        )
    )
