"""The shop's tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from shoptally.model import (
    CATEGORIES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
    Table,
)
from shoptally.sources.footers import require_columns
from shoptally.sources.store import Store


class Shop:
    """A shop dataset. Tables are opened lazily, so only those that a job reads must exist.

    Access load tables and feeds by subscript: `shop[ORDERS.load]`, `shop[ORDER_CHANGES]`.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, version: int | None = None
    ) -> Shop:
        """The data in a folder: an export of `<table>.parquet` files, or the output of a job.

        An output folder is pinned to one version, so all tables belong together.
        """
        return cls(partial(_read_table, Store(spark, data_dir, version)))

    @classmethod
    def read_export(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Like `read`, but `<table>.parquet` files take precedence over published job output."""
        return cls(partial(_read_table, Store(spark, data_dir), export_first=True))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Shop:
        """Read tables from a catalog database, preserving their bucketing and statistics."""
        return cls(
            lambda table: conform_to_schema(
                spark.table(f"{database}.{table.name}"), table
            )
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Shop:
        """Return a copy with some tables overridden, for example by filtered or newer versions."""
        return Shop(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def create_views(self, tables: Sequence[Table] = TABLES) -> None:
        """Register stored tables (all five by default) as temporary views under their names."""
        for table in tables:
            self[table].createOrReplaceTempView(table.name)

    @property
    def categories(self) -> DataFrame:
        return self[CATEGORIES]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select `extra_columns`, followed by the table's columns cast to their declared types."""
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    )
    return df.selectExpr(*extra_columns, *cast_exprs)


def _read_table(store: Store, table: Table, export_first: bool = False) -> DataFrame:
    export_path = f"{table.name}.parquet"
    if table.name in store and not (export_first and store.files.exists(export_path)):
        return store.read(table.name).selectExpr(*table.columns)
    df = store.spark.read.schema(table.schema).parquet(
        store.files.location(export_path)
    )
    require_columns(store.spark, df.inputFiles(), table.columns)
    return df.selectExpr(*table.columns)
