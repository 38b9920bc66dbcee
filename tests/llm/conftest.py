"""Fixtures that build document tables for the text operator tests."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.scratch import materialize
from shoptally.session import create_local_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support.tables import get_sample_data_path


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory for three-file tables with extra columns that expose name collisions."""

    def build_table(
        rows: list[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        return materialize(
            create_local_df(spark, rows, schema)
            .select("*", *extra_columns)
            .repartition(3)
        )

    return build_table


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Callable[..., list[tuple]]:
    """Return a function that reads selected columns of a sample table as Python tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows
