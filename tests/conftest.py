"""Shared test fixtures: one Spark session and three datasets.

`sample` is the sf0.01 directory under TEST_DATA_DIR, `awkward` contains generated edge cases, and
`empty` has twelve empty tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from shoptally import Shop, build_session
from tests.support.awkward import generate_edge_case_shop
from tests.support.standard_runs import StandardQueryRunner
from tests.support.tables import read_export, get_sample_data_path, write_dataset

pytest.register_assert_rewrite("tests.support.compare")

DATA_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Short runs start faster without the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its directory."""
    return {
        "sample": get_sample_data_path("sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_shop()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def contents(folders) -> Callable[[str], dict[str, list[dict]]]:
    """Return a cached loader that reads a dataset's tables as Python rows."""
    return cache(lambda data_set: read_export(folders[data_set]))


@pytest.fixture(params=DATA_SETS)
def data_set(request) -> str:
    return request.param


@pytest.fixture(scope="session")
def standard(spark, folders, request) -> StandardQueryRunner:
    """Return the standard query runner, with the selected tests' queries precomputed together."""
    runner = StandardQueryRunner(spark, folders)
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    runner.run_all(
        (c["query"], c["data_set"]) for c in cases if {"query", "data_set"} <= set(c)
    )
    return runner


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def export(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes the tables passed by keyword to a new data directory."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture
def shop_with(spark, export) -> Callable[..., Shop]:
    """Return a factory for a `Shop` with the tables passed by keyword and all others empty."""
    return lambda **tables: Shop.read(spark, export(**tables))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
