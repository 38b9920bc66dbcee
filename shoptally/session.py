"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance tuning only; none of these settings affects results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With few partitions, the default factor misses skew from a key with a third of all rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are known to be small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reuse generated code across loop iterations and similar queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per-task size targets for `create_sized_session`. Narrow rows take far more space in a sort or
# hash table than in a file or shuffle, so these are well below Spark's defaults.
ROWS_PER_TASK = 500_000
_MB_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("shoptally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_sized_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a copy of the session with its partition count scaled for `n_rows` narrow rows.

    With a fixed partition count, the data each task sorts and aggregates would grow with the
    input. Settings that already give smaller partitions are kept, and `spark` is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set here, but already apply to both sessions.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    min_partitions = int(
        spark.conf.get(initial_partitions_key, None) or get_shuffle_partitions(spark)
    )
    for key in ("spark.sql.shuffle.partitions", initial_partitions_key):
        session.conf.set(key, max(min_partitions, math.ceil(n_rows / ROWS_PER_TASK)))
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for key, megabytes in _MB_PER_TASK.items():
        session.conf.set(key, min(parse_bytes(spark.conf.get(key)), megabytes << 20))
    return session


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use the cores that a large job leaves idle. The caller's job group is
    inherited, so cancelling it cancels every action.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
