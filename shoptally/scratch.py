"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/shoptally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but via Parquet so the optimizer sees the actual size.

    Spark can then broadcast a small result without first shuffling the other side of the join.
    In a loop, this also stops size estimates from compounding.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return `save(rows)` and the values of the SQL `aggregates`, observed in the same pass."""
    observation = Observation()
    metrics = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return save(rows.observe(observation, *metrics)), observation.get


def save_with_count(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    """Return `save(rows)` and the number of rows saved."""
    saved_df, metrics = save_with_metrics(save, rows, n="count(*)")
    return saved_df, metrics["n"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shoptally-"))
    return sc.getCheckpointDir()
