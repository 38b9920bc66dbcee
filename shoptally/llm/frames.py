"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory with shuffle file cleanup enabled.

    Downstream steps recover from the checkpoint, so a job only needs enough disk space for
    its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def join_on_doc_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join annotations to documents on `doc_id` using null-safe equality."""
    right = annotations_df.withColumnRenamed("doc_id", "noted_id")
    return docs.join(right, F.col("doc_id").eqNullSafe(F.col("noted_id")), how).drop(
        "noted_id"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a lambda."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")
