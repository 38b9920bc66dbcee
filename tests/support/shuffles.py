"""Helper for measuring shuffle writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by all stages, including streaming, while `action` runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head() + 1

    first_stage_id = get_next_stage_id()
    action()
    stage_ids = range(first_stage_id, get_next_stage_id())
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )
