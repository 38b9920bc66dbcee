"""Order-dependent operations that avoid sending a whole dataset, or a hot key, to one task.

A plain window sends each window partition to a single task. These operators instead split rows
into range partitions of similar size, process each independently, and combine the results using a
few values per partition. The partition count never exceeds the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.scratch import checkpoint
from shoptally.session import get_shuffle_partitions

_PARTITION_ID_COLUMN = "_slice"
_RANGE_CHUNK_SIZE = 4096


class RunningTotals(NamedTuple):
    """Rows with their running totals, and the grand total of each measure."""

    rows: DataFrame
    grand: dict[str, int | Decimal]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> RunningTotals:
    """Add the cumulative sum of each measure, up to and including the current row.

    `order_by` must be a total order. A measure of `lit(1)` gives consecutive row numbers from 1.
    """
    partitioned = checkpoint(_range_partition(df.withColumns(measures), order_by))
    partition_sums = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    sums_by_id = {
        row[_PARTITION_ID_COLUMN]: row.asDict() for row in partition_sums.collect()
    }
    sums = [
        sums_by_id.get(partition_id, {})
        for partition_id in range(max(sums_by_id, default=0) + 1)
    ]

    window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, grand_totals = {}, {}
    for name, dtype in partition_sums.dtypes[1:]:
        *offsets, grand_totals[name] = accumulate(
            (part.get(name) or 0 for part in sums), initial=0
        )
        literals = ", ".join(f"'{offset}'" for offset in offsets)
        offset = F.expr(
            f"CAST(array({literals}) AS array<{dtype}>)[{_PARTITION_ID_COLUMN}]"
        )
        running_totals[name] = (offset + F.sum(name).over(window)).cast(dtype)
    return RunningTotals(
        partitioned.withColumns(running_totals).drop(_PARTITION_ID_COLUMN), grand_totals
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `name` in one shuffle. `order_by` must be a total order."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_ID_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(name), F.count("*"))
        .collect()
    )
    offsets = [0] * (
        1 + max((stats[_PARTITION_ID_COLUMN] for stats in partition_stats), default=0)
    )
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], after = after + 1 - first_id, after + row_count
    offset = F.expr(
        f"CAST(array({', '.join(map(str, offsets))}) AS array<long>)[{_PARTITION_ID_COLUMN}]"
    )
    return partitioned.withColumn(name, F.col(name) + offset).drop(_PARTITION_ID_COLUMN)


def collapse_consecutive_runs(
    df: DataFrame, key: str, value: str, time: str, tiebreaker: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value` into one row per run.

    Rows are ordered by `time`, then `tiebreaker`; none of the four columns may be null. Returns
    `key`, `run` (1, 2, ... within the key), `value`, `starts` (the time of its first row) and
    `ends` (the start of the next run; null for the last).
    """
    events = df.select(key, value, time, tiebreaker).distinct()
    window = Window.partitionBy(_PARTITION_ID_COLUMN, key).orderBy(time, tiebreaker)
    local_runs = checkpoint(
        _range_partition(events, [key, time, tiebreaker])
        .withColumn("_previous", F.lag(value).over(window))
        .filter(f"_previous IS DISTINCT FROM {value}")
        .select(
            _PARTITION_ID_COLUMN,
            key,
            value,
            F.row_number().over(window).alias("run"),
            F.col(time).alias("starts"),
            F.lead(time).over(window).alias("ends"),
        )
    )
    return (
        local_runs.join(
            F.broadcast(_compute_boundary_corrections(local_runs, key, value)),
            [_PARTITION_ID_COLUMN, key],
            "left",
        )
        .filter("run > coalesce(continued, 0)")
        .selectExpr(
            key,
            "run + coalesce(shift, 0) AS run",
            value,
            "starts",
            "coalesce(ends, next_starts) AS ends",
        )
    )


def expand_ranges(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Emit one row per integer from `first` through `last`, splitting long ranges across tasks."""
    chunk_starts = F.expr(f"explode(sequence({first}, {last}, {_RANGE_CHUNK_SIZE}))")
    values = F.expr(
        f"explode(sequence(_chunk, least(_chunk + {_RANGE_CHUNK_SIZE - 1}, {last})))"
    )
    chunks = df.filter(f"{first} <= {last}").withColumn("_chunk", chunk_starts)
    partitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return partitioned.withColumn(name, values).drop("_chunk", first, last)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df`. Bounds are sampled, so checkpoint the result before reusing it."""
    return df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID_COLUMN, F.spark_partition_id()
    )


def _compute_boundary_corrections(
    local_runs: DataFrame, key: str, value: str
) -> DataFrame:
    """Return a correction row for each partition's first and last key, which may span partitions.

    `continued` is 1 if the key's first local run continues from an earlier partition, `shift` is
    the offset from local to global run numbers, and `next_starts` is the end of its last local run.
    """
    boundary_keys = (
        local_runs.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.expr(f"array(min({key}), max({key})) AS keys"))
        .selectExpr(_PARTITION_ID_COLUMN, f"explode(keys) AS {key}")
    )
    boundary_stats = (
        local_runs.join(F.broadcast(boundary_keys), [_PARTITION_ID_COLUMN, key], "semi")
        .groupBy(_PARTITION_ID_COLUMN, key)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(value, "run").alias("first_value"),
            F.max_by(value, "run").alias("last_value"),
            F.min("starts").alias("first_starts"),
            F.min("ends").alias("second_starts"),
        )
    )
    key_window = Window.partitionBy(key).orderBy(_PARTITION_ID_COLUMN)
    following_window = key_window.orderBy(F.desc(_PARTITION_ID_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = (
        F.lag("last_value").over(key_window).eqNullSafe(F.col("first_value"))
    )
    new_run_start = F.expr("if(continued = 1, second_starts, first_starts)")
    return boundary_stats.withColumn("continued", is_continuation.cast("int")).select(
        _PARTITION_ID_COLUMN,
        key,
        "continued",
        (F.sum(F.expr("runs - continued")).over(key_window) - F.col("runs")).alias(
            "shift"
        ),
        F.min(new_run_start).over(following_window).alias("next_starts"),
    )
