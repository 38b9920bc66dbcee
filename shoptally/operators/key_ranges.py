"""Integer key ranges for data skipping, so small updates scan little of a large table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.session import get_shuffle_partitions


def range_start(key: Column, starts: Iterable[int]) -> Column:
    """Binary search `starts` for the largest value <= `key`, falling back to the smallest."""
    sorted_starts = sorted(set(starts))
    starts_array = F.split(F.lit(",".join(map(str, sorted_starts))), ",").cast(
        "array<long>"
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_starts).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(starts_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance))


def prune_by_id_ranges(
    table: DataFrame,
    keys_df: DataFrame,
    column: str,
    max_ranges: int = 64,
    min_gap: int = 1,
) -> DataFrame:
    """Filter `table` to `id` ranges that cover every value of `column` in `keys_df`.

    The IDs are covered by at most `max_ranges` ranges, split at their widest gaps. The predicate
    is pushed down to the scan, which skips files and pages outside those ranges.

    Gaps of fewer than `min_gap` IDs never split a range, so only the minimum and maximum key in
    each block of `min_gap` IDs need to be shuffled.
    """
    window = Window.partitionBy("slice").orderBy("low")
    neighbours = {
        "before": F.lag("high").over(window),
        "after": F.lead("low").over(window),
    }
    boundary_blocks = (
        keys_df.selectExpr(f"{column} AS key")
        .dropna()
        .groupBy(F.expr(f"key div {min_gap}"))
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .select("low", "high")
        .repartitionByRange("low")
        .withColumn("slice", F.spark_partition_id())
        .withColumns(neighbours)
        .orderBy(
            F.expr("before IS NOT NULL AND after IS NOT NULL"),
            F.expr("double(before) - low"),
        )
        .limit(2 * get_shuffle_partitions(keys_df.sparkSession) + max_ranges)
        .collect()
    )
    if not boundary_blocks:
        return table.limit(0)
    # Each partition's first and last blocks are collected, so gaps between partitions are known.
    blocks = sorted((row["low"], row["high"], row["before"]) for row in boundary_blocks)
    gaps = [
        (prev_high if before is None else before, low)
        for (_, prev_high, _), (low, _, before) in pairwise(blocks)
    ]
    wide_gaps = (gap for gap in gaps if gap[1] - gap[0] > min_gap)
    widest_gaps = sorted(
        sorted(wide_gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        blocks[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        blocks[-1][1],
    ]
    predicates = (
        F.col("id").between(low, high) for low, high in zip(bounds[::2], bounds[1::2])
    )
    return table.filter(reduce(or_, predicates))
