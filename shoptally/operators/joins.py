"""Join and union helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter in `prefilter_by_keys` has at most 2**19 blocks of four 64-bit words: 16 MB.
_BLOCK_BITS, _BLOCK_WORDS = 19, 4


def skew_aware_join(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to a summary by key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and the next operator does not rely on its partitioning. Grouping by the join key immediately
    before or after the join would therefore send all rows of a hot key to one task. Adding the
    key's hash to the join keys prevents both cases. A small summary is still broadcast as usual.
    """
    key_hash = F.expr(_key_hash_sql(rows, on))
    hashed_rows, hashed_summary = (
        df.withColumn("_route", key_hash) for df in (rows, summary)
    )
    return hashed_rows.join(hashed_summary, ["_route", *on], how).drop("_route")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return all `rows` with a key in `keys_df`, plus false positives, without shuffling `rows`.

    A semi join shuffles all of `rows` once `keys_df` is too large to broadcast. This broadcasts
    only a Bloom filter of bounded size. The false positive rate grows with the number of keys, so
    callers must follow it with an exact filter or join.
    """
    hash_sql = _key_hash_sql(rows, on)
    block_sql = f"shiftrightunsigned({hash_sql}, {64 - _BLOCK_BITS})"
    bit_masks = {
        f"_word{index}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * index}) & 63))"
        for index in range(_BLOCK_WORDS)
    }
    blocks = keys_df.groupBy(F.expr(f"{block_sql} AS _block")).agg(
        *(F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return rows.join(
        F.broadcast(blocks), F.expr(f"_block = {block_sql} AND {all_bits_set}"), "semi"
    )


def find_orphans(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return the rows whose foreign key `column` is non-null and matches no parent `id`."""
    parent_ids = parents.selectExpr(f"id AS {column}")
    return rows.filter(f"{column} IS NOT NULL").join(parent_ids, column, "anti")


def find_existing_parent_ids(
    rows: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Return the distinct values of `column` that match a parent `id`.

    When `rows` is small and `parents` is large, this filters the parents without shuffling them,
    which an outer or anti join cannot do.
    """
    parent_ids = parents.selectExpr(f"id AS {column}")
    return parent_ids.join(rows.select(column).distinct(), column, "semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _key_hash_sql(rows: DataFrame, on: Sequence[str]) -> str:
    """Build SQL to hash keys cast to their types in `rows`, as a number's hash varies by type."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in on)})"
