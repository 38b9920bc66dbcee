"""Data quality checks and inspection helpers for any report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import skew_aware_join


def count_rows(df: DataFrame, name: str = "filas") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.selectExpr(f"count(*) AS {name}")


def preview(
    report: DataFrame, order_by: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return the first `n` rows, sorted by `order_by`."""
    return report.orderBy(*order_by).limit(n)


def verify_grain(report: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check that `key` is unique, returning one row of `filas`, `claves_distintas` and `ok`.

    Null is treated like any other key value.
    """
    key_counts = report.groupBy(*key).agg(F.count("*").alias("_rows"))
    counts = key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS filas", "count(*) AS claves_distintas"
    )
    return counts.selectExpr("*", "filas = claves_distintas AS ok")


def verify_fanout(parents: DataFrame, children: DataFrame, column: str) -> DataFrame:
    """Return one row measuring the fan-out of joining `parents` to `children` on `column`.

    `filas` is the join's row count, `entidades` the number of matched parents and `max_hijos` the
    maximum rows per parent. Children are aggregated first, so the full join is never computed.
    """
    child_counts = children.groupBy(F.col(column).alias("id")).agg(
        F.count("*").alias("hijos")
    )
    counts = child_counts.join(parents, "id", "semi").selectExpr(
        "coalesce(sum(hijos), 0) AS filas",
        "count(*) AS entidades",
        "coalesce(max(hijos), 0) AS max_hijos",
    )
    return counts.selectExpr("*", "filas > entidades AS inflado")


def drill_down(report: DataFrame, detail: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the detail rows that match `report` on `key`, with the report's columns added."""
    return skew_aware_join(detail, report, key)


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single-row checksum that is independent of row order.

    It aggregates 64-bit row hashes, so two tables can be compared without shuffling either.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    hashes = df.selectExpr(f"xxhash64({hash_inputs}) AS h")
    # Two identical rows cancel out in the XOR, but not in the sum.
    return hashes.selectExpr("count(*)", "bit_xor(h)", "sum(shiftright(h, 44))")
