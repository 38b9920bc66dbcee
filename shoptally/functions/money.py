"""Exact monetary arithmetic. Amounts stay decimal; only ratios are computed as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.model import AMOUNT


def mean_to_cents(total: str, count: str, result_type: str = AMOUNT) -> Column:
    """Return `total / count` rounded to cents, half away from zero, or null if `count` is 0.

    `avg` and decimal division round internally, so applying `round` would cause double rounding.
    Integer division truncates instead, preserving the digit that determines the rounding.
    """
    thousandths = F.expr(f"({total}) * 1000 DIV nullif({count}, 0)")
    return F.round(thousandths * F.expr("0.001"), 2).cast(result_type)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null where `denominator` is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def or_zero(name: str) -> Column:
    """Coalesce the count or sum column `name` to 0, filling nulls from an outer join."""
    return F.expr(f"coalesce({name}, 0) AS {name}")
