"""Order status predicates that define a sale. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptally.model import CANCELLED, PAID_STATUSES


def is_valid() -> Column:
    """Match non-cancelled orders, including unpaid ones."""
    return F.col("status") != CANCELLED


def is_paid() -> Column:
    """Match paid orders, including those already shipped or delivered."""
    return F.col("status").isin(*PAID_STATUSES)
