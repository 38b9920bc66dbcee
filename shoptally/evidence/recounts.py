"""Independent recomputation of the main report metrics from the base tables.

This module does not use the report code, so a bug there cannot also affect the expected values.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.model import AMOUNT_SUM, CANCELLED
from shoptally.operators.joins import union_all
from shoptally.sources.shop import Shop

# SQL predicate that selects inactive customers from `customer_activity`.
IS_INACTIVE = "known AND recent = 0"


def product_revenue(shop: Shop) -> DataFrame:
    """Return `id` and `revenue` for each existing product sold in non-cancelled orders."""
    valid_order_ids = shop.orders.filter(F.col("status") != CANCELLED).selectExpr(
        "id AS orden_id"
    )
    return (
        shop.lines.join(valid_order_ids, "orden_id", "semi")
        .groupBy(F.col("producto_id").alias("id"))
        .agg(F.sum("subtotal").alias("revenue"))
        .join(shop.products, "id", "semi")
    )


def category_revenue(shop: Shop, statuses: Sequence[str] | None) -> DataFrame:
    """Return `id` and `revenue` per existing category, filtering orders by `statuses` if given."""
    lines = shop.lines
    if statuses is not None:
        order_ids = shop.orders.filter(F.col("status").isin(*statuses)).selectExpr(
            "id AS orden_id"
        )
        lines = lines.join(order_ids, "orden_id", "semi")
    return (
        lines.groupBy(F.col("producto_id").alias("id"))
        .agg(F.sum("subtotal").alias("revenue"))
        .join(shop.products, "id")
        .groupBy(F.col("categoria_id").alias("id"))
        .agg(F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"))
        .join(shop.categories, "id", "semi")
    )


def best(revenue: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows by `revenue`, breaking ties by ascending `id`."""
    return revenue.orderBy(F.desc("revenue"), "id").limit(n)


def customer_activity(
    shop: Shop, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Return one row per customer `id` in customers or orders; `known` flags those in customers.

    `orders` counts all orders and `recent` those since `days` before `as_of`. `standing` and
    `spend` are the count and sum of non-cancelled orders; `spend` is null if there are none.
    """
    valid_condition = f"status != '{CANCELLED}'"
    age_days_expr = f"datediff(DATE '{as_of or date.today()}', date(created_at))"
    customer_orders = shop.orders.withColumns(
        {"id": F.col("usuario_id"), "known": F.lit(False)}
    )
    return (
        union_all([customer_orders, shop.customers.selectExpr("id", "true AS known")])
        .groupBy("id")
        .agg(
            F.expr("bool_or(known) AS known"),
            F.expr("count_if(NOT known) AS orders"),
            F.expr(f"count_if({age_days_expr} <= {days}) AS recent"),
            F.expr(f"count_if({valid_condition}) AS standing"),
            F.expr(f"sum(total) FILTER (WHERE {valid_condition}) AS spend"),
        )
    )


def is_frequent(min_orders: int = 3) -> str:
    """Return the SQL predicate that selects frequent customers from `customer_activity`."""
    return f"known AND standing >= {max(min_orders, 1)}"


def is_big_spender(min_spend: Decimal = Decimal(500)) -> str:
    """Return the SQL predicate that selects big spenders from `customer_activity`."""
    return f"known AND spend > {min_spend}"
