"""Control queries that validate the main reports.

Each control recomputes its metric from the base tables. Any reported value in its output is
included only for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.evidence import recounts
from shoptally.functions.dates import created_between, days_before
from shoptally.functions.money import or_zero
from shoptally.model import LINES
from shoptally.operators.inspection import drill_down, count_rows
from shoptally.reports import categories, customers, products
from shoptally.reports.measures import valid_lines, valid_orders
from shoptally.sources.shop import Shop

# Messages for the `validacion` column.
MUST_MATCH = "Debe coincidir con reporte"
INACTIVE_CONFIRMED = "CORRECTO: Es inactivo"
INACTIVE_REFUTED = "ERROR: Tiene órdenes"


def verify_top_products_count(shop: Shop, n: int = 5) -> DataFrame:
    """Return the expected row count of the top-products report."""
    return count_rows(recounts.best(recounts.product_revenue(shop), n))


def drill_down_top_products(shop: Shop, n: int = 5) -> DataFrame:
    """Return the order lines for each top product, so that its total can be recomputed."""
    report = products.top_products_by_revenue(shop, n).select(
        "producto_id", "total_ventas"
    )
    top_product_lines = drill_down(report, shop.lines, ["producto_id"])
    return valid_lines(shop.replacing({LINES: top_product_lines}), "status").selectExpr(
        "id AS detalle_id",
        "producto_id",
        "total_ventas",
        "orden_id",
        "status",
        "cantidad",
        "subtotal",
    )


def verify_top_product_total(shop: Shop) -> DataFrame:
    """Compare the top product's reported revenue with the total recomputed from its order lines."""
    top_product = products.top_products_by_revenue(shop, 1).drop("producto_nombre")
    recomputed = recounts.product_revenue(shop).toDF("producto_id", "recompute_total")
    return top_product.join(recomputed, "producto_id", "left")


def verify_top_categories_count(
    shop: Shop, n: int = 7, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Return the expected number of top categories, optionally filtering orders by `statuses`."""
    return count_rows(recounts.best(recounts.category_revenue(shop, statuses), n))


def verify_top_category_total(
    shop: Shop, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Compare the top category's revenue with the total recomputed from its order lines.

    Includes all lines unless `statuses` is given. Pass the paid statuses to match the report.
    """
    top_category = categories.top_categories_by_revenue(shop, 1, statuses).drop(
        "categoria_nombre"
    )
    recomputed = recounts.category_revenue(shop, statuses).toDF(
        "categoria_id", "recompute_total"
    )
    return top_category.join(recomputed, "categoria_id", "left")


def verify_frequent_count(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return the expected row count of the frequent-customers report."""
    return count_rows(
        recounts.customer_activity(shop).filter(recounts.is_frequent(min_orders))
    )


def verify_frequent_orders(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return the most frequent customer's valid orders, oldest first; empty if nobody qualifies."""
    top_customer = customers.frequent_customers(shop, min_orders).limit(1)
    return (
        drill_down(top_customer, valid_orders(shop), ["usuario_id"])
        .selectExpr(
            "usuario_id", "ordenes_count", "id AS orden_id", "status", "created_at"
        )
        .orderBy(F.asc_nulls_last("created_at"), "orden_id")
    )


def verify_big_spenders_count(
    shop: Shop, min_spend: Decimal = Decimal(500)
) -> DataFrame:
    """Return the expected row count of the big-spenders report."""
    big_spenders = recounts.customer_activity(shop).filter(
        recounts.is_big_spender(min_spend)
    )
    return count_rows(big_spenders, "cantidad_big_spenders")


def verify_customer_spend(shop: Shop, customer_id: int | None = None) -> DataFrame:
    """Sum valid order totals per customer, or for one customer, to compare with a report."""
    orders = valid_orders(shop)
    if customer_id is not None:
        orders = orders.filter(F.col("usuario_id") == customer_id)
    spend = orders.groupBy("usuario_id").agg(F.sum("total").alias("suma_tabla_ordenes"))
    return spend.withColumn("validacion", F.lit(MUST_MATCH))


def verify_inactive_count(
    shop: Shop, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Return the expected row count of the inactive-customers report."""
    return count_rows(
        recounts.customer_activity(shop, as_of, days).filter(recounts.IS_INACTIVE)
    )


def verify_inactive_history(
    shop: Shop, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Recount inactive customers' orders to distinguish lapsed buyers from those who never ordered.

    The count of recent orders must be 0 in every row.
    """
    inactive_ids = customers.inactive_customers(shop, as_of, days).select("usuario_id")
    return _recount_orders(inactive_ids, shop.orders, as_of, days)


def verify_first_inactive(
    shop: Shop, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Recount the orders of the inactive customer with the lowest id, as a spot check."""
    first_inactive = (
        customers.inactive_customers(shop, as_of, days).limit(1).select("usuario_id")
    )
    return _recount_orders(
        first_inactive,
        drill_down(first_inactive, shop.orders, ["usuario_id"]),
        as_of,
        days,
    )


def verify_inactive_verdict(
    shop: Shop, as_of: date | None = None, days: int = 60
) -> DataFrame:
    """Check that the first inactive customer has no recent orders, with a pass/fail message."""
    recent_count = F.col(f"ordenes_en_{days}_dias")
    return verify_first_inactive(shop, as_of, days).select(
        F.col("usuario_id").alias("usuario_id_verificado"),
        recent_count.alias(f"ordenes_encontradas_ultimos_{days}_dias"),
        F.when(recent_count == 0, INACTIVE_CONFIRMED)
        .otherwise(INACTIVE_REFUTED)
        .alias("validacion"),
    )


def _recount_orders(
    listed: DataFrame, orders: DataFrame, as_of: date | None, days: int
) -> DataFrame:
    recent_count_column = f"ordenes_en_{days}_dias"
    order_stats = orders.groupBy("usuario_id").agg(
        F.count_if(created_between(days_before(as_of, days))).alias(
            recent_count_column
        ),
        F.count("*").alias("ordenes_total"),
        F.max("created_at").alias("ultima_orden"),
    )
    return listed.join(order_stats, "usuario_id", "left").select(
        "usuario_id",
        or_zero(recent_count_column),
        or_zero("ordenes_total"),
        "ultima_orden",
    )
