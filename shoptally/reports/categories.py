"""Reports by product category. Categories are keyed by id, never by name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between, month_of
from shoptally.functions.money import mean_to_cents, or_zero
from shoptally.functions.statuses import is_paid
from shoptally.model import AMOUNT_SUM, PAID_STATUSES, PRICE
from shoptally.operators.ranking import top_n
from shoptally.reports.measures import (
    lines_in_status,
    join_lines_to_orders,
    revenue_by_product,
    valid_orders,
    with_category,
    with_product,
)
from shoptally.sources.shop import Shop


def top_categories_by_revenue(
    shop: Shop, n: int = 7, statuses: Sequence[str] | None = PAID_STATUSES
) -> DataFrame:
    """Return the top `n` categories by revenue (by default, paid, shipped or delivered orders)."""
    product_revenue_df = revenue_by_product(lines_in_status(shop, statuses))
    category_revenue_df = (
        with_product(product_revenue_df, shop, "categoria_id")
        .groupBy("categoria_id")
        .agg(F.sum("total_ventas").cast(AMOUNT_SUM).alias("total_ventas"))
    )
    enriched_df = with_category(category_revenue_df, shop, "nombre AS categoria_nombre")
    top_df = top_n(enriched_df, n, "total_ventas", "categoria_id")
    return top_df.select("categoria_id", "categoria_nombre", "total_ventas")


def category_inventory(shop: Shop) -> DataFrame:
    """Return product count, mean list price and stock per category, by descending product count.

    An empty category has a count of 0 and null price and stock.
    """
    inventory_df = shop.products.groupBy(F.col("categoria_id").alias("id")).agg(
        F.count("*").alias("total_productos"),
        F.sum("precio").alias("precios"),
        F.sum("stock").alias("stock_total"),
    )
    return (
        shop.categories.join(inventory_df, "id", "left")
        .orderBy(F.desc_nulls_last("total_productos"), "id")
        .select(
            F.col("nombre").alias("categoria"),
            or_zero("total_productos"),
            mean_to_cents("precios", "total_productos", PRICE).alias("precio_promedio"),
            "stock_total",
        )
    )


def category_month_subtotals(shop: Shop) -> DataFrame:
    """Aggregate paid sales by category and month, with subtotals for each and a grand total.

    `nivel` identifies the grouping level, since undated orders also produce a null month. Orders
    and customers are counted once per group by aggregating in stages (by order, by customer, then
    by group), which is much cheaper than two distinct counts at four levels.
    """
    product_categories_df = with_category(shop.products, shop).selectExpr(
        "id AS producto_id", "categoria_id"
    )
    paid_orders_df = shop.orders.filter(is_paid()).select(
        F.expr("id AS orden_id"), "usuario_id", month_of()
    )
    sum_exprs = [F.sum("ventas").alias("ventas"), F.sum("unidades").alias("unidades")]

    # From here on, a null category marks the rollup across all categories.
    per_order_df = (
        shop.lines.join(product_categories_df, "producto_id")
        .selectExpr(
            "orden_id", "categoria_id", "subtotal AS ventas", "cantidad AS unidades"
        )
        .groupingSets(
            [["orden_id", "categoria_id"], ["orden_id"]], "orden_id", "categoria_id"
        )
        .agg(*sum_exprs)
    )
    group_keys = ["usuario_id", "categoria_id"]
    per_customer_df = (
        per_order_df.join(paid_orders_df, "orden_id")
        .groupingSets([[*group_keys, "mes"], group_keys], *group_keys, "mes")
        .agg(
            *sum_exprs,
            F.count("*").alias("ordenes"),
            F.expr("grouping(mes) = 0 AS mensual"),
        )
    )
    return (
        per_customer_df.groupBy("categoria_id", "mes", "mensual")
        .agg(
            *sum_exprs,
            F.sum("ordenes").alias("ordenes"),
            F.count("*").alias("clientes"),
        )
        .selectExpr(
            """CASE WHEN categoria_id IS NULL THEN if(mensual, 'mes', 'total')
                    ELSE if(mensual, 'categoria_mes', 'categoria') END AS nivel""",
            "categoria_id",
            "mes",
            f"CAST(ventas AS {AMOUNT_SUM}) AS ventas",
            "unidades",
            "ordenes",
            "clientes",
        )
    )


def revenue_bridge(shop: Shop, year: int) -> DataFrame:
    """Decompose each category's year-over-year change in valid sales for `year`.

    For a product sold in both years, the volume effect is the change in units at the prior year's
    mean price, and the price effect is the remainder. Other products count as new or discontinued.
    The four effects sum exactly to the total change.
    """
    orders_df = valid_orders(shop).filter(
        created_between(date(year - 1, 1, 1), date(year + 1, 1, 1))
    )
    sales_df = (
        join_lines_to_orders(
            shop, orders_df, F.expr(f"year(created_at) = {year} AS later")
        )
        .groupBy("producto_id")
        .agg(
            F.expr("sum(if(later, 0, cantidad)) AS units_before"),
            F.expr("sum(if(later, cantidad, 0)) AS units_after"),
            F.expr("sum(if(later, 0, subtotal)) AS before"),
            F.expr("sum(if(later, subtotal, 0)) AS after"),
        )
    )
    volume_effect = mean_to_cents(
        "before * (units_after - units_before)", "units_before", AMOUNT_SUM
    )
    sold_in_both_years = "units_before > 0 AND units_after > 0"
    metrics = {
        "ventas_antes": "before",
        "ventas_despues": "after",
        "efecto_volumen": f"if({sold_in_both_years}, volume, 0)",
        "efecto_precio": f"if({sold_in_both_years}, after - before - volume, 0)",
        "efecto_nuevos": "if(units_before <= 0 AND units_after > 0, after - before, 0)",
        "efecto_retirados": "if(units_after <= 0, after - before, 0)",
    }
    sum_exprs = (
        F.expr(f"CAST(sum({expr}) AS {AMOUNT_SUM}) {name}")
        for name, expr in metrics.items()
    )
    enriched_df = with_product(
        sales_df.withColumn("volume", volume_effect), shop, "categoria_id"
    )
    return enriched_df.groupBy("categoria_id").agg(*sum_exprs)
