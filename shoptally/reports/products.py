"""Reports with one row per product."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.dates import created_between, days_before
from shoptally.functions.money import or_zero, safe_divide
from shoptally.model import AMOUNT_SUM
from shoptally.operators.ordered import compute_running_totals
from shoptally.operators.ranking import top_n, top_per_group
from shoptally.reports.measures import (
    join_lines_to_orders,
    revenue_by_product,
    valid_lines,
    valid_orders,
    with_category,
    with_product,
)
from shoptally.sources.shop import Shop

_PRODUCT_NAME_EXPR = "nombre AS producto_nombre"


def top_products_by_revenue(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue, excluding cancelled orders."""
    revenue_df = with_product(
        revenue_by_product(valid_lines(shop)), shop, _PRODUCT_NAME_EXPR
    )
    top_df = top_n(revenue_df, n, "total_ventas", "producto_id")
    return top_df.select("producto_id", "producto_nombre", "total_ventas")


def top_products_by_units(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` products by units ordered, regardless of order status."""
    sales_df = shop.lines.groupBy("producto_id").agg(
        F.sum("cantidad").alias("unidades_vendidas"),
        F.sum("subtotal").alias("ingresos_totales"),
    )
    enriched_df = with_product(sales_df, shop, "nombre AS producto")
    top_df = top_n(enriched_df, n, "unidades_vendidas", "producto_id")
    return top_df.select("producto", "unidades_vendidas", "ingresos_totales")


def top_products_by_sales_count(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` products by order line count, regardless of order status."""
    return top_n(_count_lines_by_product(shop), n, "ventas", "producto_id")


def frequent_products(shop: Shop, more_than: int = 35) -> DataFrame:
    """Return products whose order line count is strictly greater than `more_than`."""
    return _count_lines_by_product(shop).filter(F.col("ventas") > more_than)


def products_without_sales(shop: Shop) -> DataFrame:
    """Return products with no order lines, even in cancelled orders."""
    sold_ids_df = shop.lines.select("producto_id").distinct()
    products_df = shop.products.selectExpr(
        "id AS producto_id", "codigo", _PRODUCT_NAME_EXPR
    )
    return products_df.join(sold_ids_df, "producto_id", "anti")


def product_catalog(shop: Shop, n: int = 10) -> DataFrame:
    """Return the first `n` products by category name and product name, in code point order."""
    return (
        with_category(shop.products, shop, "nombre AS categoria")
        .orderBy("categoria", "nombre", "id")
        .limit(n)
        .selectExpr("codigo", "nombre AS producto", "categoria", "precio", "stock")
    )


def top_products_per_category(shop: Shop, n: int = 5) -> DataFrame:
    """Return each category's top `n` products by valid revenue, with their share of its total."""
    revenue_df = with_product(
        revenue_by_product(valid_lines(shop)), shop, "categoria_id", _PRODUCT_NAME_EXPR
    )
    totals_df = revenue_df.groupBy("categoria_id").agg(
        F.sum("total_ventas").alias("total_categoria")
    )
    top_df = top_per_group(
        revenue_df, ["categoria_id"], [F.desc("total_ventas"), "producto_id"], n
    )
    return top_df.join(with_category(totals_df, shop), "categoria_id").select(
        "categoria_id",
        "posicion",
        "producto_id",
        "producto_nombre",
        "total_ventas",
        safe_divide("total_ventas", "total_categoria").alias("participacion"),
    )


def product_abc_classes(
    shop: Shop,
    a_threshold: Decimal = Decimal("0.80"),
    b_threshold: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank all products by valid revenue, adding a running total and an ABC class.

    A product is in class A if the cumulative revenue share of higher-ranked products is below
    `a_threshold`, in B if it is below `b_threshold`, and otherwise in C.
    """
    revenue_df = (
        shop.products.selectExpr("id AS producto_id")
        .join(revenue_by_product(valid_lines(shop)), "producto_id", "left")
        .select("producto_id", or_zero("total_ventas"))
    )
    ranked_df, grand_totals = compute_running_totals(
        revenue_df,
        [F.desc("total_ventas"), "producto_id"],
        posicion=F.lit(1),
        acumulado=F.col("total_ventas"),
    )
    preceding_revenue = F.expr("acumulado - total_ventas")
    abc_class = (
        F.when(preceding_revenue < grand_totals["acumulado"] * a_threshold, "A")
        .when(preceding_revenue < grand_totals["acumulado"] * b_threshold, "B")
        .otherwise("C")
    )
    return ranked_df.withColumns(
        {"acumulado": F.col("acumulado").cast(AMOUNT_SUM), "clase": abc_class}
    )


def stock_cover(shop: Shop, as_of: date | None = None, days: int = 90) -> DataFrame:
    """Compute each product's days of stock cover from valid sales in the `days` before `as_of`.

    Cover is null for products with no sales in that period.
    """
    as_of = as_of or date.today()
    units_col = f"unidades_{days}_dias"
    recent_orders_df = valid_orders(shop).filter(
        created_between(days_before(as_of, days), as_of)
    )
    sales_df = (
        join_lines_to_orders(shop, recent_orders_df)
        .groupBy("producto_id")
        .agg(F.sum("cantidad").alias(units_col))
    )
    days_of_cover = F.expr(
        f"if({units_col} > 0, double(stock) * {days} / {units_col}, NULL)"
    )
    return (
        shop.products.selectExpr("id AS producto_id", "codigo", "stock")
        .join(sales_df, "producto_id", "left")
        .select(
            "producto_id",
            "codigo",
            "stock",
            or_zero(units_col),
            days_of_cover.alias("dias_cobertura"),
        )
    )


def _count_lines_by_product(shop: Shop) -> DataFrame:
    counts_df = shop.lines.groupBy("producto_id").agg(F.count("*").alias("ventas"))
    return with_product(counts_df, shop, _PRODUCT_NAME_EXPR).select(
        "producto_id", "producto_nombre", "ventas"
    )
