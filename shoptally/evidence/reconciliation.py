"""Reconcile order totals and sales definitions, and check report grain and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.money import or_zero
from shoptally.functions.statuses import is_paid, is_valid
from shoptally.model import AMOUNT_SUM
from shoptally.operators.inspection import verify_fanout, verify_grain
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.operators.ranking import top_per_group
from shoptally.reports.measures import with_customer, with_product
from shoptally.scratch import materialize
from shoptally.sources.shop import Shop


def reconcile_order_totals(shop: Shop) -> DataFrame:
    """Compare each order's total with the sum of its lines; `cuadra` flags a match to the cent."""
    return (
        _with_line_sums(shop.orders.selectExpr("id AS orden_id", "total"), shop.lines)
        .withColumn("diferencia", F.expr(f"CAST(total - suma_detalle AS {AMOUNT_SUM})"))
        .withColumn("cuadra", F.expr("diferencia = 0"))
    )


def reconcile_sales_definitions(shop: Shop) -> DataFrame:
    """Return revenue per category under each definition of "sales" used by the reports.

    Every order line is either orphaned, cancelled or valid. Paid lines are a subset of the valid
    lines.
    """
    sales_filters = {
        "ventas_todas": F.lit(True),
        "ventas_sin_orden": F.isnull("valida"),
        "ventas_canceladas": ~F.col("valida"),
        "ventas_validas": F.col("valida"),
        "ventas_pagadas": F.col("pagada"),
    }
    orders = shop.orders.select(
        F.expr("id AS orden_id"), is_valid().alias("valida"), is_paid().alias("pagada")
    )
    amount = F.col("subtotal")
    product_sales = (
        shop.lines.join(orders, "orden_id", "left")
        .groupBy("producto_id")
        .agg(
            *(
                F.sum(F.when(condition, amount)).alias(name)
                for name, condition in sales_filters.items()
            )
        )
    )
    category_sales = (
        with_product(product_sales, shop, "categoria_id")
        .groupBy("categoria_id")
        .agg(
            *(
                F.expr(f"CAST(sum({name}) AS {AMOUNT_SUM}) AS {name}")
                for name in sales_filters
            )
        )
    )
    return (
        shop.categories.selectExpr("id AS categoria_id")
        .join(category_sales, "categoria_id", "left")
        .select("categoria_id", *map(or_zero, sales_filters))
    )


def verify_report_grain(shop: Shop) -> DataFrame:
    """Check whether the grouping keys commonly used in reports uniquely identify their rows."""
    sold_products = with_product(
        shop.lines.select("producto_id").distinct(), shop, "nombre"
    )
    buyers = with_customer(
        shop.orders.select("usuario_id").distinct(), shop, "nombre", "email"
    )
    grain_checks = {
        "producto_por_id": (sold_products, ["producto_id"]),
        "producto_por_nombre": (sold_products, ["nombre"]),
        "cliente_por_email": (buyers, ["email"]),
        "cliente_por_nombre": (buyers, ["nombre"]),
        "orden_por_usuario_y_hora": (shop.orders, ["usuario_id", "created_at"]),
        "detalle_por_orden_y_producto": (shop.lines, ["orden_id", "producto_id"]),
    }
    return union_all(
        verify_grain(df, key_columns).selectExpr(f"'{name}' AS prueba", "*")
        for name, (df, key_columns) in grain_checks.items()
    )


def verify_join_fanout(shop: Shop) -> DataFrame:
    """Measure how much join fan-out inflates parent row counts in each one-to-many relationship."""
    relationships = {
        "categorias_productos": (shop.categories, shop.products, "categoria_id"),
        "usuarios_ordenes": (shop.customers, shop.orders, "usuario_id"),
        "ordenes_detalles": (shop.orders, shop.lines, "orden_id"),
        "productos_detalles": (shop.products, shop.lines, "producto_id"),
    }
    return union_all(
        verify_fanout(*relationship).selectExpr(f"'{name}' AS relacion", "*")
        for name, relationship in relationships.items()
    )


def sample_orders_for_audit(
    shop: Shop, per_status: int = 100, seed: int = 0
) -> DataFrame:
    """Return a random sample of orders stratified by status, with line sums, for manual review.

    Selects the orders with the lowest hash of id and `seed`, so the sample is reproducible and
    independent of partitioning and row order.
    """
    hashed_orders = shop.orders.selectExpr(
        "status", "id AS orden_id", "total", f"xxhash64(id, {seed}) AS ticket"
    )
    sampled_orders = top_per_group(
        hashed_orders, ["status"], ["ticket", "orden_id"], per_status
    )
    row_num = F.row_number().over(Window.partitionBy("status").orderBy("orden_id"))
    sample = materialize(
        sampled_orders.select("status", row_num.alias("numero"), "orden_id", "total")
    )
    sampled_lines = skew_aware_join(shop.lines, sample, ["orden_id"], "semi")
    status_counts = shop.orders.groupBy("status").agg(
        F.count("*").alias("ordenes_del_status")
    )
    return _with_line_sums(sample, sampled_lines).join(status_counts, "status")


def _with_line_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    line_sums = lines.groupBy("orden_id").agg(F.sum("subtotal").alias("suma_detalle"))
    return orders.join(line_sums, "orden_id", "left").select(
        *orders.columns, or_zero("suma_detalle")
    )
