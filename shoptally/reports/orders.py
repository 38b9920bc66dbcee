"""Order reports: per order, by status and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.dates import day_of
from shoptally.functions.money import mean_to_cents, or_zero
from shoptally.loading.changes import build_status_history
from shoptally.model import AMOUNT_SUM, ORDER_CHANGES
from shoptally.reports.measures import order_totals, valid_orders, with_customer
from shoptally.scratch import checkpoint
from shoptally.sources.shop import Shop


def order_summary(shop: Shop) -> DataFrame:
    """Return each order with its customer, line count and total units, sorted by order id.

    An order without lines has 0 lines and null units.
    """
    line_totals_df = shop.lines.groupBy("orden_id").agg(
        F.count("*").alias("productos_distintos"),
        F.sum("cantidad").alias("items_totales"),
    )
    orders_df = shop.orders.withColumnRenamed("id", "orden_id")
    header_cols = ["orden_id", "cliente", "email", "total", "status"]
    return (
        with_customer(orders_df, shop, "nombre AS cliente", "email")
        .join(line_totals_df, "orden_id", "left")
        .select(*header_cols, or_zero("productos_distintos"), "items_totales")
        .orderBy("orden_id")
    )


def sales_by_status(shop: Shop) -> DataFrame:
    """Return order count, total amount and mean order value per status, by descending count."""
    return (
        order_totals(shop.orders, "status", "cantidad_ordenes", "monto_total")
        .withColumn("promedio_orden", mean_to_cents("monto_total", "cantidad_ordenes"))
        .orderBy(F.desc("cantidad_ordenes"), "status")
    )


def order_metrics(shop: Shop) -> DataFrame:
    """Compute count, total and mean of all orders by customer, by day and by both, in one shuffle.

    `grano` identifies each row's grain, since undated orders also produce a null day.
    """
    grain_sql = """CASE WHEN grouping(dia) = 1 THEN 'cliente'
                    WHEN grouping(usuario_id) = 1 THEN 'dia'
                    ELSE 'cliente_dia' END AS grano"""
    return (
        shop.orders.select("usuario_id", day_of(), "total")
        .groupingSets(
            [["usuario_id"], ["dia"], ["usuario_id", "dia"]], "usuario_id", "dia"
        )
        .agg(
            F.expr(grain_sql),
            F.count("*").alias("ordenes"),
            F.sum("total").alias("total"),
        )
        .select("grano", "usuario_id", "dia", "ordenes", "total")
        .withColumn("promedio", mean_to_cents("total", "ordenes"))
    )


def daily_sales(shop: Shop) -> DataFrame:
    """Compute the daily count, total and mean of dated valid orders, omitting days with none."""
    dated_orders_df = valid_orders(shop).filter("created_at IS NOT NULL")
    totals_df = order_totals(dated_orders_df, day_of(), "ordenes", "monto_total")
    return totals_df.withColumn(
        "promedio_orden", mean_to_cents("monto_total", "ordenes")
    )


def daily_sales_trend(shop: Shop) -> DataFrame:
    """Return valid sales for every calendar day from the first order date to the last.

    Adds the rolling 7-day total, the month-to-date total and the change from the same weekday
    of the previous week. Days without orders are filled with 0.
    """
    daily_df = checkpoint(daily_sales(shop))
    calendar_df = daily_df.selectExpr(
        "min(dia) AS first", "max(dia) AS last"
    ).selectExpr("first", "explode(sequence(0, datediff(last, first))) AS step")
    # Explode each day's sales over day offsets 0-7 (`age`) for the rolling sum and 7-day lag.
    rolling_df = (
        daily_df.selectExpr("*", "explode(sequence(0, 7)) AS age")
        .groupBy(F.expr("date_add(dia, age) AS dia"))
        .agg(
            F.expr("sum(if(age = 0, ordenes, 0)) AS ordenes"),
            F.expr("sum(if(age = 0, monto_total, 0)) AS monto"),
            F.expr("sum(if(age < 7, monto_total, 0)) AS monto_7_dias"),
            F.expr("sum(if(age = 7, monto_total, 0)) AS monto_anterior"),
        )
    )
    month_to_date_window = Window.partitionBy(F.trunc("dia", "month")).orderBy("dia")
    amount_cols = ("monto", "monto_7_dias", "monto_mes", "cambio_semanal")
    return (
        calendar_df.selectExpr("date_add(first, step) AS dia")
        .join(rolling_df, "dia", "left")
        .withColumn("monto_mes", F.sum("monto").over(month_to_date_window))
        .withColumn("cambio_semanal", F.expr("monto - monto_anterior"))
        .select(
            "dia",
            or_zero("ordenes"),
            *(or_zero(name).cast(AMOUNT_SUM) for name in amount_cols),
        )
    )


def status_transitions(shop: Shop) -> DataFrame:
    """Count status transitions in the change feed, with the mean and max hours before each.

    Rows with a null `siguiente` count the orders that are still in that status.
    """
    history_df = build_status_history(shop[ORDER_CHANGES])
    next_status_df = history_df.selectExpr(
        "orden_id", "paso - 1 AS paso", "status AS siguiente"
    )
    duration_hours = F.expr("timestampdiff(MICROSECOND, desde, hasta) / 3.6e9")
    return (
        history_df.join(next_status_df, ["orden_id", "paso"], "left")
        .groupBy("status", "siguiente")
        .agg(
            F.count("*").alias("veces"),
            F.avg(duration_hours).alias("horas_promedio"),
            F.max(duration_hours).alias("horas_max"),
        )
    )


def sales_fact(shop: Shop) -> DataFrame:
    """Denormalize order lines with their order, customer, product and category (null if missing).

    The smaller tables are joined to each other first, so the lines pass through only two joins.
    """
    customers_df = shop.customers.selectExpr("id AS usuario_id", "nombre AS cliente")
    categories_df = shop.categories.selectExpr(
        "id AS categoria_id", "nombre AS categoria"
    )
    orders_df = shop.orders.select(
        F.expr("id AS orden_id"), "usuario_id", "status", day_of()
    )
    products_df = shop.products.selectExpr(
        "id AS producto_id", "nombre AS producto", "categoria_id"
    )
    return (
        shop.lines.join(
            products_df.join(categories_df, "categoria_id", "left"),
            "producto_id",
            "left",
        )
        .join(orders_df.join(customers_df, "usuario_id", "left"), "orden_id", "left")
        .selectExpr(
            "id AS detalle_id",
            "orden_id",
            "producto_id",
            "cantidad",
            "subtotal",
            "usuario_id",
            "status",
            "dia",
            "cliente",
            "producto",
            "categoria_id",
            "categoria",
        )
    )
