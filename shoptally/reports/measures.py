"""Filters, joins and aggregations shared across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.money import mean_to_cents
from shoptally.functions.statuses import is_valid
from shoptally.model import AMOUNT_SUM
from shoptally.scratch import checkpoint, save_with_count
from shoptally.sources.shop import Shop

# Caps the broadcast in `filter_to_known_products` at a few MB, regardless of dataset size.
MAX_BROADCAST_IDS = 100_000


def valid_orders(shop: Shop) -> DataFrame:
    """Return the orders that were not cancelled."""
    return shop.orders.filter(is_valid())


def join_lines_to_orders(
    shop: Shop, orders_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the lines of the given orders, adding the order `columns` to each line.

    This is the largest shuffle in most reports. Adaptive query execution splits a skewed order's
    lines across tasks, provided that the next step does not group or join by order again.
    """
    headers_df = orders_df.select(F.expr("id AS orden_id"), *columns)
    return shop.lines.join(headers_df, "orden_id", "inner" if columns else "semi")


def valid_lines(shop: Shop, *columns: Column | str) -> DataFrame:
    """Return the lines of orders that exist and were not cancelled."""
    return join_lines_to_orders(shop, valid_orders(shop), *columns)


def lines_in_status(shop: Shop, statuses: Sequence[str] | None) -> DataFrame:
    """Filter lines by order status. If `statuses` is None, return all lines, including orphans."""
    if statuses is None:
        return shop.lines
    return join_lines_to_orders(
        shop, shop.orders.filter(F.col("status").isin(*statuses))
    )


def with_product(rows: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Join products on `producto_id`, adding the SQL `columns` and dropping unmatched rows."""
    products_df = shop.products.selectExpr("id AS producto_id", *columns)
    return rows.join(products_df, "producto_id", "inner" if columns else "semi")


def filter_to_known_products(
    rows: DataFrame, shop: Shop, product_ids_df: DataFrame
) -> DataFrame:
    """Return the rows whose `producto_id` exists in the catalog.

    `product_ids_df` must hold the distinct `producto_id` values in `rows`; only these are looked
    up. Usually few are unmatched, so they are broadcast to filter `rows` without a shuffle. Above
    `MAX_BROADCAST_IDS` unmatched ids, this falls back to a regular shuffle join.
    """
    product_ids_df = product_ids_df.filter("producto_id IS NOT NULL")
    unmatched_df, unmatched_count = save_with_count(
        checkpoint,
        product_ids_df.join(with_product(product_ids_df, shop), "producto_id", "anti"),
    )
    if unmatched_count <= MAX_BROADCAST_IDS:
        unmatched_df = F.broadcast(unmatched_df)
    return rows.filter("producto_id IS NOT NULL").join(
        unmatched_df, "producto_id", "anti"
    )


def with_customer(rows: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Join customers on `usuario_id`, adding the SQL `columns` and dropping unmatched rows."""
    customers_df = shop.customers.selectExpr("id AS usuario_id", *columns)
    return rows.join(customers_df, "usuario_id", "inner" if columns else "semi")


def with_category(rows: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Join categories on `categoria_id`, adding the SQL `columns` and dropping unmatched rows."""
    categories_df = shop.categories.selectExpr("id AS categoria_id", *columns)
    return rows.join(categories_df, "categoria_id", "inner" if columns else "semi")


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Compute `total_ventas` per `producto_id`, using prices paid, not current list prices."""
    return lines.groupBy("producto_id").agg(F.sum("subtotal").alias("total_ventas"))


def order_totals(
    orders_df: DataFrame, group_key: Column | str, count_alias: str, amount_alias: str
) -> DataFrame:
    """Compute the order count (`count_alias`) and total amount (`amount_alias`) per `group_key`."""
    return orders_df.groupBy(group_key).agg(
        F.count("*").alias(count_alias), F.sum("total").alias(amount_alias)
    )


def filter_above_average(rows: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Sum `amount_col` per key as `total` and keep the keys strictly above the mean total.

    The comparison is exact; only the reported mean, `promedio_global`, is rounded.
    """
    totals_df = rows.groupBy(key).agg(F.sum(amount_col).alias("total"))
    global_stats = totals_df.selectExpr(
        "struct(sum(total) AS amount, count(*) AS keys)"
    ).scalar()
    mean = mean_to_cents("overall.amount", "overall.keys", AMOUNT_SUM)
    return (
        totals_df.withColumn("overall", global_stats)
        .filter("total * overall.keys > overall.amount")
        .select(key, "total", mean.alias("promedio_global"))
    )
