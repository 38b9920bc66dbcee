"""Reports with one row per customer. Spend uses order header totals, not line subtotals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.dates import (
    created_between,
    days_before,
    days_until,
    timestamp_ntz_lit,
)
from shoptally.operators.quantiles import with_quantile_scores
from shoptally.operators.ranking import top_n
from shoptally.reports.measures import (
    filter_above_average,
    order_totals,
    valid_orders,
    with_customer,
)
from shoptally.sources.shop import Shop

_CUSTOMER_NAME_EXPR = "nombre AS usuario_nombre"


def frequent_customers(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return customers with at least `min_orders` non-cancelled orders, by descending count."""
    counts_df = _count_orders_by_customer(valid_orders(shop)).filter(
        F.col("ordenes_count") >= min_orders
    )
    return (
        with_customer(counts_df, shop, _CUSTOMER_NAME_EXPR, "email")
        .select("usuario_id", "usuario_nombre", "email", "ordenes_count")
        .orderBy(F.desc("ordenes_count"), "usuario_id")
    )


def big_spenders(shop: Shop, min_spend: Decimal = Decimal(500)) -> DataFrame:
    """Return customers whose spend on valid orders exceeds `min_spend`, by descending spend."""
    spend_df = order_totals(
        valid_orders(shop), "usuario_id", "ordenes_totales", "gasto_historico"
    )
    return (
        with_customer(
            spend_df.filter(F.col("gasto_historico") > min_spend),
            shop,
            "nombre",
            "email",
        )
        .selectExpr(
            "usuario_id AS id", "nombre", "email", "ordenes_totales", "gasto_historico"
        )
        .orderBy(F.desc("gasto_historico"), "id")
    )


def top_customers_by_spend(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` customers by spend, including cancelled orders."""
    spend_df = order_totals(
        shop.orders, "usuario_id", "total_ordenes", "monto_total_compras"
    )
    enriched_df = with_customer(spend_df, shop, "nombre AS cliente", "email")
    top_df = top_n(enriched_df, n, "monto_total_compras", "usuario_id")
    return top_df.select("cliente", "email", "total_ordenes", "monto_total_compras")


def top_customers_by_order_count(shop: Shop, n: int = 5) -> DataFrame:
    """Return the top `n` customers by order count, including cancelled orders."""
    enriched_df = with_customer(
        _count_orders_by_customer(shop.orders), shop, _CUSTOMER_NAME_EXPR
    )
    top_df = top_n(enriched_df, n, "ordenes_count", "usuario_id")
    return top_df.select("usuario_id", "usuario_nombre", "ordenes_count")


def customers_without_orders(shop: Shop) -> DataFrame:
    """Return customers who have never placed an order."""
    return _find_customers_not_in_orders(shop, shop.orders)


def inactive_customers(
    shop: Shop, as_of: date | None = None, days: int = 90
) -> DataFrame:
    """Return customers with no orders since midnight `days` days before `as_of`, sorted by id.

    Cancelled and future-dated orders count as activity; undated orders do not. Customers who
    never ordered are inactive.
    """
    recent_orders_df = shop.orders.filter(created_between(days_before(as_of, days)))
    return _find_customers_not_in_orders(shop, recent_orders_df).orderBy("usuario_id")


def inactive_customers_by_period(
    shop: Shop, as_of: date | None = None, periods: Sequence[int] = (60, 90)
) -> DataFrame:
    """Compute `inactive_customers` for several lookback periods (`dias`) in one scan of orders."""
    latest_orders_df = (
        shop.orders.filter(created_between(days_before(as_of, max(periods))))
        .groupBy("usuario_id")
        .agg(F.max("created_at").alias("ultima"))
    )
    cutoffs = (
        F.struct(
            F.lit(days).alias("dias"),
            timestamp_ntz_lit(days_before(as_of, days)).alias("corte"),
        )
        for days in sorted(set(periods))
    )
    return (
        _select_customer_contacts(shop)
        .join(latest_orders_df, "usuario_id", "left")
        .select("*", F.inline(F.array(*cutoffs)))
        .filter("ultima IS NULL OR ultima < corte")
        .select("dias", "usuario_id", "usuario_nombre", "email")
        .orderBy("dias", "usuario_id")
    )


def customers_above_average(shop: Shop) -> DataFrame:
    """Return buyers whose spend is strictly above the unrounded mean across all buyers."""
    return filter_above_average(shop.orders, "usuario_id", "total")


def qualifying_customers(
    shop: Shop,
    min_orders: int | None = 2,
    min_spend: Decimal | None = Decimal(200),
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return buyers with at least `min_orders` orders or spend above `min_spend` in a period.

    `since` is inclusive and `until` is exclusive. Set a threshold to None to disable it.
    """
    period_orders_df = shop.orders.filter(created_between(since, until))
    totals_df = order_totals(period_orders_df, "usuario_id", "ordenes", "total")
    if min_orders is None and min_spend is None:
        return totals_df
    return totals_df.filter(
        (F.col("ordenes") >= min_orders) | (F.col("total") > min_spend)
    )


def recency_frequency_spend(shop: Shop, as_of: date | None = None) -> DataFrame:
    """Compute recency in days, order count and spend from each customer's dated valid orders."""
    recency_days = F.greatest(
        days_until(as_of or date.today(), F.max("created_at")), F.lit(0)
    )
    rfm_df = (
        valid_orders(shop)
        .filter("created_at IS NOT NULL")
        .groupBy("usuario_id")
        .agg(
            recency_days.alias("recencia_dias"),
            F.count("*").alias("ordenes"),
            F.sum("total").alias("gasto"),
        )
    )
    return with_customer(rfm_df, shop)


def customer_rfm_profile(shop: Shop, as_of: date | None = None) -> DataFrame:
    """Score recency, frequency and spend by exact quintile, from 1 (worst) to 5 (best)."""
    return with_quantile_scores(
        recency_frequency_spend(shop, as_of),
        levels=5,
        puntaje_r="-recencia_dias",
        puntaje_f="ordenes",
        puntaje_m="gasto",
    )


def _count_orders_by_customer(orders_df: DataFrame) -> DataFrame:
    return orders_df.groupBy("usuario_id").agg(F.count("*").alias("ordenes_count"))


def _select_customer_contacts(shop: Shop) -> DataFrame:
    return shop.customers.selectExpr("id AS usuario_id", _CUSTOMER_NAME_EXPR, "email")


def _find_customers_not_in_orders(shop: Shop, orders_df: DataFrame) -> DataFrame:
    return _select_customer_contacts(shop).join(
        orders_df.select("usuario_id").distinct(), "usuario_id", "anti"
    )
