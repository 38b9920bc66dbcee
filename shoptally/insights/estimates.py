"""Approximate aggregates from mergeable sketches, for metrics too costly to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.dates import month_of
from shoptally.reports.measures import join_lines_to_orders, valid_orders, with_product
from shoptally.scratch import checkpoint, save_with_metrics
from shoptally.sources.shop import Shop


def build_buyer_sketches(shop: Shop, precision: int = 14) -> DataFrame:
    """Aggregate valid orders by category and month into line counts and HyperLogLog buyer sketches.

    A sketch has `2 ** precision` registers; the default gives a standard error below 1%.
    """
    dated_orders = valid_orders(shop).filter("created_at IS NOT NULL")
    sketch = F.hll_sketch_agg("usuario_id", precision)
    return (
        with_product(
            join_lines_to_orders(shop, dated_orders, "usuario_id", month_of()),
            shop,
            "categoria_id",
        )
        .groupBy("categoria_id", "mes")
        .agg(F.count("*").alias("lineas"), sketch.alias("boceto"))
    )


def estimate_monthly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct buyers (`compradores`) in each sketch."""
    estimate = F.hll_sketch_estimate("boceto").alias("compradores")
    return sketches.select("categoria_id", "mes", "lineas", estimate)


def estimate_total_buyers(sketches: DataFrame) -> DataFrame:
    """Merge the monthly `sketches` to estimate distinct buyers per category across all months."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("boceto")).alias("compradores")
    return sketches.groupBy("categoria_id").agg(
        F.sum("lineas").alias("lineas"), estimate
    )


def approx_order_percentiles(shop: Shop, accuracy: int = 5000) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value, by status and month.

    Each is an actual order total, with a relative rank error of at most `1 / accuracy`.
    """
    percentiles = F.expr(
        f"percentile_approx(total, array(0.5, 0.9, 0.99), {accuracy}) AS p"
    )
    return (
        shop.orders.groupBy("status", month_of())
        .agg(F.count("*").alias("ordenes"), percentiles)
        .selectExpr(
            "status", "mes", "ordenes", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_top_products(shop: Shop, n: int = 5, tracked: int = 4000) -> DataFrame:
    """Estimate the top `n` products by line count, without keeping a count for every product.

    Products are hash-partitioned across a few sketches of `tracked` counters. Each yields its top
    `n` as candidates, plus its lowest id as a fallback. Only the candidates are counted exactly.
    A missed product's count exceeds a returned product's by at most `3.5 / tracked` of all lines.
    """
    candidates_expr = f"array_append(approx_top_k(producto_id, {n}, {tracked}).item, min(producto_id))"
    sketches, metrics = save_with_metrics(
        checkpoint,
        shop.lines.groupBy(F.expr(f"pmod(xxhash64(producto_id), {4 * n})")).agg(
            F.expr(f"{candidates_expr} AS proposed"), F.count("*").alias("lines")
        ),
        lines="coalesce(sum(lines), 0)",
    )
    candidates = sketches.selectExpr("explode(proposed) AS producto_id")
    return (
        shop.lines.join(F.broadcast(candidates), "producto_id", "semi")
        .groupBy("producto_id")
        .count()
        .selectExpr(
            "sort_array(collect_list(struct(-count, producto_id, count))) AS ranked"
        )
        .selectExpr(f"posexplode(slice(ranked, 1, {n})) AS (place, entry)")
        .selectExpr(
            "place + 1 AS posicion",
            "entry.producto_id",
            "entry.count AS lineas_estimadas",
            f"{metrics['lines']}L AS lineas_totales",
        )
    )
