"""Tests that estimates and samples match exact results within their stated error bounds."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from shoptally import Shop
from shoptally.evidence.reconciliation import sample_orders_for_audit
from shoptally.insights import baskets, estimates
from shoptally.model import LINES, ORDERS, PRODUCTS
from tests.support.compare import to_multiset, collect_dicts, collect_tuples
from tests.support.graphs import exact_page_rank
from tests.support.sales import dated_sales, group_rows, month_of


@pytest.mark.parametrize("query", ["approx_distinct_buyers"])
def test_distinct_buyers(standard, contents, query, data_set):
    sales = dated_sales(contents(data_set))
    groups = group_rows(
        sales, lambda sale: (sale["categoria_id"], month_of(sale["created_at"]))
    )
    groups |= group_rows(sales, lambda sale: (sale["categoria_id"], None))
    actual = standard.rows(query, data_set)
    assert Counter((row["categoria_id"], row["mes"]) for row in actual) == Counter(
        list(groups)
    )
    for row in actual:
        lines = groups[row["categoria_id"], row["mes"]]
        buyer_count = len({line["usuario_id"] for line in lines})
        assert row["lineas"] == len(lines)
        assert abs(row["compradores"] - buyer_count) <= max(0.05 * buyer_count, 2)


def assert_percentiles(row, totals):
    assert row["ordenes"] == len(totals)
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert row[name] in totals
        assert sum(total < row[name] for total in totals) <= (quantile + 0.002) * len(
            totals
        )
        assert sum(total <= row[name] for total in totals) >= (quantile - 0.002) * len(
            totals
        )


@pytest.mark.parametrize("query", ["approx_order_percentiles"])
def test_order_percentiles(standard, contents, query, data_set):
    orders = contents(data_set)["ordenes"]
    groups = group_rows(
        orders, lambda order: (order["status"], month_of(order["created_at"]))
    )
    actual = standard.rows(query, data_set)
    assert Counter((row["status"], row["mes"]) for row in actual) == Counter(
        list(groups)
    )
    for row in actual:
        assert_percentiles(
            row, [order["total"] for order in groups[row["status"], row["mes"]]]
        )


def test_percentiles_for_group_exceeding_sketch_capacity(spark, shop_with):
    cents_expr = "id * id % 999999937"
    orders_df = spark.range(0, 300_000, 1, 7).selectExpr(
        "'pagado' status",
        "NULL created_at",
        f"CAST({cents_expr} * 0.01 AS decimal(12,2)) total",
    )
    [row] = collect_dicts(
        estimates.approx_order_percentiles(shop_with().replacing({ORDERS: orders_df}))
    )
    assert_percentiles(row, [Decimal(n * n % 999999937) / 100 for n in range(300_000)])


def assert_top_products(actual, exact_counts: Counter):
    actual, total_lines = (
        sorted(actual, key=lambda row: row["posicion"]),
        exact_counts.total(),
    )
    top_ids = {row["producto_id"] for row in actual}
    assert [row["posicion"] for row in actual] == list(
        range(1, min(5, len(exact_counts)) + 1)
    )
    assert len(top_ids) == len(actual) and top_ids <= set(exact_counts)
    estimated_counts = [row["lineas_estimadas"] for row in actual]
    assert estimated_counts == sorted(estimated_counts, reverse=True)
    max_excluded_count = max(
        (exact_counts[product_id] for product_id in set(exact_counts) - top_ids),
        default=0,
    )
    for row in actual:
        assert row["lineas_totales"] == total_lines
        assert (
            abs(row["lineas_estimadas"] - exact_counts[row["producto_id"]])
            <= 0.001 * total_lines
        )
        assert (
            max_excluded_count - exact_counts[row["producto_id"]] <= 0.002 * total_lines
        )


@pytest.mark.parametrize("query", ["approx_top_products"])
def test_top_products(standard, contents, query, data_set):
    exact_counts = Counter(
        line["producto_id"] for line in contents(data_set)["orden_detalles"]
    )
    assert_top_products(standard.rows(query, data_set), exact_counts)


@pytest.mark.parametrize("hot_lines", [0, 30_000])
def test_top_products_with_too_few_heavy_hitters(spark, shop_with, hot_lines):
    lines_df = spark.range(0, 200_000, 1, 4).selectExpr(
        f"greatest(id, {hot_lines}) AS producto_id"
    )
    actual = collect_dicts(
        estimates.approx_top_products(shop_with().replacing({LINES: lines_df}))
    )
    assert_top_products(actual, Counter(max(n, hot_lines) for n in range(200_000)))


def test_top_products_returns_exact_counts_when_all_tied(spark, shop_with):
    lines_df = spark.range(0, 600_000, 1, 4).selectExpr("id % 20000 AS producto_id")
    actual_df = estimates.approx_top_products(
        shop_with().replacing({LINES: lines_df}), tracked=100
    )
    assert collect_tuples(actual_df, "posicion", "lineas_estimadas") == [
        (n, 30) for n in range(1, 6)
    ]


def test_large_identical_orders_form_one_family_without_enumerating_pairs(
    spark, shop_with
):
    """Enumerating the product pairs would produce over a billion rows."""
    lines_df = spark.range(150_000).selectExpr(
        "id % 3 AS orden_id", "id div 3 AS producto_id"
    )
    shop = shop_with(ordenes=[{"id": n, "status": "pagado"} for n in range(3)])
    large_shop = shop.replacing({LINES: lines_df, PRODUCTS: spark.range(50_000)})
    families_df = baskets.product_families(large_shop)
    assert collect_tuples(families_df.drop("producto_id").distinct()) == [(0, 50_000)]


@pytest.mark.parametrize("query", ["sample_orders_for_audit"])
def test_audit_sample(standard, contents, query, data_set):
    data = contents(data_set)
    lines_by_order = group_rows(data["orden_detalles"], lambda line: line["orden_id"])
    strata = group_rows(data["ordenes"], lambda order: order["status"])
    samples = group_rows(standard.rows(query, data_set), lambda row: row["status"])
    assert set(samples) == set(strata)
    for status, sample in samples.items():
        totals = {order["id"]: order["total"] for order in strata[status]}
        sampled_ids = sorted({row["orden_id"] for row in sample})
        assert len(sampled_ids) == len(sample) == min(100, len(totals))
        for row in sample:
            order_id = row["orden_id"]
            assert (row["numero"], row["total"]) == (
                sampled_ids.index(order_id) + 1,
                totals[order_id],
            )
            assert row["suma_detalle"] == sum(
                line["subtotal"] for line in lines_by_order.get(order_id, [])
            )
            assert row["ordenes_del_status"] == len(totals)
        if len(totals) >= 1000:
            assert (
                30
                <= sum(order_id < np.median(list(totals)) for order_id in sampled_ids)
                <= 70
            )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, folders):
    shop = Shop.read(spark, folders["sample"])
    repartitioned_shop = shop.replacing({ORDERS: shop.orders.repartition(5, "total")})
    baseline = to_multiset(collect_dicts(sample_orders_for_audit(shop)))
    assert (
        to_multiset(collect_dicts(sample_orders_for_audit(repartitioned_shop)))
        == baseline
    )
    assert to_multiset(collect_dicts(sample_orders_for_audit(shop, seed=1))) != baseline


@pytest.mark.parametrize("query", ["product_centrality"])
def test_product_centrality(standard, query, data_set):
    pairs = standard.rows("products_bought_together", data_set)
    expected = exact_page_rank([tuple(pair.values())[:3] for pair in pairs])
    actual = sorted(tuple(row.values()) for row in standard.rows(query, data_set))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-7
    )
