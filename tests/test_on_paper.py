"""Tests for reports on a small dataset with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoptally import Shop
from shoptally.evidence import anomalies, audits, controls, reconciliation
from shoptally.functions.money import mean_to_cents
from shoptally.reports import categories, cohorts, customers, orders, products
from shoptally.reports.measures import filter_above_average
from tests.support.compare import collect_tuples
from tests.support.tables import write_dataset


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


# All data is synthetic, including the email addresses.
SHOP = {
    "categorias": table("id nombre", (1, "Tazas"), (2, "tazas "), (3, "Vacía")),
    "usuarios": table(
        "id email nombre password_hash created_at",
        (1, "ana@shop.test", "Ana", "-", datetime(2024, 12, 1)),
        (2, "ben@shop.test", "Ben", "-", datetime(2024, 12, 31, 23, 59)),
        (3, "ben@shop.test", "Cruz", "-", None),
    ),
    "productos": table(
        "id codigo nombre precio stock categoria_id",
        (1, "A", "Roja", 10, 30, 1),
        (2, "B", "Azul", 20, 5, 1),
        (3, "C", "Gris", 5, -1, 2),
    ),
    "ordenes": table(
        "id usuario_id total status created_at",
        (1, 1, 50, "entregado", datetime(2024, 12, 30)),
        (2, 1, 48, "pagado", datetime(2025, 1, 6)),
        (3, 2, 5, "pendiente", datetime(2025, 1, 6, 18)),
        (4, 1, 10, "cancelado", datetime(2025, 1, 2)),
    ),
    "orden_detalles": table(
        "id orden_id producto_id cantidad precio_unitario subtotal",
        (1, 1, 1, 3, 10, 30),
        (2, 1, 2, 1, 20, 20),
        (3, 2, 1, 4, 12, 48),
        (4, 3, 3, 1, 5, 5),
        (5, 4, 1, 1, 10, 10),
        (6, 9, 2, 1, 20, 21),
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return Shop.read(spark, write_dataset(tmp_path_factory.mktemp("paper"), SHOP))


def format_sorted_rows(df):
    """Format rows as sorted strings, with "-" for nulls and no trailing decimal zeros."""

    def format_value(value):
        return (
            f"{float(value):.4g}" if isinstance(value, Decimal | float) else str(value)
        )

    return sorted(
        " ".join("-" if v is None else format_value(v) for v in row)
        for row in collect_tuples(df)
    )


def test_line_and_order_counts(shop):
    assert format_sorted_rows(products.top_products_by_sales_count(shop, 2)) == [
        "1 Roja 3",
        "2 Azul 2",
    ]
    assert format_sorted_rows(products.frequent_products(shop, more_than=2)) == [
        "1 Roja 3"
    ]
    assert format_sorted_rows(customers.top_customers_by_order_count(shop)) == [
        "1 Ana 3",
        "2 Ben 1",
    ]


def test_cohorts(shop):
    assert format_sorted_rows(cohorts.signup_cohorts(shop)) == ["- 1", "2024-12-01 2"]
    assert format_sorted_rows(cohorts.first_purchase_cohorts(shop)) == [
        "2024-12-01 1",
        "2025-01-01 1",
    ]
    assert format_sorted_rows(cohorts.cohort_retention(shop)) == [
        "2024-12-01 0 1 1 1 50",
        "2024-12-01 1 1 1 1 58",
        "2025-01-01 0 1 1 1 5",
    ]


def test_order_metrics(shop):
    assert format_sorted_rows(orders.order_metrics(shop)) == [
        "cliente 1 - 3 108 36",
        "cliente 2 - 1 5 5",
        "cliente_dia 1 2024-12-30 1 50 50",
        "cliente_dia 1 2025-01-02 1 10 10",
        "cliente_dia 1 2025-01-06 1 48 48",
        "cliente_dia 2 2025-01-06 1 5 5",
        "dia - 2024-12-30 1 50 50",
        "dia - 2025-01-02 1 10 10",
        "dia - 2025-01-06 2 53 26.5",
    ]


def test_product_rankings(shop):
    # Of 103 total revenue, the cumulative sum is 78 before product 2 (76%) and 98 before 3 (95.1%).
    abc_classes_df = products.product_abc_classes(shop)
    assert format_sorted_rows(abc_classes_df) == [
        "1 78 1 78 A",
        "2 20 2 98 A",
        "3 5 3 103 C",
    ]
    assert format_sorted_rows(products.top_products_per_category(shop)) == [
        "1 1 1 Roja 78 0.7959",
        "1 2 2 Azul 20 0.2041",
        "2 1 3 Gris 5 1",
    ]


def test_stock_cover(shop):
    stock_cover_df = products.stock_cover(shop, date(2025, 1, 11), days=10)
    assert format_sorted_rows(stock_cover_df) == [
        "1 A 30 4 75",
        "2 B 5 0 -",
        "3 C -1 1 -10",
    ]


def test_daily_sales_trend(shop):
    assert format_sorted_rows(orders.daily_sales_trend(shop)) == [
        "2024-12-30 1 50 50 50 50",
        "2024-12-31 0 0 50 50 0",
        *(f"2025-01-0{day} 0 0 50 0 0" for day in range(1, 6)),
        "2025-01-06 2 53 53 53 3",
    ]


def test_category_month_subtotals(shop):
    assert format_sorted_rows(categories.category_month_subtotals(shop)) == [
        "categoria 1 - 98 8 2 1",
        "categoria_mes 1 2024-12-01 50 4 1 1",
        "categoria_mes 1 2025-01-01 48 4 1 1",
        "mes - 2024-12-01 50 4 1 1",
        "mes - 2025-01-01 48 4 1 1",
        "total - - 98 8 2 1",
    ]


def test_revenue_bridge(shop):
    # Roja: volume effect 1 * 10, price effect 4 * 2. Azul stops selling and Gris is new.
    assert format_sorted_rows(categories.revenue_bridge(shop, 2025)) == [
        "1 50 48 10 8 0 -20",
        "2 0 5 0 0 5 0",
    ]


def test_reconcile_sales_definitions(shop):
    assert format_sorted_rows(reconciliation.reconcile_sales_definitions(shop)) == [
        "1 129 21 10 98 98",
        "2 5 0 0 5 0",
        "3 0 0 0 0 0",
    ]


def test_profile_columns(shop):
    profile = format_sorted_rows(audits.profile_columns(shop))
    expected_subset = {
        "usuarios email 3 0 2",
        "usuarios created_at 3 1 2",
        "ordenes updated_at 4 4 0",
    }
    assert len(profile) == 32 and expected_subset < set(profile)


def test_anomalies(shop):
    near_duplicates_df = anomalies.lookalike_keys(shop)
    assert format_sorted_rows(near_duplicates_df) == [
        "categorias 1 Tazas 1 2",
        "categorias 2 tazas  1 2",
    ]
    assert format_sorted_rows(anomalies.stored_rule_violations(shop)) == [
        "orden_detalles 6 calculada subtotal",
        "productos 3 rango stock",
        "usuarios 2 unico email",
        "usuarios 3 unico email",
    ]


def test_status_transitions(shop_with):
    events = [(1, "pendiente", 0), (1, "pendiente", 1), (1, "pagado", 2)]
    events += [(2, "pendiente", 0), (2, "pagado", 5), (3, "pendiente", 9)]
    change_feed = [
        (n, *event, datetime(2026, 1, 1, hour))
        for n, (*event, hour) in enumerate(events)
    ]
    shop = shop_with(
        orden_cambios=table("cambio_id orden_id status updated_at", *change_feed)
    )
    assert format_sorted_rows(orders.status_transitions(shop)) == [
        "pagado - 2 - -",
        "pendiente - 1 - -",
        "pendiente pagado 2 3.5 5",
    ]


def test_inactive_customer_check_fails_when_recent_buyer_is_listed(shop, monkeypatch):
    all_customers_df = shop.customers.selectExpr("id AS usuario_id").orderBy("id")
    monkeypatch.setattr(customers, "inactive_customers", lambda *_: all_customers_df)
    result_df = controls.verify_inactive_verdict(shop, date(2025, 1, 11))
    assert collect_tuples(result_df) == [(1, 3, controls.INACTIVE_REFUTED)]


def test_mean_just_below_half_cent_rounds_down(spark):
    paid_expr = "CAST(if(id < 1000000, 10.01, 10.00) AS decimal(12,2)) AS paid"
    above_average_df = filter_above_average(
        spark.range(2_000_001).selectExpr("id", paid_expr), "id", "paid"
    )
    assert collect_tuples(above_average_df.groupBy("promedio_global").count()) == [
        (Decimal("10.00"), 1_000_000)
    ]


def test_half_cent_rounds_away_from_zero(spark):
    cases_df = spark.sql(
        "VALUES (0.01, 2), (-0.01, 2), (0.01, 3), (-0.05, 3), (1.00, 0) AS t(sum, n)"
    )
    means = [
        str(mean)
        for (mean,) in collect_tuples(cases_df.select(mean_to_cents("sum", "n")))
    ]
    assert means == ["0.01", "-0.01", "0.00", "-0.02", "None"]
