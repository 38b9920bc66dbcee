"""Test a 42-row seed dataset against hand-calculated results. All customers are fictional."""

from datetime import datetime
from decimal import Decimal

import pytest

from shoptally import Shop, Store
from shoptally.evidence import audits, controls, reconciliation
from shoptally.loading.deletes import delete_cascade, delete_restrict
from shoptally.model import (
    CATEGORIES,
    CUSTOMERS,
    LINES,
    ORDERS,
    PAID_STATUSES,
    PRODUCTS,
)
from shoptally.plans import inserts, loads
from shoptally.reports import categories, customers, orders, products
from shoptally.session import create_local_df
from shoptally.standard import NOW, TODAY
from tests.support.compare import collect_tuples
from tests.support.tables import build_load_rows, write_dataset

CATEGORY_NAMES = ["Electrónica", "Ropa", "Hogar", "Deportes", "Libros"]
# (name, price, stock, category ID) for products 1 to 16.
CATALOG = [
    ('Laptop Pro 15"', "1299.99", 50, 1),
    ("Mouse Inalámbrico", "29.99", 200, 1),
    ("Teclado Mecánico", "89.99", 75, 1),
    ('Monitor 27"', "399.99", 30, 1),
    ("Webcam HD", "59.99", 100, 1),
    ("Camiseta Básica", "19.99", 500, 2),
    ("Jeans Clásico", "49.99", 200, 2),
    ("Sudadera Tech", "39.99", 150, 2),
    ("Zapatos Casual", "69.99", 100, 2),
    ("Gorra Deportiva", "14.99", 300, 2),
    ("Lámpara LED", "34.99", 80, 3),
    ("Silla Ergonómica", "249.99", 25, 3),
    ("Organizador", "24.99", 120, 3),
    ("Planta Artificial", "19.99", 200, 3),
    ("Cuadro Decorativo", "44.99", 60, 3),
    ("Producto Gratuito", "0.00", 0, 1),
]
# (total, status, quantity by product ID) for orders 1 to 5, placed by customers 1 to 5.
SEED_ORDERS = [
    ("1389.97", "entregado", {1: 1, 2: 1, 3: 1}),
    ("69.98", "enviado", {6: 2, 5: 1}),
    ("284.98", "pagado", {12: 1, 11: 1}),
    ("99.98", "pendiente", {7: 1, 8: 1}),
    ("1299.99", "pagado", {1: 1}),
]


def build_seed_batches() -> dict[str, list[dict]]:
    rows_by_table = {
        CATEGORIES: [{"nombre": name} for name in CATEGORY_NAMES],
        CUSTOMERS: [
            {"email": f"c{n}@shop.test", "nombre": f"C{n}", "password_hash": "none"}
            for n in range(1, 7)
        ],
        PRODUCTS: [
            dict(
                codigo=f"P{n}",
                nombre=name,
                precio=Decimal(price),
                stock=stock,
                categoria_id=category_id,
            )
            for n, (name, price, stock, category_id) in enumerate(CATALOG, 1)
        ],
        ORDERS: [
            {"usuario_id": n, "total": Decimal(total), "status": status}
            for n, (total, status, _) in enumerate(SEED_ORDERS, 1)
        ],
        LINES: [
            {
                "orden_id": n,
                "producto_id": product_id,
                "cantidad": quantity,
                "precio_unitario": Decimal(CATALOG[product_id - 1][1]),
            }
            for n, (_, _, quantities) in enumerate(SEED_ORDERS, 1)
            for product_id, quantity in quantities.items()
        ],
    }
    return {
        table.load.name: build_load_rows(table, rows)
        for table, rows in rows_by_table.items()
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("starter"))
    seed_dir = write_dataset(tmp_path_factory.mktemp("seed"), build_seed_batches())
    loads.reset_and_seed(spark, seed_dir, store_dir, NOW)
    return store_dir


@pytest.fixture(scope="module")
def shop(spark, folder):
    return Shop.read(spark, folder, version=1)


def format_rows(df, *columns):
    """Format rows as a semicolon-separated string, preserving their order."""
    return "; ".join(" ".join(map(str, row)) for row in collect_tuples(df, *columns))


def test_product_reports(shop):
    assert format_rows(
        products.top_products_by_revenue(shop), "producto_id", "total_ventas"
    ) == ("1 2599.98; 12 249.99; 3 89.99; 5 59.99; 7 49.99")
    assert format_rows(
        products.top_products_by_units(shop), "unidades_vendidas", "ingresos_totales"
    ) == ("2 2599.98; 2 39.98; 1 29.99; 1 89.99; 1 59.99")
    assert format_rows(products.product_catalog(shop), "codigo") == (
        "P1; P4; P2; P16; P3; P5; P15; P11; P13; P14"
    )
    unsold_df = products.products_without_sales(shop).orderBy("producto_id")
    assert format_rows(unsold_df, "producto_id") == "4; 9; 10; 13; 14; 15; 16"


def test_category_reports(shop):
    assert format_rows(categories.top_categories_by_revenue(shop)) == (
        "1 Electrónica 2779.95; 3 Hogar 284.98; 2 Ropa 39.98"
    )
    assert format_rows(
        categories.top_categories_by_revenue(shop, statuses=None)
    ).endswith("Ropa 129.96")
    # The first mean is exactly 313.325, which half-even rounding would incorrectly round down.
    assert format_rows(categories.category_inventory(shop)) == (
        "Electrónica 6 313.33 455; Ropa 5 38.99 1250; Hogar 5 74.99 485; "
        "Deportes 0 None None; Libros 0 None None"
    )


def test_customer_reports(shop):
    assert format_rows(customers.frequent_customers(shop)) == ""
    assert (
        format_rows(customers.big_spenders(shop), "id", "gasto_historico")
        == "1 1389.97; 5 1299.99"
    )
    assert (
        format_rows(customers.top_customers_by_spend(shop), "cliente")
        == "C1; C5; C3; C4; C2"
    )
    assert format_rows(customers.inactive_customers(shop, TODAY), "usuario_id") == "6"
    assert format_rows(customers.customers_without_orders(shop), "usuario_id") == "6"
    above_average_df = customers.customers_above_average(shop).orderBy("usuario_id")
    assert (
        format_rows(above_average_df, "usuario_id", "promedio_global")
        == "1 628.98; 5 628.98"
    )


def test_order_reports(shop):
    assert format_rows(
        orders.order_summary(shop), "productos_distintos", "items_totales"
    ) == ("3 3; 2 3; 2 2; 2 2; 1 1")
    assert format_rows(
        orders.sales_by_status(shop), "status", "cantidad_ordenes", "promedio_orden"
    ) == ("pagado 2 792.49; entregado 1 1389.97; enviado 1 69.98; pendiente 1 99.98")


def test_controls(shop):
    assert format_rows(controls.verify_top_products_count(shop)) == "5"
    assert format_rows(controls.verify_top_product_total(shop)) == "1 2599.98 2599.98"
    assert format_rows(controls.verify_frequent_count(shop)) == "0"
    assert format_rows(controls.verify_frequent_orders(shop)) == ""
    assert format_rows(controls.verify_inactive_count(shop, TODAY)) == "1"
    assert format_rows(controls.verify_first_inactive(shop, TODAY)) == "6 0 0 None"
    assert format_rows(controls.verify_top_categories_count(shop)) == "3"
    assert (
        format_rows(controls.verify_top_category_total(shop, PAID_STATUSES))
        == "1 2779.95 2779.95"
    )
    assert (
        format_rows(controls.verify_top_category_total(shop, ["pendiente"]))
        == "2 89.98 89.98"
    )
    assert format_rows(controls.verify_big_spenders_count(shop)) == "2"
    assert (
        format_rows(controls.verify_customer_spend(shop, 5))
        == "5 1299.99 Debe coincidir con reporte"
    )
    assert (
        format_rows(controls.verify_inactive_verdict(shop, TODAY))
        == "6 0 CORRECTO: Es inactivo"
    )


def test_audits(shop):
    assert format_rows(audits.table_counts(shop)) == (
        "categorias 5; orden_detalles 10; ordenes 5; productos 16; usuarios 6"
    )
    assert format_rows(audits.audit_findings(shop), "cantidad").endswith("0; 0; 1; 1")
    differences_df = reconciliation.reconcile_order_totals(shop).orderBy("orden_id")
    assert (
        format_rows(differences_df, "diferencia") == "-30.00; -29.99; 0.00; 10.00; 0.00"
    )


def test_order_delete_cascades_to_lines(spark, shop):
    remaining = delete_cascade(shop, spark.range(1, 2)).remaining
    assert (remaining[ORDERS].count(), remaining[LINES].count()) == (4, 7)


@pytest.mark.parametrize(
    "table, unused", [(CATEGORIES, 4), (CUSTOMERS, 6), (PRODUCTS, 16)]
)
def test_delete_restrict_removes_only_unreferenced_rows(spark, shop, table, unused):
    ids_df = create_local_df(spark, [(1,), (unused,), (99,)], "id bigint")
    remaining, outcome_df = delete_restrict(shop, table, ids_df)
    assert (
        format_rows(outcome_df.orderBy("id"), "resultado")
        == "bloqueado; borrado; no_existe"
    )
    assert format_rows(shop[table].exceptAll(remaining[table]), "id") == str(unused)


@pytest.mark.parametrize(
    "table, row, rule",
    [
        (
            CUSTOMERS,
            "'c1@shop.test' email, 'Again' nombre, 'none' password_hash",
            "unico",
        ),
        (
            PRODUCTS,
            "'P99' codigo, 'Owed' nombre, -10.00 precio, 1 categoria_id",
            "rango",
        ),
        (LINES, "1 orden_id, 1 producto_id, 0 cantidad, 100 precio_unitario", "rango"),
        (
            LINES,
            "1 orden_id, 4 producto_id, 1 cantidad, 1 precio_unitario, 1 subtotal",
            "calcul",
        ),
    ],
)
def test_invalid_insert_is_not_committed(spark, folder, table, row, rule):
    version_before = Store(spark, folder).version
    with pytest.raises(inserts.RejectedBatch, match=rule):
        inserts.append_rows(spark, folder, table, spark.sql(f"SELECT {row}"))
    assert Store(spark, folder).version == version_before


def test_valid_insert_continues_id_sequence(spark, folder):
    inserted_at = datetime(2026, 2, 1)
    new_orders_df = spark.sql(
        "VALUES (6, 0.00495), (2, 0.995) AS given(usuario_id, total)"
    )
    inserted_df = inserts.append_rows(spark, folder, ORDERS, new_orders_df, inserted_at)
    assert sorted(collect_tuples(inserted_df)) == [
        (6, 6, 0, "pendiente", inserted_at, inserted_at),
        (7, 2, 1, "pendiente", inserted_at, inserted_at),
    ]
    assert Shop.read(spark, folder).orders.count() == 7


def test_insert_rejects_unknown_column(spark, folder):
    with pytest.raises(ValueError, match="no column color"):
        inserts.append_rows(
            spark, folder, CATEGORIES, spark.sql("SELECT 'a' nombre, 'red' color")
        )
