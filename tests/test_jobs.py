"""Tests for job outputs, failure recovery and idempotency."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally import Shop, Store
from shoptally.evidence.audits import orphan_rows
from shoptally.model import LINES, ORDERS, STATUSES
from shoptally.plans import (
    layouts,
    loads,
    purges,
    queries,
    report_runs,
    updates,
    upkeep,
)
from shoptally.plans.job import ControlError
from shoptally.reports import categories, customers, products
from shoptally.standard import NOW, TODAY, equivalent_sql
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    collect_dicts,
    collect_tuples,
)
from tests.support.standard_runs import QUERIES
from tests.support.tables import write_file_atomically


@pytest.fixture
def data(contents):
    return contents("awkward")


@pytest.fixture
def source(folders):
    return folders["awkward"]


def test_reload_quarantines_orphan_rows_with_reasons(spark, source, data, out):
    loads.reload_from_export(spark, source, out)
    shop = Shop.read(spark, out)
    assert orphan_rows(shop).isEmpty()
    quarantined_df = Store(spark, out).read(loads.quarantine_of(LINES))
    assert to_multiset(
        collect_dicts(shop.lines.union(quarantined_df.drop("referencia")))
    ) == to_multiset(data[LINES.name])
    reasons = {reason for (reason,) in collect_tuples(quarantined_df, "referencia")}
    assert reasons == {"orden_id", "producto_id", "orden_id, producto_id"}
    assert (
        loads.reload_from_export(spark, out, out).filter("en_cuarentena > 0").isEmpty()
    )


def test_cascade_delete_removes_only_requested_orders_and_their_lines(
    spark, source, data, out
):
    purges.delete_orders_cascade(spark, source, out)
    deleted_ids = {r["orden_id"] for r in data["bajas"]} & {
        order["id"] for order in data["ordenes"]
    }
    shop = Shop.read(spark, out)
    assert to_multiset(collect_dicts(shop.orders)) == to_multiset(
        r for r in data["ordenes"] if r["id"] not in deleted_ids
    )
    assert to_multiset(collect_dicts(shop.lines)) == to_multiset(
        r for r in data[LINES.name] if r["orden_id"] not in deleted_ids
    )


def test_restricted_delete_retains_blocked_rows(spark, source, data, out):
    result_df = purges.delete_restricted(spark, source, out)
    deleted_keys = set(
        collect_tuples(result_df.filter("resultado = 'borrado'"), "tabla", "id")
    )
    for table in ("categorias", "usuarios", "productos"):
        retained_rows = [
            row for row in data[table] if (table, row["id"]) not in deleted_keys
        ]
        assert (
            to_multiset(collect_dicts(Store(spark, out).read(table)))
            == to_multiset(retained_rows)
            != to_multiset(data[table])
        )


def test_in_place_purge_recovers_from_failure_and_is_idempotent(
    spark, export, data, monkeypatch
):
    folder = export(**data)

    def raise_connection_error(*_):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(purges, "delete_restrict", raise_connection_error)
        purges.apply_delete_requests(spark, folder, folder)
    assert Shop.read(spark, folder).orders.count() == len(data["ordenes"])

    first_result = purges.apply_delete_requests(spark, folder, folder).toArrow()
    assert_matches_sql(
        first_result, equivalent_sql(queries.apply_delete_requests), folder
    )
    rejected_df = Store(spark, folder).read(purges.REJECTED_DELETES)
    assert rejected_df.count() == sum(first_result["bloqueados"].to_pylist())
    assert (
        purges.apply_delete_requests(spark, folder, folder)
        .filter("borrados > 0")
        .isEmpty()
    )


def test_merge_order_changes_is_idempotent(spark, export, data):
    folder = export(**data)
    first_result, second_result = (
        collect_dicts(updates.merge_order_changes(spark, folder, folder))
        for _ in range(2)
    )
    assert (
        to_multiset(first_result)
        == to_multiset(second_result)
        != to_multiset(data["ordenes"])
    )


def test_price_upsert_quarantines_invalid_rows_unmodified(spark, source, data, out):
    updates.upsert_price_and_stock(spark, source, out, NOW)
    quarantined_df = Store(spark, out).read(updates.PRICE_LIST_QUARANTINE)
    assert not to_multiset(
        collect_dicts(quarantined_df.drop("regla", "columna"))
    ) - to_multiset(data["carga_productos"])
    rules = {rule for (rule,) in collect_tuples(quarantined_df, "regla")}
    assert rules == {"no_nulo", "rango", "longitud", "desborde", "referencia"}


def test_incremental_refresh_matches_full_rebuild(spark, source, export, data, out):
    first_batch = export(
        ordenes=data["ordenes"], orden_cambios=data["orden_cambios"][::2]
    )
    updates.refresh_daily_sales(spark, first_batch, out)
    second_batch = export(orden_cambios=data["orden_cambios"][1::2])
    for feed in (second_batch, source):
        summary = updates.refresh_daily_sales(spark, feed, out).toArrow()
        assert_matches_sql(summary, equivalent_sql(queries.refresh_daily_sales), source)
    partitions = [
        pq.read_table(path) for path in Store(spark, out).folders(updates.DAILY_SALES)
    ]
    assert to_multiset(
        row for partition in partitions for row in partition.to_pylist()
    ) == to_multiset(summary.to_pylist())


def test_refresh_rewrites_only_the_affected_partition(spark, export, out):
    orders = [
        {"id": n, "total": 1, "status": "pagado", "created_at": NOW - timedelta(days=n)}
        for n in range(1000)
    ]
    updates.refresh_daily_sales(spark, export(ordenes=orders), out)
    folders_before = set(Store(spark, out).folders(updates.DAILY_SALES))
    change = orders[500] | {
        "cambio_id": 1,
        "orden_id": 500,
        "total": 8,
        "updated_at": NOW,
    }
    summary_df = updates.refresh_daily_sales(spark, export(orden_cambios=[change]), out)
    assert collect_tuples(summary_df.selectExpr("count(*)", "sum(monto_total)")) == [
        (1000, 1007)
    ]
    assert (
        len(folders_before - set(Store(spark, out).folders(updates.DAILY_SALES)))
        == 1
        < len(folders_before)
    )


def test_second_in_place_reload_reads_the_new_export(spark, export):
    folder = export(
        usuarios=[{"id": 1}], ordenes=[{"id": n, "usuario_id": 1} for n in range(5)]
    )
    loads.reload_from_export(spark, folder, folder)
    write_file_atomically(
        Path(folder, "ordenes.parquet"), ORDERS, [{"id": 9, "usuario_id": 1}]
    )
    loads.reload_from_export(spark, folder, folder)
    assert collect_tuples(Shop.read(spark, folder).orders, "id") == [(9,)]


def test_diff_exports_reports_only_changed_rows(spark, export, out):
    unchanged_row = {"id": 1, "nombre": "a"}
    old_export = export(categorias=[unchanged_row, {"id": 2, "nombre": "b"}, {"id": 3}])
    updated_row = {"id": 2, "nombre": "b ", "descripcion": ""}
    new_export = export(categorias=[unchanged_row, updated_row], ordenes=[{"id": 3}])
    assert sorted(
        collect_tuples(upkeep.diff_exports(spark, old_export, new_export, out))
    ) == [
        ("categorias", 2, "modificada", "descripcion,nombre"),
        ("categorias", 3, "baja", None),
        ("ordenes", 3, "alta", None),
    ]
    change = Store(spark, out).read("cambios_categorias").filter("id = 2").first()
    assert (change.antes.nombre, change.despues.nombre) == ("b", "b ")
    assert upkeep.diff_exports(spark, old_export, old_export, out).isEmpty()


def test_merge_duplicate_customers_reassigns_orders_idempotently(spark, export):
    # These email addresses are synthetic.
    emails = ["Ana@shop.test", " ana@SHOP.test ", "É@shop.test", "é@shop.test", " ", ""]
    folder = export(
        usuarios=[{"id": n, "email": email} for n, email in enumerate(emails)],
        ordenes=[
            {"id": n, "usuario_id": customer_id, "total": 5}
            for n, customer_id in enumerate([0, 1, 1, 99])
        ],
    )
    merged_df = upkeep.merge_duplicate_customers(spark, folder, folder)
    assert sorted(collect_tuples(merged_df)) == [
        (0, emails[0], 2, 3, 15),
        *((n, emails[n], 1, 0, 0) for n in range(2, 6)),
    ]
    assert collect_tuples(Store(spark, folder).read(upkeep.MERGED_ACCOUNTS)) == [(1, 0)]
    upkeep.merge_duplicate_customers(spark, folder, folder)
    assert sorted(collect_tuples(Shop.read(spark, folder).orders, "usuario_id")) == [
        (0,)
    ] * 3 + [(99,)]


def test_lookup_layout_is_partitioned_and_sorted(
    spark, source, data, out, many_partitions
):
    layouts.write_lookup_layout(spark, source, out)
    assert to_multiset(collect_dicts(Shop.read(spark, out).orders)) == to_multiset(
        data["ordenes"]
    )
    for status in ("pagado", "pagado ", ""):
        expected = [order for order in data["ordenes"] if order["status"] == status]
        assert to_multiset(
            collect_dicts(layouts.read_orders_by_status(spark, out, status))
        ) == to_multiset(expected)

    store = Store(spark, out)
    [orders_path], [products_path] = store.folders(ORDERS.name), store.folders(
        "productos"
    )
    sort_columns = {
        f"{orders_path}/grupo_status={status}": "usuario_id" for status in STATUSES
    }
    for folder, column in {**sort_columns, products_path: "categoria_id"}.items():
        values = pq.read_table(folder)[column].to_pylist()
        assert values == sorted(values)


def test_sales_fact_is_partitioned_by_month(spark, source, out):
    fact_df = layouts.build_sales_fact(spark, source, out)
    [folder] = Store(spark, out).folders(layouts.SALES_FACT)
    days = pq.read_table(f"{folder}/mes=2025-10-01")["dia"].to_pylist()
    assert {day.replace(day=1) for day in days} == {date(2025, 10, 1)}
    assert (
        len(days) == fact_df.filter("dia BETWEEN '2025-10-01' AND '2025-10-31'").count()
    )


def test_sales_fact_with_join_fanout_is_not_published(spark, export, out):
    folder = export(
        productos=[{"id": 1}] * 2, orden_detalles=[{"id": 1, "producto_id": 1}]
    )
    with pytest.raises(ControlError):
        layouts.build_sales_fact(spark, folder, out)
    assert Store(spark, out).version == 0


@pytest.mark.parametrize(
    "run, module, report, column",
    [
        (
            report_runs.sales_report_run,
            products,
            "top_products_by_revenue",
            "total_ventas",
        ),
        (
            report_runs.sales_report_run,
            customers,
            "frequent_customers",
            "ordenes_count",
        ),
        (report_runs.sales_report_run, customers, "inactive_customers", None),
        (
            report_runs.spend_report_run,
            categories,
            "top_categories_by_revenue",
            "categoria_id",
        ),
        (report_runs.spend_report_run, customers, "big_spenders", None),
        (report_runs.spend_report_run, customers, "inactive_customers", "usuario_id"),
    ],
)
def test_report_that_fails_reconciliation_is_not_published(
    spark, folders, out, monkeypatch, run, module, report, column
):
    """Corrupt the report by adding 1 to a column or dropping the first row."""
    original_report = getattr(module, report)

    def build_corrupted_report(*args):
        df = original_report(*args)
        return df.withColumn(column, df[column] + 1) if column else df.offset(1)

    monkeypatch.setattr(module, report, build_corrupted_report)
    with pytest.raises(ControlError, match=report):
        run(spark, folders["sample"], out, TODAY)
    assert Store(spark, out).version == 0


def test_audit_publishes_overviews_without_password_hashes(spark, source, out):
    report_runs.dataset_audit_run(spark, source, out)
    store = Store(spark, out)
    overviews = set(store.names()) - {report_runs.FINDINGS}
    assert len(overviews) == 8
    for name in overviews:
        output_table = pq.read_table(*store.folders(name))
        assert_matches_sql(output_table, equivalent_sql(QUERIES[name]), source)
        assert "password_hash" not in output_table.column_names
