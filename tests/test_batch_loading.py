"""Tests for batch inserts against a sequential reference loader."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from shoptally import Shop, Store
from shoptally.model import CATEGORIES, CUSTOMERS, LINES, ORDERS, TABLES
from shoptally.plans import loads
from shoptally.standard import NOW
from tests.support.compare import to_multiset, collect_dicts, collect_tuples
from tests.support.one_by_one import LOAD_TABLES, SequentialLoader
from tests.support.tables import build_load_rows

APPEND_QUERY_TABLES = {
    "append_user_batches": "usuarios",
    "append_product_batches": "productos",
    "append_order_batches": "ordenes",
    "append_line_batches": "orden_detalles",
}
CHECK_QUERY_CONSTRAINTS = {
    "check_not_null": "no_nulo",
    "check_primary_key": "clave_primaria",
    "check_unique": "unico",
    "check_ranges": "rango",
    "check_status_domain": "dominio",
    "check_foreign_keys": "referencia",
    "check_lengths": "longitud",
    "check_numeric_fit": "desborde",
}


def make_name_rows(*names):
    return [{"nombre": name} for name in names]


def assert_tables_match_model(spark, data_dir, model):
    shop = Shop.read(spark, data_dir)
    for table in TABLES:
        assert shop[table].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        assert to_multiset(collect_dicts(shop[table])) == to_multiset(
            model.tables[table.name]
        )


@pytest.mark.parametrize("query", APPEND_QUERY_TABLES)
def test_single_table_append_matches_model(standard, contents, query, data_set):
    data = contents(data_set)
    table = APPEND_QUERY_TABLES[query]
    expected = (
        SequentialLoader(data, NOW).load(table, data[LOAD_TABLES[table]]).added[table]
    )
    redacted = [
        {name: row[name] for name in row if name != "password_hash"} for row in expected
    ]
    assert to_multiset(standard.rows(query, data_set)) == to_multiset(redacted)
    assert expected or data_set == "empty"


@pytest.mark.parametrize("query", ["append_all_batches"])
def test_append_all_ledger_matches_model(standard, contents, query, data_set):
    data = contents(data_set)
    assert to_multiset(standard.rows(query, data_set)) == to_multiset(
        SequentialLoader(data, NOW).load_all(data).ledger
    )


@pytest.mark.parametrize("query", ["reset_and_seed"])
def test_reset_and_seed_counts_match_model(standard, contents, query, data_set):
    model = SequentialLoader({}, NOW).load_all(contents(data_set))
    accepted_flags = defaultdict(list)
    for entry in model.ledger:
        accepted_flags[entry["tabla"]].append(entry["aceptado"])
    assert to_multiset(standard.rows(query, data_set)) == to_multiset(
        {
            "tabla": table,
            "registros": len(rows),
            "lotes_aceptados": accepted_flags[table].count(True),
            "lotes_rechazados": accepted_flags[table].count(False),
            "max_id": max((row["id"] for row in rows), default=None),
        }
        for table, rows in model.tables.items()
    )


@pytest.mark.parametrize("query", ["constraint_scorecard"])
def test_scorecard_aggregates_individual_checks(standard, contents, query, data_set):
    data = contents(data_set)
    violations = {
        (row.get("tabla", "ordenes"), constraint, row["fila_id"])
        for check, constraint in CHECK_QUERY_CONSTRAINTS.items()
        for row in standard.rows(check, data_set)
    }
    duplicates = standard.rows("check_unique_composite", data_set)
    duplicate_keys = {(row["orden_id"], row["producto_id"]) for row in duplicates}
    for row in data["carga_detalles"]:
        omitted = set(row["omitidas"] or [])
        if "subtotal" not in omitted:
            violations.add(("orden_detalles", "calculada", row["fila_id"]))
        has_composite_key = omitted.isdisjoint({"orden_id", "producto_id"})
        if (
            has_composite_key
            and (row["orden_id"], row["producto_id"]) in duplicate_keys
        ):
            violations.add(("orden_detalles", "unico", row["fila_id"]))

    batch_by_row = {
        (t, row["fila_id"]): row["lote_id"]
        for t in LOAD_TABLES
        for row in data[LOAD_TABLES[t]]
    }
    invalid_rows = defaultdict(dict)
    for table, constraint, row in violations:
        invalid_rows[table, constraint][row] = invalid_rows[table, "cualquiera"][
            row
        ] = batch_by_row[table, row]
    assert to_multiset(standard.rows(query, data_set)) == to_multiset(
        {
            "tabla": table,
            "regla": constraint,
            "filas": len(rows),
            "lotes": len(set(rows.values())),
        }
        for (table, constraint), rows in invalid_rows.items()
    )


def test_reset_and_seed_overwrites_existing_data(spark, folders, contents, out):
    loads.reload_from_export(spark, folders["awkward"], out)
    loads.reset_and_seed(spark, folders["sample"], out, NOW)
    assert Store(spark, out).names() == sorted([*LOAD_TABLES, loads.LEDGER])
    assert_tables_match_model(
        spark, out, SequentialLoader({}, NOW).load_all(contents("sample"))
    )


def test_append_resumes_after_failure(spark, folders, contents, out, monkeypatch):
    original_append = Store.append

    def fail_on_lines(store, name, rows):
        if name == LINES.name:
            raise ConnectionError("stopped")
        return original_append(store, name, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "append", fail_on_lines)
        loads.append_all_batches(spark, folders["awkward"], out, NOW)
    loaded_tables = set(collect_tuples(Store(spark, out).read(loads.LEDGER), "tabla"))
    assert (ORDERS.name,) in loaded_tables and (LINES.name,) not in loaded_tables

    ledger_df = loads.append_all_batches(spark, folders["awkward"], out, NOW)
    model = SequentialLoader(contents("awkward"), NOW).load_all(contents("awkward"))
    assert_tables_match_model(spark, out, model)
    assert ledger_df.count() == len(model.ledger)
    assert ledger_df.filter("aceptado = (regla IS NOT NULL)").isEmpty()


def test_rejected_batch_records_reason_and_does_not_block_later_batches(
    spark, export, out
):
    batches = build_load_rows(
        CATEGORIES,
        make_name_rows("a", None),
        make_name_rows("a", "b"),
        make_name_rows("c", "b"),
        make_name_rows("c"),
        make_name_rows("d", "d"),
        make_name_rows("stored"),
        [{"id": 90, "nombre": "b"}],
        [{"id": 40, "nombre": "e"}],
        [{"id": 40, "nombre": "f"}],
    )
    data_dir = export(
        categorias=[{"id": 9, "nombre": "stored"}], carga_categorias=batches
    )
    inserted_df = loads.append_table_batches(spark, data_dir, out, CATEGORIES, NOW)
    assert sorted(collect_tuples(inserted_df, "id", "nombre")) == [
        (40, "e"),
        (41, "a"),
        (42, "b"),
        (43, "c"),
    ]
    rejected_df = Store(spark, out).read(loads.LEDGER).filter("NOT aceptado")
    assert sorted(
        collect_tuples(rejected_df, "lote_id", "fila_id", "regla", "columna")
    ) == [
        (1, 2, "no_nulo", "nombre"),
        (3, 6, "unico", "nombre"),
        (5, 8, "unico", "nombre"),
        (6, 10, "unico", "nombre"),
        (7, 11, "unico", "nombre"),
        (9, 13, "clave_primaria", "id"),
    ]


def test_omitted_column_uses_default_and_explicit_null_is_preserved(spark, export, out):
    # Synthetic test accounts.
    account = {"nombre": "é" * 100 + "  ", "password_hash": "none"}
    accounts = [
        {**account, "email": "a@x.test"},
        {**account, "email": "A@x.test", "activo": None},
    ]
    data_dir = export(carga_usuarios=build_load_rows(CUSTOMERS, accounts))
    now = datetime(2025, 3, 9, 2, 30)
    inserted_df = loads.append_table_batches(spark, data_dir, out, CUSTOMERS, now)
    assert sorted(
        collect_tuples(inserted_df, "id", "nombre", "activo", "created_at")
    ) == [
        (1, "é" * 100, True, now),
        (2, "é" * 100, None, now),
    ]


def test_subtotal_overflow_rejects_batch(spark, export, out):
    line = {"orden_id": 1, "producto_id": 1, "precio_unitario": Decimal("99999999.99")}
    batches = build_load_rows(
        LINES, [{**line, "cantidad": 1000}], [{**line, "cantidad": 100}]
    )
    data_dir = export(
        ordenes=[{"id": 1}], productos=[{"id": 1}], carga_detalles=batches
    )
    inserted_df = loads.append_table_batches(spark, data_dir, out, LINES, NOW)
    assert collect_tuples(inserted_df, "fila_id", "subtotal") == [
        (2, Decimal("9999999999.00"))
    ]
