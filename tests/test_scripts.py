"""Test SQL script parsing and execution."""

from decimal import Decimal

import pytest

from shoptally import Shop, Store
from shoptally.plans.scripts import run_declared_reports, run_report_script
from shoptally.sources.sql_files import split_script
from shoptally.standard import TODAY, equivalent_sql
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.standard_runs import QUERIES

# Statements 2 to 5 are intentionally invalid examples written for this test. Statement 6 is
# standard SQL that Spark rejects, as documented in the README.
SCRIPT = r"""
\echo 'a client command; it is skipped'
/* A comment; with a quote ' in it. */
SELECT count(*), count(*) FROM ordenes; -- two columns of one name
SELECT status FROM ordenes WHERE total > 1, GROUP BY status;
SELECT nothing FROM ordenes;
SELECT total / (id - id) FROM ordenes;
INSERT OVERWRITE ordenes SELECT * FROM ordenes LIMIT 0;
SELECT status FROM ordenes GROUP BY status HAVING count(DISTINCT usuario_id) > 1
ORDER BY sum(total) DESC LIMIT 2;
SELECT 'it''s; a \n' AS "two ""words"" here", round(1.005::numeric, 2) AS cents,
       CURRENT_DATE - INTERVAL '90 days' AS since
"""


def test_script_continues_after_each_error_type(spark, export, contents, tmp_path, out):
    orders = contents("awkward")["ordenes"]
    data_dir = export(ordenes=orders)
    script_path = tmp_path / "reports.sql"
    script_path.write_text(SCRIPT)
    log_df = run_report_script(spark, data_dir, out, str(script_path), TODAY).orderBy(
        "numero"
    )

    assert collect_tuples(log_df, "correcta", "filas") == [
        (True, 1),
        *[(False, None)] * 5,
        (True, 1),
    ]
    errors = " ".join(
        error for (error,) in collect_tuples(log_df.filter("NOT correcta"), "error")
    )
    assert all(
        error_class in errors
        for error_class in ("SYNTAX_ERROR", "UNRESOLVED_COLUMN", "DIVIDE_BY_ZERO")
    )
    store = Store(spark, out)
    assert store.names() == ["resultado_001", "resultado_007", "sentencias"]
    assert collect_tuples(store.read("resultado_001")) == [(len(orders), len(orders))]
    last_result = store.read("resultado_007").first().asDict()
    assert last_result['two "words" here'] == r"it's; a \n"
    assert (last_result["cents"], str(last_result["since"])) == (
        Decimal("1.01"),
        "2025-10-23",
    )
    assert Shop.read(spark, data_dir).orders.count() == len(orders)


@pytest.mark.parametrize(
    "text, statements",
    [
        ("", []),
        ("-- only a comment\n;;", []),
        ("SELECT 1;SELECT `a;b`", ["SELECT 1", "SELECT `a;b`"]),
        ("SELECT '--', '/*'; SELECT/**/2", ["SELECT '--', '/*'", "SELECT 2"]),
        ("/* a /* nested; */ it's */ SELECT 1; /* open", ["SELECT 1", "/* open"]),
        (
            "SELECT CAST(x AS NUMERIC) AS numeric",
            ["SELECT CAST(x AS NUMERIC(38,12)) AS numeric"],
        ),
        (
            "SELECT x::numeric(5,1), my_current_date",
            ["SELECT x::numeric(5,1), my_current_date"],
        ),
    ],
)
def test_splits_script_into_statements(text, statements):
    assert [statement.sql for statement in split_script(text, TODAY)] == statements


# One statement per common reporting pattern whose behavior tends to vary across SQL engines.
COMMON_SQL = [
    "SELECT status FROM ordenes GROUP BY status HAVING count(DISTINCT usuario_id) > 1",
    "SELECT status FROM ordenes GROUP BY status ORDER BY sum(total) DESC LIMIT 2",
    """SELECT status, count(id) AS n FROM ordenes GROUP BY status HAVING count(id) > 1
       ORDER BY count(id) DESC LIMIT 2""",
    "SELECT activo, round(avg(precio)::numeric, 2)::decimal(10,2) AS m FROM productos GROUP BY 1",
    """SELECT c.id, (SELECT count(*) FROM productos p WHERE categoria_id = c.id AND stock = 0) AS n
       FROM categorias c""",
    """SELECT id FROM categorias c
       WHERE NOT EXISTS (SELECT 1 FROM productos p WHERE p.categoria_id = c.id)""",
    """WITH dormant AS (
           SELECT c.id FROM categorias c
           LEFT JOIN productos p
               ON p.categoria_id = c.id AND p.created_at >= CURRENT_DATE - INTERVAL '200 days'
           WHERE p.id IS NULL)
       SELECT CASE WHEN count(*) = 0 THEN 'ninguna' ELSE 'hay más' END AS verdict, count(*) AS n
       FROM dormant""",
    """SELECT 'stock' AS what, max(stock) AS most FROM productos
       UNION ALL SELECT 'units', max(cantidad) FROM orden_detalles ORDER BY what""",
]


def test_common_sql_results_match_duckdb(spark, folders, tmp_path, out):
    script_path = tmp_path / "common.sql"
    script_path.write_text(";\n".join(COMMON_SQL), encoding="utf-8-sig")
    run_report_script(spark, folders["sample"], out, str(script_path), TODAY)
    for statement_number, sql in enumerate(COMMON_SQL, 1):
        result = Store(spark, out).read(f"resultado_00{statement_number}").toArrow()
        assert result.num_rows > 0
        fixed_date_sql = sql.replace("CURRENT_DATE", f"DATE '{TODAY}'")
        assert_matches_sql(result, fixed_date_sql, folders["sample"])


def test_rerun_with_shorter_script_drops_stale_results(spark, export, tmp_path):
    data_dir = export()
    script_path = tmp_path / "short.sql"
    for sql in ("SELECT 1 AS n; SELECT 2 AS n", "SELECT count(*) AS n FROM ordenes"):
        script_path.write_text(sql)
        run_report_script(spark, data_dir, data_dir, str(script_path))
    assert Store(spark, data_dir).names() == ["resultado_001", "sentencias"]


def test_bundled_review_script_reconciles_with_control_totals(spark, folders, out):
    log_df = run_report_script(spark, folders["sample"], out, as_of=TODAY)
    assert log_df.filter("correcta AND filas > 0").count() == 6
    results = {n: Store(spark, out).read(f"resultado_00{n}") for n in range(1, 7)}
    assert collect_tuples(
        results[1].selectExpr("sum(ordenes)", "sum(monto)")
    ) == collect_tuples(results[2])
    assert results[3].count() <= results[4].first().agotados
    assert collect_tuples(results[5].selectExpr("sum(adeudado)")) == collect_tuples(
        results[6]
    )


def test_missing_comma_between_string_literals_fails_statement(
    spark, export, tmp_path, out
):
    sql = "-- Grain: all orders\nSELECT count(*) FROM ordenes WHERE status IN ('a', 'b' /**/ 'c')"
    (tmp_path / "slip.sql").write_text(sql)
    [entry] = run_report_script(
        spark, export(), out, str(tmp_path / "slip.sql")
    ).collect()
    assert not entry.correcta and "comma" in entry.error and entry.sentencia == sql


ANNOTATED_SCRIPT = """
/* Every report declares its grain: that is the rule.
   - Each has a VERIFY. */
-- reporte 7:  First (draft)
-- GRAIN [one row is]: An order
-- Métricas: COUNT(id); SUM(total)
SELECT 4 AS n;
-- Verify the count
SELECT nothing;
SELECT 1.5 AS n;
/* REPORTE 8: Second
 * metrica(s): none */
SELECT id FROM range(2)
"""


def test_declared_reports_propagate_annotations_and_flag_missing_ones(
    spark, export, tmp_path, out
):
    (tmp_path / "mine.sql").write_text(ANNOTATED_SCRIPT, encoding="utf-8")
    log_df = run_declared_reports(
        spark, export(), out, str(tmp_path / "mine.sql")
    ).orderBy("numero")
    first_report_metadata = ("First (draft)", "An order", "COUNT(id); SUM(total)", None)
    columns = (
        "reporte",
        "paso",
        "titulo",
        "grain",
        "metrica",
        "faltan",
        "filas",
        "valor",
    )
    assert collect_tuples(log_df, *columns) == [
        (7, 0, *first_report_metadata, 1, 4),
        (7, 1, *first_report_metadata, None, None),
        (7, 2, *first_report_metadata, 1, None),
        (8, 0, "Second", None, "none", "grain, control", 2, None),
    ]
    assert Store(spark, out).notes["resultado_003"]["grain"] == "An order"


def test_bundled_declared_reports_match_standard_queries(spark, folders, out):
    log_rows = (
        run_declared_reports(spark, folders["sample"], out).orderBy("numero").collect()
    )
    store = Store(spark, out)
    assert [(row.reporte, row.paso) for row in log_rows] == [
        (n, s) for n in (1, 2, 3) for s in range(3)
    ]
    for query_entry, count_entry, sample_entry in zip(
        log_rows[::3], log_rows[1::3], log_rows[2::3]
    ):
        report_df = store.read(query_entry.resultado)
        unordered_sql = f"FROM ({equivalent_sql(QUERIES[query_entry.titulo])})".replace(
            "\nORDER", " ORDER"
        )
        assert_matches_sql(report_df.toArrow(), unordered_sql, folders["sample"])
        assert (count_entry.valor, sample_entry.filas, query_entry.faltan) == (
            query_entry.filas,
            5,
            None,
        )
        assert store.read(sample_entry.resultado).exceptAll(report_df).isEmpty()
