"""Jobs that publish a set of reports together with their reconciliation results.

Each report is computed twice: by its own code, and independently from the base tables (`recounts`).
Each result is reduced to a checksum: the row count and a hash of every row's key and metrics.
Nothing is published unless all checksums match. Control totals come from the recomputed results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.evidence import audits, controls, recounts
from shoptally.model import AMOUNT_SUM, CANCELLED, PAID_STATUSES
from shoptally.operators.inspection import preview
from shoptally.plans.job import ControlError, open_input_and_output
from shoptally.reports import categories, customers, orders, products
from shoptally.scratch import save_with_metrics
from shoptally.session import run_concurrently, create_local_df
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

SALES_CONTROLS = "controles_ventas"
SPEND_CONTROLS = "controles_gasto"
FINDINGS = "hallazgos"

_SALES_CONTROL_TYPES = {
    "filas_top": "bigint",
    "producto_id": "bigint",
    "total_ventas": AMOUNT_SUM,
    "recompute_total": AMOUNT_SUM,
    "filas_frecuentes": "bigint",
    "frecuente_id": "bigint",
    "ordenes_count": "bigint",
    "filas_inactivos": "bigint",
    "inactivo_id": "bigint",
    "ordenes_en_90_dias": "bigint",
    "ordenes_total": "bigint",
}
_SPEND_CONTROL_TYPES = {
    "filas_top": "bigint",
    "categoria_id": "bigint",
    "total_ventas": AMOUNT_SUM,
    "recompute_total": AMOUNT_SUM,
    "cantidad_big_spenders": "bigint",
    "suma_tabla_ordenes": AMOUNT_SUM,
    "filas_inactivos": "bigint",
    "usuario_id_verificado": "bigint",
    "ordenes_encontradas_ultimos_60_dias": "bigint",
    "validacion": "string",
}

_OVERVIEW_REPORTS = (
    products.product_catalog,
    orders.order_summary,
    categories.category_inventory,
    orders.sales_by_status,
    products.top_products_by_units,
    customers.top_customers_by_spend,
    audits.sample_customers,
    audits.sample_products,
)


@dataclass(frozen=True)
class Report:
    """A report and the metadata needed to audit it.

    `grain` describes what one row represents, and `key` identifies that row. `figures` lists the
    metric columns; the first is the primary sort column.
    """

    name: str
    rows: DataFrame
    grain: str
    key: str
    metric: str
    figures: tuple[str, ...] = ()


def sales_report_run(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Publish top products, frequent customers and 90-day inactive customers with control totals.

    Returns the control totals as a single row.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    as_of = as_of or date.today()
    reports = [
        Report(
            "top_products_by_revenue",
            products.top_products_by_revenue(shop),
            grain="one of the five best-selling products",
            key="producto_id",
            metric="sum of line subtotals in orders that were not cancelled",
            figures=("total_ventas",),
        ),
        Report(
            "frequent_customers",
            customers.frequent_customers(shop),
            grain="a customer with at least three orders that were not cancelled",
            key="usuario_id",
            metric="number of those orders",
            figures=("ordenes_count",),
        ),
        _build_inactive_customers_report(shop, as_of, days=90),
    ]
    frequent_filter = _filter_clause_sql(recounts.is_frequent())
    inactive_filter = _filter_clause_sql(recounts.IS_INACTIVE)
    product_summary_df = recounts.best(recounts.product_revenue(shop), 5).selectExpr(
        f"{_checksum_sql(['id', 'revenue'])} AS top_products_by_revenue",
        "count(*) AS filas_top",
        "min_by(id, struct(-revenue, id)) AS producto_id",
        "max(revenue) AS recompute_total",
    )
    customer_summary_df = recounts.customer_activity(shop, as_of, days=90).selectExpr(
        f"{_checksum_sql(['id', 'standing'], frequent_filter)} AS frequent_customers",
        f"count(*) {frequent_filter} AS filas_frecuentes",
        f"min_by(id, struct(-standing, id)) {frequent_filter} AS frecuente_id",
        f"max(standing) {frequent_filter} AS ordenes_count",
        f"{_checksum_sql(['id'], inactive_filter)} AS inactive_customers_90d",
        f"count(*) {inactive_filter} AS filas_inactivos",
        f"min(id) {inactive_filter} AS inactivo_id",
        f"min_by(recent, id) {inactive_filter} AS ordenes_en_90_dias",
        f"min_by(orders, id) {inactive_filter} AS ordenes_total",
    )
    control_totals, max_values = _write_and_verify_reports(
        store, reports, [product_summary_df, customer_summary_df]
    )
    control_totals["total_ventas"] = max_values["top_products_by_revenue"]

    is_top_customer_order = (F.col("usuario_id") == control_totals["frecuente_id"]) & (
        F.col("status") != CANCELLED
    )
    top_customer_orders_df = (
        shop.orders.filter(is_top_customer_order)
        .withColumn(
            "ordenes_count", F.lit(control_totals["ordenes_count"]).cast("bigint")
        )
        .selectExpr(
            "usuario_id", "ordenes_count", "id AS orden_id", "status", "created_at"
        )
        .orderBy(F.asc_nulls_last("created_at"), "orden_id")
    )
    controls_df = _create_single_row_df(spark, control_totals, _SALES_CONTROL_TYPES)
    written_tables = store.replace_all(
        {
            SALES_CONTROLS: controls_df,
            "frequent_customer_orders": top_customer_orders_df,
        }
    )
    store.publish()
    return written_tables[SALES_CONTROLS]


def spend_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date | None = None,
    spot_check_customer: int = 5,
) -> DataFrame:
    """Publish top categories, big spenders and 60-day inactive customers with control totals.

    Returns the control totals as a single row. The category totals include unpaid lines, so they
    are an upper bound for the category report, which is also reconciled against the paid lines.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    as_of = as_of or date.today()
    reports = [
        Report(
            "top_categories_by_revenue",
            categories.top_categories_by_revenue(shop),
            grain="one of the seven best-selling categories",
            key="categoria_id",
            metric="sum of line subtotals in paid, shipped or delivered orders",
            figures=("total_ventas",),
        ),
        Report(
            "big_spenders",
            customers.big_spenders(shop),
            grain="a customer who has spent more than 500",
            key="id",
            metric="sum of the totals of orders that were not cancelled",
            figures=("gasto_historico", "ordenes_totales"),
        ),
        _build_inactive_customers_report(shop, as_of, days=60),
    ]
    spender_filter = _filter_clause_sql(recounts.is_big_spender())
    inactive_filter = _filter_clause_sql(recounts.IS_INACTIVE)
    validation_expr = f"if(recent = 0, '{controls.INACTIVE_CONFIRMED}', '{controls.INACTIVE_REFUTED}')"
    paid_summary_df = recounts.best(
        recounts.category_revenue(shop, PAID_STATUSES), 7
    ).selectExpr(f"{_checksum_sql(['id', 'revenue'])} AS top_categories_by_revenue")
    all_statuses_summary_df = recounts.best(
        recounts.category_revenue(shop, None), 7
    ).selectExpr(
        "count(*) AS filas_top",
        "min_by(id, struct(-revenue, id)) AS categoria_id",
        "max(revenue) AS recompute_total",
    )
    reported_revenue_df = categories.top_categories_by_revenue(
        shop, 1, None
    ).selectExpr("max(total_ventas) AS total_ventas")
    customer_summary_df = recounts.customer_activity(shop, as_of, days=60).selectExpr(
        f"{_checksum_sql(['id', 'spend', 'standing'], spender_filter)} AS big_spenders",
        f"count(*) {spender_filter} AS cantidad_big_spenders",
        f"max(spend) {_filter_clause_sql(f'id = {spot_check_customer}')} AS suma_tabla_ordenes",
        f"{_checksum_sql(['id'], inactive_filter)} AS inactive_customers_60d",
        f"count(*) {inactive_filter} AS filas_inactivos",
        f"min(id) {inactive_filter} AS usuario_id_verificado",
        f"min_by(recent, id) {inactive_filter} AS ordenes_encontradas_ultimos_60_dias",
        f"min_by({validation_expr}, id) {inactive_filter} AS validacion",
    )
    control_totals, _ = _write_and_verify_reports(
        store,
        reports,
        [
            paid_summary_df,
            all_statuses_summary_df,
            reported_revenue_df,
            customer_summary_df,
        ],
    )
    if control_totals["total_ventas"] != control_totals["recompute_total"]:
        raise ControlError("the best category's lines do not add up to its revenue")
    written_df = store.replace(
        SPEND_CONTROLS,
        _create_single_row_df(spark, control_totals, _SPEND_CONTROL_TYPES),
    )
    store.publish()
    return written_df


def dataset_audit_run(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Audit a dataset: publish counts and findings, six overview reports and two samples.

    Findings do not fail the run. They are returned in the columns `concepto` and `cantidad`.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    overviews = {report_fn.__name__: report_fn(shop) for report_fn in _OVERVIEW_REPORTS}
    written_tables = store.replace_all(
        {FINDINGS: audits.audit_findings(shop), **overviews}
    )
    store.publish()
    return written_tables[FINDINGS]


def _write_and_verify_reports(
    store: Store, reports: Sequence[Report], summary_dfs: Sequence[DataFrame]
) -> tuple[dict[str, Any], dict[str, Any]]:
    """Write the reports and their previews, and verify each report against its expected checksum.

    `summary_dfs` are single-row recomputed aggregates, with each checksum in a column named after
    its report. Returns their values, and the maximum of each written report's primary metric.
    Each report's grain and metric are recorded in the version's notes.
    """
    write_tasks = [partial(_write_report, store, report) for report in reports]
    results = run_concurrently(
        store.spark, [*write_tasks, *(df.first for df in summary_dfs)]
    )
    summary_rows = results[len(write_tasks) :]
    control_totals = {
        name: value for row in summary_rows for name, value in row.asDict().items()
    }
    for report, metrics in zip(reports, results):
        if metrics["seal"] != control_totals[report.name]:
            raise ControlError(
                f"{report.name} has {metrics['seal']}, but the base tables give {control_totals[report.name]}"
            )
        store.notes[report.name] = {
            "grain": report.grain,
            "key": report.key,
            "metric": report.metric,
            "rows": metrics["size"],
        }
    return control_totals, {
        report.name: metrics["leading"] for report, metrics in zip(reports, results)
    }


def _filter_clause_sql(condition: str) -> str:
    return f"FILTER (WHERE {condition})"


def _checksum_sql(columns: Sequence[str], filter_clause: str = "") -> str:
    """Build a SQL aggregate that computes a checksum of `columns`, independent of row order."""
    row_hash = f"xxhash64({', '.join(f'string({column})' for column in columns)})"
    return f"concat(count(*) {filter_clause}, ' rows of hash ', hex(coalesce(bit_xor({row_hash}) {filter_clause}, 0)))"


def _create_single_row_df(
    spark: SparkSession, values: dict[str, Any], types: dict[str, str]
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return create_local_df(spark, [tuple(values[name] for name in types)], schema)


def _build_inactive_customers_report(shop: Shop, as_of: date, days: int) -> Report:
    return Report(
        f"inactive_customers_{days}d",
        customers.inactive_customers(shop, as_of, days),
        grain=f"a customer with no order since {days} days before {as_of}",
        key="usuario_id",
        metric="none; this is a list",
    )


def _write_report(store: Store, report: Report) -> dict[str, Any]:
    sort_columns = report.figures[:1]
    written_df, metrics = save_with_metrics(
        partial(store.replace, report.name),
        report.rows,
        size="count(*)",
        seal=_checksum_sql([report.key, *report.figures]),
        leading=f"max({(*sort_columns, report.key)[0]})",
    )
    store.replace(
        f"{report.name}_preview",
        preview(written_df, [*map(F.desc, sort_columns), report.key]),
    )
    return metrics
