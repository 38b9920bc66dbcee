"""Entry points that run each job with standard parameters; see `shoptally.standard`.

Each run publishes to a new directory under `spark.checkpoint.dir` and returns the job's result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.dates import days_before
from shoptally.model import CUSTOMERS, LINES, ORDERS, PRODUCTS
from shoptally.plans import (
    exchange,
    layouts,
    learning,
    loads,
    purges,
    report_runs,
    scripts,
    updates,
    upkeep,
)
from shoptally.scratch import new_scratch_path
from shoptally.standard import NOW, TODAY


def constraint_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows and batches that fail validation, by table and rule."""
    return loads.constraint_scorecard(spark, data_dir, new_scratch_path(spark))


def reset_and_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the five tables from the insert batches and return load counts."""
    return loads.reset_and_seed(spark, data_dir, new_scratch_path(spark), NOW)


def reload_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the five tables from the export, quarantining orphans; returns control totals."""
    return loads.reload_from_export(spark, data_dir, new_scratch_path(spark))


def append_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all insert batches to the stored tables; one row per batch."""
    ledger_df = loads.append_all_batches(spark, data_dir, new_scratch_path(spark), NOW)
    return ledger_df.select("tabla", "lote_id", "filas", "aceptado", "min_id")


def append_user_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid customer batches; one row per new customer."""
    return loads.append_table_batches(
        spark, data_dir, new_scratch_path(spark), CUSTOMERS, NOW
    )


def append_product_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid product batches; one row per new product."""
    return loads.append_table_batches(
        spark, data_dir, new_scratch_path(spark), PRODUCTS, NOW
    )


def append_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid order batches; one row per new order."""
    return loads.append_table_batches(
        spark, data_dir, new_scratch_path(spark), ORDERS, NOW
    )


def append_line_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid order line batches; one row per new line."""
    return loads.append_table_batches(
        spark, data_dir, new_scratch_path(spark), LINES, NOW
    )


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested orders and their lines; one row per requested id."""
    return purges.delete_orders_cascade(spark, data_dir, new_scratch_path(spark))


def delete_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested categories, customers and products that no foreign key references."""
    return purges.delete_restricted(spark, data_dir, new_scratch_path(spark))


def apply_delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests, child tables first; one row per table."""
    return purges.apply_delete_requests(spark, data_dir, new_scratch_path(spark))


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the orders table; one row per order."""
    return updates.merge_order_changes(spark, data_dir, new_scratch_path(spark))


def upsert_price_and_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the supplier's product list into the catalog by SKU; one row per product."""
    catalog_df = updates.upsert_price_and_stock(
        spark, data_dir, new_scratch_path(spark), NOW
    )
    return catalog_df.select(
        "id", "codigo", "nombre", "precio", "stock", "categoria_id", "accion"
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the intervals that each order spent in each status from the change feed."""
    return updates.order_status_history(spark, data_dir, new_scratch_path(spark))


def refresh_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales summary by day and status, then refresh it from the change feed."""
    return updates.refresh_daily_sales(spark, data_dir, new_scratch_path(spark))


def write_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders and products in a layout optimized for status, customer and category lookups."""
    return layouts.write_lookup_layout(spark, data_dir, new_scratch_path(spark))


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table of lines with their order, customer, product and category."""
    return layouts.build_sales_fact(spark, data_dir, new_scratch_path(spark))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and month from stored, mergeable sketches."""
    return layouts.approx_distinct_buyers(spark, data_dir, new_scratch_path(spark))


def text_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables to CSV, then read back and return the products."""
    csv_dir = new_scratch_path(spark)
    exchange.export_csv(spark, data_dir, csv_dir)
    return exchange.open_csv(spark, csv_dir).products


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish top products, frequent and inactive customers; returns control totals."""
    return report_runs.sales_report_run(spark, data_dir, new_scratch_path(spark), TODAY)


def spend_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish top categories, big spenders and inactive customers; returns control totals."""
    return report_runs.spend_report_run(spark, data_dir, new_scratch_path(spark), TODAY)


def dataset_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dataset; returns table counts, orphans and edge-case values."""
    return report_runs.dataset_audit_run(spark, data_dir, new_scratch_path(spark))


def run_report_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled sales review SQL script; one row per statement."""
    return scripts.run_report_script(
        spark, data_dir, new_scratch_path(spark), as_of=TODAY
    )


def run_declared_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three bundled reports and their checks; one row per statement, with its metadata."""
    log_df = scripts.run_declared_reports(
        spark, data_dir, new_scratch_path(spark), as_of=TODAY
    )
    return log_df.select(
        "reporte", "paso", "titulo", "grain", "metrica", "filas", "valor"
    )


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by email; one row per remaining customer, with accounts and orders."""
    return upkeep.merge_duplicate_customers(spark, data_dir, new_scratch_path(spark))


def predict_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will place no order for 90 days, evaluated on the last 90 days."""
    cutoff = days_before(TODAY, 90)
    return learning.predict_inactivity(spark, data_dir, new_scratch_path(spark), cutoff)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return learning.segment_customers(spark, data_dir, new_scratch_path(spark), TODAY)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, evaluated on purchases from the last 90 days."""
    cutoff = days_before(TODAY, 90)
    return learning.recommend_products(spark, data_dir, new_scratch_path(spark), cutoff)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category, evaluated on the last four weeks."""
    start = days_before(TODAY, 28)
    return learning.forecast_category_demand(
        spark, data_dir, new_scratch_path(spark), start
    )


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for products that have none or were added since the start of last year."""
    trained_until = date(TODAY.year - 1, 1, 1)
    return learning.suggest_product_category(
        spark, data_dir, new_scratch_path(spark), trained_until
    )
