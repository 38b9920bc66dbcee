"""Standard control and audit queries over a data directory; see `shoptally.standard`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.evidence import anomalies, audits, controls, reconciliation
from shoptally.operators.inspection import preview
from shoptally.reports.customers import big_spenders
from shoptally.sources.shop import Shop
from shoptally.standard import TODAY


def verify_top_products_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the top-products report."""
    return controls.verify_top_products_count(Shop.read(spark, data_dir))


def verify_top_product_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top product's reported revenue with the total recomputed from its order lines."""
    return controls.verify_top_product_total(Shop.read(spark, data_dir))


def drill_down_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines for each row of the top-products report."""
    return controls.drill_down_top_products(Shop.read(spark, data_dir))


def verify_top_categories_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected number of top categories over all order lines, at most seven."""
    return controls.verify_top_categories_count(Shop.read(spark, data_dir))


def verify_top_category_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top category's revenue over all order lines with a recomputed total."""
    return controls.verify_top_category_total(Shop.read(spark, data_dir))


def verify_frequent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the frequent-customers report."""
    return controls.verify_frequent_count(Shop.read(spark, data_dir))


def verify_frequent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid orders of the top customer in the frequent-customers report."""
    return controls.verify_frequent_orders(Shop.read(spark, data_dir))


def verify_big_spenders_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the big-spenders report."""
    return controls.verify_big_spenders_count(Shop.read(spark, data_dir))


def verify_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid order totals per customer, to compare with the reports."""
    return controls.verify_customer_spend(Shop.read(spark, data_dir))


def verify_inactive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the 90-day inactive-customers report."""
    return controls.verify_inactive_count(Shop.read(spark, data_dir), TODAY)


def verify_inactive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the orders of every customer in the 90-day inactive-customers report."""
    return controls.verify_inactive_history(Shop.read(spark, data_dir), TODAY)


def verify_inactive_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the first customer reported as inactive for 60 days has no recent orders."""
    return controls.verify_inactive_verdict(Shop.read(spark, data_dir), TODAY)


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the big-spenders report."""
    return preview(
        big_spenders(Shop.read(spark, data_dir)), [F.desc("gasto_historico"), "id"]
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's stored total with the sum of its lines."""
    return reconciliation.reconcile_order_totals(Shop.read(spark, data_dir))


def reconcile_sales_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category under each definition of "sales" used by the reports."""
    return reconciliation.reconcile_sales_definitions(Shop.read(spark, data_dir))


def verify_report_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the uniqueness of six keys commonly assumed to be unique."""
    return reconciliation.verify_report_grain(Shop.read(spark, data_dir))


def verify_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates parent row counts in each one-to-many relationship."""
    return reconciliation.verify_join_fanout(Shop.read(spark, data_dir))


def sample_orders_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 100 orders per status, with their line sums."""
    return reconciliation.sample_orders_for_audit(Shop.read(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table."""
    return audits.table_counts(Shop.read(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no matching customer."""
    return audits.orphan_orders(Shop.read(spark, data_dir))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with no matching category."""
    return audits.orphan_products(Shop.read(spark, data_dir))


def zero_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-price products."""
    return audits.zero_price_products(Shop.read(spark, data_dir))


def out_of_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-stock products."""
    return audits.out_of_stock_products(Shop.read(spark, data_dir))


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five customers, excluding the password hash."""
    return audits.sample_customers(Shop.read(spark, data_dir))


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five products."""
    return audits.sample_products(Shop.read(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foreign key violation by row and column."""
    return audits.orphan_rows(Shop.read(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each column of the five tables."""
    return audits.profile_columns(Shop.read(spark, data_dir))


def stored_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constraint violations in the stored tables."""
    return anomalies.stored_rule_violations(Shop.read(spark, data_dir))


def lookalike_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names, emails and SKUs that differ only in case or leading/trailing spaces."""
    return anomalies.lookalike_keys(Shop.read(spark, data_dir))


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed at most five minutes after one with the same customer and total."""
    return anomalies.repeated_orders(Shop.read(spark, data_dir))
