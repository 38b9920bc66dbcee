"""Standard checks and load steps for a data directory; see `shoptally.standard`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.loading import checks, prepare
from shoptally.model import AMOUNT, LINES, ORDERS, PRODUCTS
from shoptally.sources.shop import Shop
from shoptally.standard import NOW


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products table with its declared schema."""
    return Shop.read(spark, data_dir)[PRODUCTS]


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted columns of incoming orders with defaults, preserving explicit nulls."""
    incoming = Shop.read(spark, data_dir)[ORDERS.load]
    return prepare.apply_defaults(incoming, ORDERS, NOW).drop("omitidas")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming order's id, generating sequential ids for all orders without one."""
    shop = Shop.read(spark, data_dir)
    incoming = prepare.apply_defaults(shop[ORDERS.load], ORDERS).select(
        "fila_id", "lote_id", "id"
    )
    return prepare.assign_ids(incoming, ["lote_id", "fila_id"], shop.orders)


def derive_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each incoming order line's subtotal, or null on null inputs or overflow."""
    lines = prepare.prepare(Shop.read(spark, data_dir)[LINES.load], LINES, NOW)
    return lines.selectExpr(
        "fila_id", "lote_id", f"try_cast(subtotal AS {AMOUNT}) AS subtotal"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming nulls in required columns."""
    return checks.check_not_null(Shop.read(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows whose explicit id is null, already stored or duplicated."""
    return checks.check_primary_key(Shop.read(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming category names, emails and SKUs that are already stored or duplicated."""
    return checks.check_unique(Shop.read(spark, data_dir))


def check_unique_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (order, product) keys that incoming order lines would duplicate."""
    return checks.check_unique_composite(Shop.read(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming negative prices, stock and totals, and quantities below 1."""
    return checks.check_ranges(Shop.read(spark, data_dir))


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming orders whose status is not one of the five allowed values."""
    return checks.check_status_domain(Shop.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming foreign keys with no matching parent in the stored or incoming rows."""
    return checks.check_foreign_keys(Shop.read(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming strings over their column's length limit."""
    return checks.check_lengths(Shop.read(spark, data_dir))


def check_numeric_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming numbers, including computed subtotals, that overflow their declared types."""
    return checks.check_numeric_fit(Shop.read(spark, data_dir))
