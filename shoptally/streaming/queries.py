"""Standard queries for the streaming jobs; see `shoptally.standard`.

Each streams all available files into a new directory under `spark.checkpoint.dir`, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.scratch import new_scratch_path
from shoptally.standard import NOW
from shoptally.streaming.alerts import OrderMismatches, UnpaidOrders
from shoptally.streaming.ingest import IngestOrders
from shoptally.streaming.sales import DailySales, SalesByStatus, TopProducts


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each incoming order, returning one row per input row."""
    return IngestOrders(spark, data_dir, new_scratch_path(spark), now=NOW).catch_up()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total and mean amount per day from the order stream."""
    return DailySales(spark, data_dir, new_scratch_path(spark)).catch_up()


def stream_sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total and mean amount by current status from the change feed."""
    return SalesByStatus(spark, data_dir, new_scratch_path(spark)).catch_up()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's five best-selling products from the order line stream."""
    return TopProducts(spark, data_dir, new_scratch_path(spark)).catch_up()


def stream_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and order line streams and return mismatched orders."""
    return OrderMismatches(spark, data_dir, new_scratch_path(spark)).catch_up()


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the change feed that stayed unpaid for more than 24 hours."""
    return UnpaidOrders(spark, data_dir, new_scratch_path(spark)).catch_up()
