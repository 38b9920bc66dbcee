"""The standard estimates and basket analyses over a data folder; see `shoptally.standard`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptally.insights import baskets, estimates
from shoptally.sources.shop import Shop


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, by status and month."""
    return estimates.approx_order_percentiles(Shop.read(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top five products by line count, without counting every product."""
    return estimates.approx_top_products(Shop.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(Shop.read(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph."""
    return baskets.product_families(Shop.read(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each product in the co-purchase graph."""
    return baskets.product_centrality(Shop.read(spark, data_dir))
