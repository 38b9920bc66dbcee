"""Standard report queries over a data directory; see `shoptally.standard`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptally.reports import categories, cohorts, customers, orders, products
from shoptally.sources.shop import Shop
from shoptally.standard import TODAY


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue, excluding cancelled orders."""
    return products.top_products_by_revenue(Shop.read(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units ordered, with their revenue."""
    return products.top_products_by_units(Shop.read(spark, data_dir))


def top_products_by_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by order line count."""
    return products.top_products_by_sales_count(Shop.read(spark, data_dir))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than 35 order lines."""
    return products.frequent_products(Shop.read(spark, data_dir))


def products_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no order lines."""
    return products.products_without_sales(Shop.read(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten products, sorted by category and product name."""
    return products.product_catalog(Shop.read(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's five best sellers, with their share of its revenue."""
    return products.top_products_per_category(Shop.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative revenue: the first 80%, the next 15% and the rest."""
    return products.product_abc_classes(Shop.read(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of stock cover per product, based on the last 90 days of sales."""
    return products.stock_cover(Shop.read(spark, data_dir), TODAY)


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven categories by revenue from paid, shipped or delivered orders."""
    return categories.top_categories_by_revenue(Shop.read(spark, data_dir))


def category_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, average list price and stock per category."""
    return categories.category_inventory(Shop.read(spark, data_dir))


def category_month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sales by category and month, with subtotals and a grand total."""
    return categories.category_month_subtotals(Shop.read(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's 2024 to 2025 sales change by volume, price and product range."""
    return categories.revenue_bridge(Shop.read(spark, data_dir), TODAY.year - 1)


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least three non-cancelled orders."""
    return customers.frequent_customers(Shop.read(spark, data_dir))


def big_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who spent more than 500 on non-cancelled orders."""
    return customers.big_spenders(Shop.read(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by total order amount."""
    return customers.top_customers_by_spend(Shop.read(spark, data_dir))


def top_customers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by order count."""
    return customers.top_customers_by_order_count(Shop.read(spark, data_dir))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have never placed an order."""
    return customers.customers_without_orders(Shop.read(spark, data_dir))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders in the last 60 days, and those with none in the last 90."""
    return customers.inactive_customers_by_period(Shop.read(spark, data_dir), TODAY)


def inactive_customers_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders in the last 90 days."""
    return customers.inactive_customers(Shop.read(spark, data_dir), TODAY, days=90)


def inactive_customers_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders in the last 60 days."""
    return customers.inactive_customers(Shop.read(spark, data_dir), TODAY, days=60)


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers whose total order amount exceeds the average across all buyers."""
    return customers.customers_above_average(Shop.read(spark, data_dir))


def qualifying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers with at least two orders or a total above 200 in the previous calendar year."""
    since = date(TODAY.year - 1, 1, 1)
    until = date(TODAY.year, 1, 1)
    return customers.qualifying_customers(
        Shop.read(spark, data_dir), since=since, until=until
    )


def customer_rfm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), scored from 1 to 5."""
    return customers.customer_rfm_profile(Shop.read(spark, data_dir), TODAY)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer, line count and units."""
    return orders.order_summary(Shop.read(spark, data_dir))


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total amount and average order value per status."""
    return orders.sales_by_status(Shop.read(spark, data_dir))


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total and average amount by customer, by day and by both."""
    return orders.order_metrics(Shop.read(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with seven-day and month-to-date totals and weekly change."""
    return orders.daily_sales_trend(Shop.read(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and elapsed hours of each order status transition."""
    return orders.status_transitions(Shop.read(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by signup month."""
    return cohorts.signup_cohorts(Shop.read(spark, data_dir))


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the month of their first order."""
    return cohorts.first_purchase_cohorts(Shop.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each first-purchase cohort that orders again in each later month."""
    return cohorts.cohort_retention(Shop.read(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active, inactive, churned and reactivated customers at the last 36 month starts."""
    return cohorts.monthly_churn(Shop.read(spark, data_dir), TODAY)
