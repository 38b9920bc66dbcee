"""Jobs that write data in read-optimized layouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.evidence.audits import table_counts
from shoptally.functions.dates import month_of
from shoptally.insights import estimates
from shoptally.model import LINES, ORDERS, PRODUCTS, STATUSES, TABLES, Table
from shoptally.operators.joins import union_all
from shoptally.plans.job import ControlError, open_input_and_output
from shoptally.reports.orders import sales_fact
from shoptally.session import run_concurrently
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

SALES_FACT = "hechos_ventas"
BUYER_SKETCHES = "bocetos_compradores"

# Unknown statuses share one partition, since arbitrary text is not safe in a directory name.
_STATUS_PARTITION_COLUMN = "grupo_status"
_OTHER_STATUSES = "otros"


def write_lookup_layout(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write orders and products in a layout optimized for status, customer and category lookups.

    Orders are partitioned by status and sorted by customer; products are sorted by category.
    Parquet min/max statistics then enable data skipping. Each sort key ends with the id, so a
    skewed status, customer or category is spread across adjacent files. Returns the row count and
    id range for each lookup value, computed from the written files.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    partition_value = F.when(
        F.col("status").isin(*STATUSES), F.col("status")
    ).otherwise(_OTHER_STATUSES)
    sorted_orders_df = shop.orders.withColumn(
        _STATUS_PARTITION_COLUMN, partition_value
    ).orderBy(_STATUS_PARTITION_COLUMN, "status", "usuario_id", "id")
    orders_df, products_df = run_concurrently(
        spark,
        [
            partial(
                store.replace, ORDERS.name, sorted_orders_df, [_STATUS_PARTITION_COLUMN]
            ),
            partial(
                store.replace,
                PRODUCTS.name,
                shop.products.orderBy("categoria_id", "id"),
            ),
        ],
    )
    store.publish()
    return union_all(
        [
            _summarize_lookup_layout(orders_df, ORDERS.name, "status"),
            _summarize_lookup_layout(orders_df, ORDERS.name, "usuario_id"),
            _summarize_lookup_layout(products_df, PRODUCTS.name, "categoria_id"),
        ]
    )


def read_orders_by_status(
    spark: SparkSession, layout_dir: str, status: str
) -> DataFrame:
    """Read orders with the given status from a lookup layout, using partition pruning."""
    partition_value = status if status in STATUSES else _OTHER_STATUSES
    orders_df = (
        Store(spark, layout_dir)
        .read(ORDERS.name)
        .filter(F.col(_STATUS_PARTITION_COLUMN) == partition_value)
    )
    return orders_df.filter(F.col("status") == status).drop(_STATUS_PARTITION_COLUMN)


def write_bucketed_tables(
    spark: SparkSession, data_dir: str, database: str, buckets: int = 1024
) -> DataFrame:
    """Copy the five tables into an empty catalog database, bucketing orders and lines by order id.

    Joining lines to orders is the largest shuffle in most reports. Reading from
    `Shop.from_catalog(spark, database)` avoids it. Buckets cannot be split, so this layout does not
    suit skewed data where one order has a large share of the lines. Returns the row counts.
    """
    shop = Shop.read(spark, data_dir)
    bucket_keys = {ORDERS: "id", LINES: "orden_id"}

    def write_table(table: Table) -> None:
        writer = shop[table].write
        if key := bucket_keys.get(table):
            writer = (
                shop[table]
                .repartition(buckets, key)
                .write.bucketBy(buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{table.name}", format="parquet")

    run_concurrently(spark, (partial(write_table, table) for table in TABLES))
    return table_counts(Shop.from_catalog(spark, database))


def build_sales_fact(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish and return `hechos_ventas`: every line joined to its order, customer and product.

    The table is partitioned by month (`mes`); lines without a date go to the null partition. It is
    published only if its row count and subtotal sum match those of the source lines.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    # Unlike repartition, the rebalance hint splits a skewed month across tasks.
    rebalanced_df = (
        sales_fact(shop).select("*", month_of("dia")).hint("rebalance", "mes")
    )
    fact_df = store.replace(SALES_FACT, rebalanced_df, partition_by=["mes"])
    totals_tasks = (
        df.selectExpr("count(*)", "sum(subtotal)").first for df in (fact_df, shop.lines)
    )
    actual, expected = map(tuple, run_concurrently(spark, totals_tasks))
    if actual != expected:
        raise ControlError(
            f"{SALES_FACT} has the rows and amount {actual}, not {expected}"
        )
    store.publish()
    return fact_df.drop("mes")


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish `bocetos_compradores`, one compact distinct-buyer sketch per category and month.

    Returns monthly and overall estimates computed from the stored sketches.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    sketches_df = store.replace(BUYER_SKETCHES, estimates.build_buyer_sketches(shop))
    store.publish()
    return union_all(
        [
            estimates.estimate_monthly_buyers(sketches_df),
            estimates.estimate_total_buyers(sketches_df),
        ]
    )


def _summarize_lookup_layout(rows: DataFrame, table: str, column: str) -> DataFrame:
    return (
        rows.groupBy(F.expr(f"string({column}) AS valor"))
        .agg(
            F.count("*").alias("filas"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .selectExpr(f"'{table}_{column}' AS indice", "*")
    )
