"""Jobs that update tables and summaries from the change feed or a price list."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.dates import day_of
from shoptally.loading.changes import OrderStates, merge_changes, build_status_history
from shoptally.loading.price_list import UNTOUCHED, merge_price_list
from shoptally.model import AMOUNT_SUM, ORDER_CHANGES, ORDERS, PRODUCTS
from shoptally.plans.job import open_input_and_output
from shoptally.session import run_concurrently
from shoptally.sources.incremental import AggregateTable
from shoptally.sources.store import Store

STATUS_HISTORY = "historial_status"
DAILY_SALES = "ventas_dia_status"
CATALOG_ACTIONS = "acciones_catalogo"
PRICE_LIST_QUARANTINE = "cuarentena_lista_precios"


def merge_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the change feed into the orders table and return the saved result."""
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    merged_df = store.replace(
        ORDERS.name, merge_changes(shop.orders, shop[ORDER_CHANGES])
    )
    store.publish()
    return merged_df


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish and return `historial_status`: how long each order stayed in each status."""
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    history_df = store.replace(
        STATUS_HISTORY, build_status_history(shop[ORDER_CHANGES])
    )
    store.publish()
    return history_df


def upsert_price_and_stock(
    spark: SparkSession, data_dir: str, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Upsert the product staging table into the catalog by SKU and quarantine invalid rows.

    Returns every product in the updated catalog, with the action applied to it in `accion`.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    products_df, actions_df, rejected_df = merge_price_list(
        shop, shop[PRODUCTS.load], now
    )
    saved_tables = store.replace_all(
        {
            PRODUCTS.name: products_df,
            CATALOG_ACTIONS: actions_df,
            PRICE_LIST_QUARANTINE: rejected_df,
        }
    )
    store.publish()
    catalog_df = saved_tables[PRODUCTS.name].join(
        saved_tables[CATALOG_ACTIONS], "id", "left"
    )
    return catalog_df.fillna({"accion": UNTOUCHED})


def refresh_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally refresh and return the summary of all orders by day and status.

    The first run initializes the summary from the orders table. Later runs read only the change
    feed, which may contain the full history or just new changes. Only the affected days are
    updated, and only the partitions containing them are rewritten.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    states = OrderStates(store)
    summary = open_daily_sales_summary(store)
    if DAILY_SALES not in store:
        initial_deltas_df = _compute_daily_deltas(
            shop.orders.withColumn("signo", F.lit(1))
        )
        run_concurrently(
            spark,
            [
                partial(states.start_from, shop.orders),
                partial(summary.add, initial_deltas_df),
            ],
        )
        store.publish()
    summary.add(_compute_daily_deltas(states.apply(shop[ORDER_CHANGES])))
    store.publish()
    return summary.read()


def open_daily_sales_summary(store: Store) -> AggregateTable:
    """Open the aggregate table maintained by `refresh_daily_sales`."""
    schema = f"dia date, status string, ordenes bigint, monto_total {AMOUNT_SUM}"
    return AggregateTable(
        store, DAILY_SALES, schema, ["dia", "status"], rows_per_range=128
    )


def _compute_daily_deltas(signed_orders_df: DataFrame) -> DataFrame:
    return signed_orders_df.select(
        day_of(),
        "status",
        F.expr("signo AS ordenes"),
        F.expr("signo * total AS monto_total"),
    )
