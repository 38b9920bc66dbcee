"""Sales reports updated incrementally from the order, order line and change streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.dates import month_of
from shoptally.functions.money import mean_to_cents
from shoptally.loading.changes import OrderStates
from shoptally.model import AMOUNT, AMOUNT_SUM, LINES, ORDER_CHANGES, ORDERS, PRODUCTS
from shoptally.operators.key_ranges import prune_by_id_ranges
from shoptally.operators.ranking import top_per_group
from shoptally.reports.measures import (
    join_lines_to_orders,
    filter_to_known_products,
    valid_orders,
    with_product,
)
from shoptally.reports.orders import daily_sales
from shoptally.scratch import checkpoint
from shoptally.sources.incremental import AggregateTable
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store
from shoptally.streaming.job import StreamJob

DAILY_SALES = "ventas_diarias"
SALES_BY_STATUS = "ventas_por_status"
MONTHLY_RANKING = "top_productos_mes"

_AMOUNT_AND_MEAN = f"monto_total {AMOUNT_SUM}, promedio_orden {AMOUNT}"

# Scans skip whole Parquet pages of thousands of rows, so a smaller gap between ids saves no I/O.
_MIN_ID_GAP = 256


class DailySales(StreamJob):
    """Maintain order count, total and mean amount per day as orders arrive.

    Spark's state holds one row per day, so retaining old days for late data costs almost nothing.
    """

    output_mode = "complete"

    def _stream(self) -> DataFrame:
        return daily_sales(Shop(self._arrivals))

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        store.replace(DAILY_SALES, batch_df)

    def _result(self, store: Store) -> DataFrame:
        return store.read(
            DAILY_SALES, or_empty=f"dia date, ordenes bigint, {_AMOUNT_AND_MEAN}"
        )


class SalesByStatus(StreamJob):
    """Maintain the sales-by-status report from the change feed.

    A change that supersedes an order's state retracts the order from its old status and adds it to
    the new one. Duplicate and stale changes are ignored.
    """

    def _stream(self) -> DataFrame:
        return self._arrivals(ORDER_CHANGES)

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        deltas = (
            OrderStates(store)
            .apply(batch_df)
            .selectExpr("status", "signo", "signo * total")
        )
        report = (
            self._result(store)
            .drop("promedio_orden")
            .union(deltas)
            .groupBy("status")
            .agg(
                F.sum("cantidad_ordenes").alias("cantidad_ordenes"),
                F.sum("monto_total").cast(AMOUNT_SUM).alias("monto_total"),
            )
            .filter("cantidad_ordenes > 0")
            .withColumn(
                "promedio_orden", mean_to_cents("monto_total", "cantidad_ordenes")
            )
        )
        store.replace(SALES_BY_STATUS, report)

    def _result(self, store: Store) -> DataFrame:
        schema = f"status string, cantidad_ordenes bigint, {_AMOUNT_AND_MEAN}"
        return store.read(SALES_BY_STATUS, or_empty=schema)


@dataclass
class TopProducts(StreamJob):
    """Maintain each month's `n` best-selling products as order lines arrive.

    Lines are joined to orders and products as of processing time, reading only the id ranges they
    reference. Monthly totals are stored for every product, and only the months affected by a
    micro-batch are re-ranked.
    """

    n: int = 5

    def _stream(self) -> DataFrame:
        return self._arrivals(LINES).select("orden_id", "producto_id", "subtotal")

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        snapshot = Shop.read(store.spark, self.data_dir)
        lines = checkpoint(batch_df)
        product_ids = checkpoint(lines.select("producto_id").distinct())
        batch_tables = {
            LINES: lines,
            ORDERS: prune_by_id_ranges(
                snapshot.orders, lines, "orden_id", min_gap=_MIN_ID_GAP
            ),
            PRODUCTS: prune_by_id_ranges(
                snapshot.products, product_ids, "producto_id", min_gap=_MIN_ID_GAP
            ),
        }
        shop = snapshot.replacing(batch_tables)
        batch_sales = (
            join_lines_to_orders(
                shop, valid_orders(shop).filter("created_at IS NOT NULL"), month_of()
            )
            .groupBy("mes", "producto_id")
            .agg(F.count("*").alias("lineas"), F.sum("subtotal").alias("total_ventas"))
        )
        schema = (
            f"mes date, producto_id bigint, lineas bigint, total_ventas {AMOUNT_SUM}"
        )
        totals = AggregateTable(
            store, "ventas_producto_mes", schema, ["mes", "producto_id"]
        )
        candidates = totals.add(
            filter_to_known_products(batch_sales, shop, product_ids), summed=True
        )

        sort_order = [F.desc("total_ventas"), "producto_id"]
        top_products = checkpoint(
            top_per_group(candidates, ["mes"], sort_order, self.n)
        )
        pruned_shop = snapshot.replacing(
            {
                PRODUCTS: prune_by_id_ranges(
                    snapshot.products, top_products, "producto_id"
                )
            }
        )
        ranking = with_product(top_products, pruned_shop, "nombre AS producto_nombre")
        unchanged = self._result(store).join(top_products, "mes", "anti")
        store.replace(
            MONTHLY_RANKING, unchanged.union(ranking.select(*unchanged.columns))
        )

    def _result(self, store: Store) -> DataFrame:
        schema = "mes date, posicion int, producto_id bigint, producto_nombre string"
        return store.read(
            MONTHLY_RANKING, or_empty=f"{schema}, total_ventas {AMOUNT_SUM}"
        )
