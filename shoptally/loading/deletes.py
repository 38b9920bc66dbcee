"""Delete rows while preserving referential integrity.

Order deletes cascade to their lines. Referenced categories, customers and products are not deleted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.money import or_zero
from shoptally.model import DELETE_REQUESTS, LINES, ORDERS, Table, get_child_tables
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.scratch import materialize
from shoptally.sources.shop import Shop

DELETED = "borrado"
BLOCKED = "bloqueado"
MISSING = "no_existe"


class DeleteResult(NamedTuple):
    """The remaining rows of each affected table, and one outcome row per requested id."""

    remaining: dict[Table, DataFrame]
    outcome: DataFrame


def get_requested_ids(shop: Shop, table: Table) -> DataFrame:
    """Return the `id` values requested for deletion from `table`."""
    column = next(
        key.name for key in DELETE_REQUESTS.foreign_keys if key.parent is table
    )
    return shop[DELETE_REQUESTS].selectExpr(f"{column} AS id").filter("id IS NOT NULL")


def delete_cascade(shop: Shop, ids: DataFrame) -> DeleteResult:
    """Delete orders by `id`, cascading to their order lines.

    The outcome reports whether each order existed (`borrada`) and the count and total amount of
    its deleted lines. An id with no matching order deletes nothing, even if lines reference it.
    """
    requested_ids = ids.select("id").distinct()
    matched_ids = shop.orders.join(requested_ids, "id", "semi").selectExpr(
        "id", "true AS found"
    )
    requests = materialize(
        requested_ids.join(matched_ids, "id", "left").selectExpr(
            "id AS orden_id", "found IS TRUE AS borrada"
        )
    )
    ids_to_delete = requests.filter("borrada").select("orden_id")
    deleted_line_totals = (
        skew_aware_join(shop.lines, ids_to_delete, ["orden_id"], "semi")
        .groupBy("orden_id")
        .agg(
            F.count("*").alias("lineas_borradas"),
            F.sum("subtotal").alias("importe_borrado"),
        )
    )
    remaining = {
        ORDERS: shop.orders.join(ids_to_delete.toDF("id"), "id", "anti"),
        LINES: shop.lines.join(ids_to_delete, "orden_id", "anti").select(
            *LINES.columns
        ),
    }
    outcome = requests.join(deleted_line_totals, "orden_id", "left").select(
        "orden_id", "borrada", or_zero("lineas_borradas"), or_zero("importe_borrado")
    )
    return DeleteResult(remaining, outcome)


def delete_restrict(shop: Shop, table: Table, ids: DataFrame) -> DeleteResult:
    """Delete rows from `table` by `id`, skipping any that are still referenced by a foreign key.

    The outcome reports each request's reference count (`referencias`) and status (`resultado`).
    """
    tagged_ids = [
        ids.selectExpr("id", "1 AS requested"),
        shop[table].selectExpr("id", "1 AS present"),
        *(
            shop[child].selectExpr(f"{key.name} AS id", "1 AS pointer")
            for child, key in get_child_tables(table)
        ),
    ]
    status_expr = f"""CASE WHEN count(present) = 0 THEN '{MISSING}'
                      WHEN count(pointer) > 0 THEN '{BLOCKED}'
                      ELSE '{DELETED}' END AS resultado"""
    outcome = materialize(
        union_all(tagged_ids)
        .groupBy("id")
        .agg(
            F.count("requested").alias("requests"),
            F.count("pointer").alias("referencias"),
            F.expr(status_expr),
        )
        .filter("requests > 0")
        .selectExpr(f"'{table.name}' AS tabla", "id", "referencias", "resultado")
    )
    deleted = outcome.filter(f"resultado = '{DELETED}'")
    return DeleteResult({table: shop[table].join(deleted, "id", "anti")}, outcome)
