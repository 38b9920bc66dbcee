"""Jobs that apply delete requests. Each publishes new versions of the tables it changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.evidence.audits import table_counts
from shoptally.loading.deletes import (
    BLOCKED,
    DeleteResult,
    delete_cascade,
    delete_restrict,
    get_requested_ids,
)
from shoptally.model import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS, Table
from shoptally.operators.joins import union_all
from shoptally.plans.job import open_input_and_output
from shoptally.session import run_concurrently
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

REJECTED_DELETES = "bajas_rechazadas"


def delete_orders_cascade(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Delete the requested orders and their lines; returns one row per requested id."""
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    _, outcomes_df = _apply_deletes(shop, store, [ORDERS])
    store.publish()
    return outcomes_df


def delete_restricted(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Delete the requested categories, customers and products that no foreign key references.

    Each request is checked against the input snapshot, so one delete never unblocks another.
    Returns one row per requested id.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    _, outcomes_df = _apply_deletes(shop, store, [CATEGORIES, CUSTOMERS, PRODUCTS])
    store.publish()
    return outcomes_df


def apply_delete_requests(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply all delete requests, child tables first, so that each step can unblock the next.

    Publishes all five tables and the rejected requests, `bajas_rechazadas`. Returns the deleted,
    blocked and remaining row counts for each table.
    """
    original_shop, store = open_input_and_output(spark, data_dir, output_dir)
    updated_shop, _ = _apply_deletes(original_shop, store, [ORDERS])
    updated_shop, customer_product_outcomes_df = _apply_deletes(
        updated_shop, store, [CUSTOMERS, PRODUCTS]
    )
    updated_shop, category_outcomes_df = _apply_deletes(
        updated_shop, store, [CATEGORIES]
    )
    blocked_df = customer_product_outcomes_df.union(category_outcomes_df).filter(
        F.col("resultado") == BLOCKED
    )
    rejected_df = store.replace(REJECTED_DELETES, blocked_df)
    store.publish()

    summary_inputs = [
        table_counts(original_shop),
        table_counts(updated_shop).toDF("tabla", "quedan"),
        rejected_df.select("tabla", "id"),
    ]
    return (
        union_all(summary_inputs)
        .groupBy("tabla")
        .agg(
            F.expr("sum(registros) - sum(quedan) AS borrados"),
            F.expr("count(id) AS bloqueados"),
            F.expr("sum(quedan) AS quedan"),
        )
    )


def _apply_deletes(
    shop: Shop, store: Store, tables: Sequence[Table]
) -> tuple[Shop, DataFrame]:
    """Apply the delete requests for `tables` and return the written dataset and the outcomes."""

    def evaluate_requests(table: Table) -> DeleteResult:
        ids = get_requested_ids(shop, table)
        return (
            delete_cascade(shop, ids)
            if table is ORDERS
            else delete_restrict(shop, table, ids)
        )

    results = run_concurrently(
        store.spark, (partial(evaluate_requests, table) for table in tables)
    )
    changed_tables = {
        table: df for result in results for table, df in result.remaining.items()
    }
    written_tables = store.replace_all(
        {table.name: df for table, df in changed_tables.items()}
    )
    updated_shop = shop.replacing(
        {table: written_tables[table.name] for table in changed_tables}
    )
    return updated_shop, union_all(result.outcome for result in results)
