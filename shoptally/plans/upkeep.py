"""Maintenance jobs: diff two versions of a dataset and deduplicate customer accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.money import or_zero
from shoptally.model import CUSTOMERS, ORDERS, TABLES, Table
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.plans.job import open_input_and_output
from shoptally.reports.measures import order_totals
from shoptally.sources.shop import Shop

MERGED_ACCOUNTS = "usuarios_fusionados"


def diff_exports(
    spark: SparkSession, old_dir: str, new_dir: str, output_dir: str
) -> DataFrame:
    """Compare two versions of the five tables by id and return one row per changed record.

    `cambio` is alta (added), baja (removed) or modificada (modified). For modified rows, `columnas`
    lists the changed columns. Publishes each table's diff as `cambios_<table>`, with the old
    values in `antes` and the new values in `despues`.
    """
    new_shop, store = open_input_and_output(spark, new_dir, output_dir)
    old_shop = Shop.read(spark, old_dir)
    diffs = store.replace_all(
        {diff_table_name(t): _diff_rows(old_shop[t], new_shop[t]) for t in TABLES}
    )
    store.publish()
    return union_all(
        diffs[diff_table_name(t)].selectExpr(
            f"'{t.name}' AS tabla", "id", "cambio", "columnas"
        )
        for t in TABLES
    )


def diff_table_name(table: Table) -> str:
    """Return the name under which `diff_exports` publishes a table's diff."""
    return f"cambios_{table.name}"


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Deduplicate accounts by email, ignoring leading and trailing spaces and ASCII case.

    Keeps the lowest id and reassigns the duplicates' orders to it. Publishes the customers and
    orders tables, plus `usuarios_fusionados`, which maps each removed id to its replacement.
    Returns every remaining customer with its account count (including itself), order count and
    total order amount.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    normalized_email = F.translate(
        F.trim("email"), ascii_uppercase, ascii_lowercase
    ).alias("address")
    accounts_df = shop.customers.select(
        F.expr("id AS usuario_id"), normalized_email
    ).filter("address != ''")
    email_groups_df = accounts_df.groupBy("address").agg(
        F.min("usuario_id").alias("reemplazo_id"), F.count("*").alias("size")
    )
    matched_df = skew_aware_join(
        accounts_df, email_groups_df.filter("size > 1"), ["address"]
    )
    duplicates_df = matched_df.filter("usuario_id > reemplazo_id").select(
        "usuario_id", "reemplazo_id"
    )
    id_mapping_df = store.replace(MERGED_ACCOUNTS, duplicates_df)

    deduplicated_df = shop.customers.join(
        id_mapping_df.selectExpr("usuario_id AS id"), "id", "anti"
    )
    remapped_orders_df = shop.orders.join(
        id_mapping_df, "usuario_id", "left"
    ).withColumn("usuario_id", F.coalesce("reemplazo_id", "usuario_id"))
    saved_tables = store.replace_all(
        {
            CUSTOMERS.name: deduplicated_df,
            ORDERS.name: remapped_orders_df[ORDERS.columns],
        }
    )
    store.publish()

    duplicate_counts_df = id_mapping_df.groupBy(
        F.col("reemplazo_id").alias("usuario_id")
    ).count()
    order_totals_df = order_totals(
        saved_tables[ORDERS.name], "usuario_id", "ordenes", "monto"
    )
    return (
        saved_tables[CUSTOMERS.name]
        .selectExpr("id AS usuario_id", "email")
        .join(duplicate_counts_df, "usuario_id", "left")
        .join(order_totals_df, "usuario_id", "left")
        .withColumn("cuentas", F.expr("1 + coalesce(count, 0)"))
        .select("usuario_id", "email", "cuentas", or_zero("ordenes"), or_zero("monto"))
    )


def _diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    columns = sorted(old_df.columns)
    changed_columns_sql = ", ".join(
        f"if(antes.{name} <=> despues.{name}, NULL, '{name}')" for name in columns
    )
    return (
        old_df.selectExpr("id", "struct(*) AS antes")
        .join(new_df.selectExpr("id", "struct(*) AS despues"), "id", "full")
        .filter("antes IS DISTINCT FROM despues")
        .selectExpr(
            "id",
            "if(antes IS NULL, 'alta', if(despues IS NULL, 'baja', 'modificada')) AS cambio",
            f"if(cambio = 'modificada', concat_ws(',', {changed_columns_sql}), NULL) AS columnas",
            "antes",
            "despues",
        )
    )
