"""Data quality audits: row counts, orphan rows, boundary values, column profiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.money import or_zero
from shoptally.model import TABLES, Table
from shoptally.operators.inspection import preview
from shoptally.operators.joins import union_all, find_orphans
from shoptally.sources.shop import Shop


def table_counts(shop: Shop) -> DataFrame:
    """Return the row count (`registros`) of each of the five tables, ordered by table name."""
    counts = union_all(
        shop[table].selectExpr(f"'{table.name}' AS tabla", "count(*) AS registros")
        for table in TABLES
    )
    return preview(counts, ["tabla"], len(TABLES))


def orphan_orders(shop: Shop) -> DataFrame:
    """Return a single-row count of orders with no matching customer."""
    return _count_orphans(
        shop.orders, "usuario_id", shop.customers, "ordenes_sin_usuario"
    )


def orphan_products(shop: Shop) -> DataFrame:
    """Return a single-row count of products with no matching category."""
    return _count_orphans(
        shop.products, "categoria_id", shop.categories, "productos_sin_categoria"
    )


def zero_price_products(shop: Shop) -> DataFrame:
    """Return a single-row count of zero-price products, which are valid but worth reviewing."""
    zero_priced = shop.products.filter("precio = 0")
    return zero_priced.selectExpr(
        "'productos_precio_cero' AS caso", "count(*) AS cantidad"
    )


def out_of_stock_products(shop: Shop) -> DataFrame:
    """Return a single-row count of out-of-stock products."""
    out_of_stock = shop.products.filter("stock = 0")
    return out_of_stock.selectExpr(
        "'productos_sin_stock' AS caso", "count(*) AS cantidad"
    )


def audit_findings(shop: Shop) -> DataFrame:
    """Combine the row count, orphan and boundary value audits, as `concepto` and `cantidad`."""
    audits = (
        table_counts,
        orphan_orders,
        orphan_products,
        zero_price_products,
        out_of_stock_products,
    )
    return union_all(audit(shop).toDF("concepto", "cantidad") for audit in audits)


def sample_customers(shop: Shop, n: int = 5) -> DataFrame:
    """Return the `n` customers with the lowest ids, excluding the password hash."""
    return preview(shop.customers.select("id", "email", "nombre", "activo"), ["id"], n)


def sample_products(shop: Shop, n: int = 5) -> DataFrame:
    """Return the `n` products with the lowest ids."""
    return preview(
        shop.products.select("id", "codigo", "nombre", "precio", "stock"), ["id"], n
    )


def orphan_rows(shop: Shop) -> DataFrame:
    """List every foreign key violation by row and column, so that it can be repaired."""
    return union_all(
        find_orphans(shop[table], fk.name, shop[fk.parent]).selectExpr(
            f"'{table.name}' AS tabla",
            "id",
            f"'{fk.name}' AS columna",
            f"{fk.name} AS valor",
        )
        for table in TABLES
        for fk in table.foreign_keys
    )


def profile_columns(shop: Shop) -> DataFrame:
    """Return row, null and exact distinct counts for each column of the five tables."""
    values_sql = ", ".join(
        f"('{t.name}', '{column}')" for t in TABLES for column in t.columns
    )
    profile = (
        union_all(_value_counts(shop[table], table) for table in TABLES)
        .groupBy("tabla", "columna")
        .agg(
            F.expr("sum(veces) AS filas"),
            F.expr("sum(if(nulo, veces, 0)) AS nulos"),
            F.expr("count_if(NOT nulo) AS distintos"),
        )
    )
    return (
        profile.sparkSession.sql(f"VALUES {values_sql} AS declared(tabla, columna)")
        .join(profile, ["tabla", "columna"], "left")
        .select("tabla", "columna", *map(or_zero, ("filas", "nulos", "distintos")))
    )


def _count_orphans(
    rows: DataFrame, foreign_key: str, parents: DataFrame, label: str
) -> DataFrame:
    orphan_counts = find_orphans(
        rows.groupBy(foreign_key).count(), foreign_key, parents
    )
    return orphan_counts.selectExpr(
        f"'{label}' AS problema", "coalesce(sum(count), 0) AS cantidad"
    )


def _value_counts(rows: DataFrame, table: Table) -> DataFrame:
    """Compute value frequencies for every column in one scan and one shuffle.

    Columns of the same type are unpivoted into one value column to keep the shuffled rows narrow.
    """
    dtypes = sorted({field.type for field in table.fields})
    value_columns = [f"slot_{i}" for i in range(len(dtypes))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(field.name if field.type == t else "NULL" for t in dtypes),
            ]
        )
        for position, field in enumerate(table.fields)
    )
    column_names_sql = ", ".join(f"'{column}'" for column in table.columns)
    return (
        rows.selectExpr(
            f"stack({len(table.fields)}, {stack_args}) AS (position, {', '.join(value_columns)})"
        )
        .groupBy("position", *value_columns)
        .count()
        .selectExpr(
            f"'{table.name}' AS tabla",
            f"array({column_names_sql})[position] AS columna",
            f"{' AND '.join(f'{column} IS NULL' for column in value_columns)} AS nulo",
            "count AS veces",
        )
    )
