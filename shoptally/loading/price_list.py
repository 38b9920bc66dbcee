"""Upsert a supplier's price list into the product catalog by SKU."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.loading.prepare import assign_ids, is_omitted, prepare
from shoptally.loading.rules import RuleKind, get_row_rules
from shoptally.model import PRODUCTS
from shoptally.operators.joins import skew_aware_join
from shoptally.operators.ranking import first_per_group
from shoptally.scratch import checkpoint, materialize
from shoptally.sources.shop import Shop, conform_to_schema

INSERTED = "insertado"
UPDATED = "actualizado"
UNTOUCHED = "intacto"


class CatalogMergeResult(NamedTuple):
    """The merged products, the `accion` for each upserted `id`, and the rejected input rows."""

    products: DataFrame
    actions: DataFrame
    refused: DataFrame


def merge_price_list(
    shop: Shop, price_list: DataFrame, now: datetime | None = None
) -> CatalogMergeResult:
    """Update the price and stock of existing SKUs, and insert the rest as new products.

    `price_list` uses the product load table schema, but rows are validated individually, and
    batches and ids are ignored. The last valid row per SKU is applied. If that row omits stock,
    the existing stock is preserved.
    """
    validated = _with_first_violation(prepare(price_list, PRODUCTS, now), shop)
    violations = validated.filter("breach IS NOT NULL").select("fila_id", "breach.*")
    valid_rows = validated.filter("breach IS NULL").withColumns(
        {"id": F.lit(None), "keep_stock": F.expr(is_omitted("stock"))}
    )
    latest = first_per_group(valid_rows, ["codigo"], [F.desc("fila_id")])
    upserts = materialize(conform_to_schema(latest, PRODUCTS, "fila_id", "keep_stock"))

    updates = upserts.selectExpr(
        "codigo", "precio AS new_price", "if(keep_stock, NULL, stock) AS new_stock"
    )
    existing = shop.products.join(updates, "codigo", "left").withColumns(
        {
            "precio": F.coalesce("new_price", "precio"),
            "stock": F.coalesce("new_stock", "stock"),
        }
    )
    new_products = skew_aware_join(
        upserts, shop.products.select("codigo").distinct(), ["codigo"], "anti"
    )
    inserted = assign_ids(checkpoint(new_products), ["fila_id"], shop.products)

    updated = existing.filter("new_price IS NOT NULL").selectExpr(
        "id", f"'{UPDATED}' AS accion"
    )
    return CatalogMergeResult(
        products=existing.select(*PRODUCTS.columns).union(
            inserted.select(*PRODUCTS.columns)
        ),
        actions=updated.union(inserted.selectExpr("id", f"'{INSERTED}'")),
        refused=price_list.join(violations, "fila_id"),
    )


def _with_first_violation(df: DataFrame, shop: Shop) -> DataFrame:
    """Add a `breach` struct with the `regla` and `columna` of the first violated rule, or null."""
    checks = [
        (rule.broken, rule.kind, rule.field.name)
        for rule in get_row_rules(PRODUCTS)
        if rule.kind != RuleKind.PRIMARY_KEY
    ]
    checks.append(("has_category IS NULL", RuleKind.FOREIGN_KEY, "categoria_id"))
    cases = " ".join(
        f"WHEN {condition} THEN struct('{kind}' AS regla, '{column}' AS columna)"
        for condition, kind, column in checks
    )
    categories = shop.categories.selectExpr(
        "id AS categoria_id", "true AS has_category"
    )
    return df.join(categories, "categoria_id", "left").selectExpr(
        "*", f"CASE {cases} END breach"
    )
