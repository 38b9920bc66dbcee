"""Flag stored rows for review: constraint violations, near-duplicate keys and duplicate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.loading.rules import RuleKind, Rule, find_rule_violations, get_row_rules
from shoptally.model import TABLES, TEXT_KEYS, Table
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.sources.shop import Shop


def stored_rule_violations(shop: Shop) -> DataFrame:
    """Return constraint violations in the stored tables, as `tabla`, `id`, `regla` and `columna`.

    Files do not enforce constraints, so externally written tables can contain rows the loader would
    reject. All rows with a duplicate key are listed. For foreign keys, see `audits.orphan_rows`.
    """
    return union_all(
        violations.selectExpr(f"'{table.name}' AS tabla", "id", "regla", "columna")
        for table in TABLES
        for violations in (
            find_rule_violations(
                shop[table], _value_rules(table), identified_by=["id"]
            ),
            _find_duplicates(shop[table], ("id",), RuleKind.PRIMARY_KEY),
            *(
                _find_duplicates(shop[table], key, RuleKind.UNIQUE)
                for key in table.unique
            ),
        )
    )


def lookalike_keys(shop: Shop) -> DataFrame:
    """Find category names, emails and SKUs that differ only in case or leading/trailing spaces.

    These pass the unique constraint but are usually duplicates. `primer_id` is the lowest id among
    rows with the same normalized key, and `filas` is their count, including the row itself.
    """
    keys = union_all(
        shop[table].selectExpr(f"'{table.name}' AS tabla", "id", f"{column} AS valor")
        for table, column in TEXT_KEYS
    ).withColumn("folded", F.lower(F.trim("valor")))
    key_stats = keys.groupBy("tabla", "folded").agg(
        F.expr("min(id) AS primer_id"),
        F.expr("count(*) AS filas"),
        F.expr("min(valor) != max(valor) AS varies"),
    )
    near_duplicates = skew_aware_join(
        keys, key_stats.filter("varies"), ["tabla", "folded"]
    )
    return near_duplicates.select("tabla", "id", "valor", "primer_id", "filas")


def repeated_orders(shop: Shop, seconds: int = 300) -> DataFrame:
    """Find likely duplicates: orders at most `seconds` after one with the same customer and total.

    On equal timestamps, the higher id is the duplicate. Orders are bucketed into intervals of
    `seconds` to avoid pairwise comparison: every order after the first in a bucket is a duplicate,
    and the first only needs to be compared with the last order of the previous bucket.
    """
    max_gap_micros = seconds * 1_000_000
    micros_expr = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', created_at)"
    orders = shop.orders.filter("created_at IS NOT NULL").selectExpr(
        "*", f"{micros_expr} AS micros", f"{micros_expr} div {max_gap_micros} AS slot"
    )
    join_keys = ["usuario_id", "total", "slot"]
    # Replicate each order into the next bucket, which needs the previous bucket's last timestamp.
    bucket_stats = (
        orders.selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("usuario_id", "total", F.expr("slot + ahead AS slot"))
        .agg(
            F.expr("count(*) AS nearby"),
            F.expr("min(if(ahead = 0, struct(micros, id), NULL)) AS first"),
            F.expr("max(if(ahead = 1, micros, NULL)) AS last_before"),
        )
    )
    return (
        skew_aware_join(orders, bucket_stats.filter("nearby > 1"), join_keys)
        .filter(f"id != first.id OR micros - last_before <= {max_gap_micros}")
        .selectExpr("id AS orden_id", "usuario_id", "total", "status", "created_at")
    )


def _value_rules(table: Table) -> list[Rule]:
    return [
        *get_row_rules(
            table, RuleKind.NOT_NULL, RuleKind.RANGE, RuleKind.DOMAIN, RuleKind.LENGTH
        ),
        *(
            Rule(
                RuleKind.COMPUTED,
                field,
                f"{field.name} IS DISTINCT FROM {field.computed_as}",
            )
            for field in table.fields
            if field.computed_as
        ),
    ]


def _find_duplicates(
    rows: DataFrame, key: tuple[str, ...], rule_kind: RuleKind
) -> DataFrame:
    duplicate_keys = rows.groupBy(*key).count().filter("count > 1")
    return skew_aware_join(rows, duplicate_keys, key, "semi").selectExpr(
        "id", f"'{rule_kind}' AS regla", f"'{', '.join(key)}' AS columna"
    )
