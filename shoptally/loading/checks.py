"""Data-quality checks to run on the load tables before loading.

Every incoming row is checked, regardless of other violations in the row or its batch. `tabla`
is the name of the row's target table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.loading.prepare import apply_defaults, prepare
from shoptally.loading.rules import (
    RuleKind,
    find_rule_violations,
    find_conflicting_keys,
    find_conflicting_rows,
    get_row_rules,
)
from shoptally.model import LINES, ORDERS, TABLES, TEXT_KEYS, Field, Table
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.session import run_concurrently
from shoptally.sources.shop import Shop

ANY_RULE = "cualquiera"

_LINE_KEY = LINES.unique[0]


def check_not_null(shop: Shop) -> DataFrame:
    """Find incoming nulls in required columns."""
    failures = _find_row_violations(_prepare_incoming(shop), RuleKind.NOT_NULL)
    return failures.select("tabla", "fila_id", "columna", "lote_id")


def check_ranges(shop: Shop) -> DataFrame:
    """Find negative prices, stock and totals, and quantities below 1, reporting rounded values."""
    failures = _find_row_violations(
        _prepare_incoming(shop),
        RuleKind.RANGE,
        valor=lambda field: f"CAST({field.name} AS decimal(22,2))",
    )
    return failures.select("tabla", "fila_id", "columna", "valor")


def check_lengths(shop: Shop) -> DataFrame:
    """Find strings over their column's length limit, in code points excluding trailing spaces."""
    failures = _find_row_violations(
        _prepare_incoming(shop),
        RuleKind.LENGTH,
        longitud=lambda field: f"length(rtrim({field.name}))",
        limite=lambda field: str(field.max_length),
    )
    return failures.select("tabla", "fila_id", "columna", "longitud", "limite")


def check_numeric_fit(shop: Shop) -> DataFrame:
    """Find incoming numbers, including computed subtotals, that overflow their declared types."""
    failures = _find_row_violations(_prepare_incoming(shop), RuleKind.OVERFLOW)
    return failures.select("tabla", "fila_id", "columna", "lote_id")


def check_status_domain(shop: Shop) -> DataFrame:
    """Find incoming orders whose status is not one of the five allowed, reporting the raw value."""
    orders = apply_defaults(shop[ORDERS.load], ORDERS)
    failures = find_rule_violations(
        orders, get_row_rules(ORDERS, RuleKind.DOMAIN), status=lambda field: field.name
    )
    return failures.select("fila_id", "lote_id", "status")


def check_primary_key(shop: Shop) -> DataFrame:
    """Find incoming rows whose explicit id is null, already stored or duplicated."""
    incoming = _prepare_incoming(shop)
    null_ids = _find_row_violations(incoming, RuleKind.PRIMARY_KEY).selectExpr(
        "*", "'nulo' AS motivo"
    )
    conflicts = _find_id_conflicts(shop, incoming).selectExpr(
        "*", "valor AS id", "if(filas_guardadas > 0, 'existente', 'repetido') AS motivo"
    )
    return union_all([conflicts, null_ids]).select("tabla", "fila_id", "id", "motivo")


def check_unique(shop: Shop) -> DataFrame:
    """Find incoming category names, emails and SKUs that are already stored or duplicated."""
    return _find_key_conflicts(shop, _prepare_incoming(shop), TEXT_KEYS).selectExpr(
        "tabla", "fila_id", "valor", "filas_carga", "filas_guardadas > 0 AS ya_existe"
    )


def check_unique_composite(shop: Shop) -> DataFrame:
    """Find (order, product) keys that incoming order lines would duplicate."""
    return find_conflicting_keys(_prepare_incoming(shop)[LINES], shop.lines, _LINE_KEY)


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Find incoming foreign keys with no matching parent in the stored or incoming rows."""
    return _find_foreign_key_violations(shop, _prepare_incoming(shop)).select(
        "tabla", "fila_id", "columna", "valor"
    )


def violations(shop: Shop) -> list[Callable[[], DataFrame]]:
    """Return functions that build disjoint parts of the violation report and can run concurrently.

    There is one row per incoming row and rule kind violated: `tabla`, `regla`, `fila_id`, `lote_id`.
    """

    def to_report(
        df: DataFrame, rule_expr: str = "regla", table_expr: str = "tabla"
    ) -> DataFrame:
        return df.selectExpr(
            f"{table_expr} tabla", f"{rule_expr} regla", "fila_id", "lote_id"
        ).distinct()

    incoming = _prepare_incoming(shop)
    lines = shop.lines
    unique_expr = f"'{RuleKind.UNIQUE}'"
    # Open the tables up front so that all parts read the same files.
    open_tasks = (
        partial(getitem, tables, table)
        for tables in (incoming, shop)
        for table in TABLES
    )
    run_concurrently(lines.sparkSession, open_tasks)
    return [
        lambda: to_report(
            _find_foreign_key_violations(shop, incoming), f"'{RuleKind.FOREIGN_KEY}'"
        ),
        lambda: to_report(
            _find_id_conflicts(shop, incoming), f"'{RuleKind.PRIMARY_KEY}'"
        ),
        lambda: to_report(_find_key_conflicts(shop, incoming, TEXT_KEYS), unique_expr),
        lambda: to_report(
            find_conflicting_rows(incoming[LINES], lines, _LINE_KEY),
            unique_expr,
            f"'{LINES.name}'",
        ),
        lambda: to_report(_find_row_violations(incoming)),
    ]


def scorecard(failures: DataFrame) -> DataFrame:
    """Count the rows and batches in `violations` by table and rule; `cualquiera` means any rule."""
    failing_rows = failures.withColumn("regla", F.lit(ANY_RULE)).distinct()
    return (
        failures.union(failing_rows)
        .groupBy("tabla", "regla")
        .agg(F.count("*").alias("filas"), F.count_distinct("lote_id").alias("lotes"))
    )


def _prepare_incoming(shop: Shop) -> Shop:
    """Return the prepared incoming rows, keyed by target table."""
    return Shop(lambda table: prepare(shop[table.load], table))


def _find_row_violations(
    incoming: Shop, *kinds: RuleKind, **details: Callable[[Field], str]
) -> DataFrame:
    return union_all(
        find_rule_violations(incoming[table], rules, **details).selectExpr(
            f"'{table.name}' AS tabla", "*"
        )
        for table in TABLES
        if (rules := get_row_rules(table, *kinds))
    )


def _stack_columns(
    tables: Shop, columns: Iterable[tuple[Table, str]], *extra_columns: str
) -> DataFrame:
    """Union columns from several tables as `tabla` and `valor`, so they can share a single join."""
    return union_all(
        tables[table].selectExpr(
            f"'{table.name}' AS tabla", f"{column} AS valor", *extra_columns
        )
        for table, column in columns
    )


def _find_key_conflicts(
    shop: Shop, incoming: Shop, keys: list[tuple[Table, str]]
) -> DataFrame:
    incoming_keys = _stack_columns(incoming, keys, "fila_id", "lote_id")
    return find_conflicting_rows(
        incoming_keys, _stack_columns(shop, keys), ["tabla", "valor"]
    )


def _find_id_conflicts(shop: Shop, incoming: Shop) -> DataFrame:
    return _find_key_conflicts(shop, incoming, [(table, "id") for table in TABLES])


def _find_foreign_key_violations(shop: Shop, incoming: Shop) -> DataFrame:
    foreign_keys = [(table, key) for table in TABLES for key in table.foreign_keys]
    references = union_all(
        incoming[table].selectExpr(
            f"'{table.name}' AS tabla",
            "fila_id",
            "lote_id",
            f"'{key.name}' AS columna",
            f"'{key.parent.name}' AS padre",
            f"{key.name} AS valor",
        )
        for table, key in foreign_keys
    ).filter("valor IS NOT NULL")
    parent_ids = [(key.parent, "id") for _, key in foreign_keys]
    join_keys = ["padre", "valor"]
    unmatched = references.join(
        _stack_columns(shop, parent_ids).toDF(*join_keys), join_keys, "anti"
    )
    return skew_aware_join(
        unmatched,
        _stack_columns(incoming, parent_ids).toDF(*join_keys).distinct(),
        join_keys,
        "anti",
    )
