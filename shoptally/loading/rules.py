"""Table constraints expressed as SQL predicates on prepared incoming rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.loading.prepare import is_omitted
from shoptally.model import ID, Field, Table
from shoptally.operators.joins import (
    prefilter_by_keys,
    skew_aware_join,
    union_all,
    find_orphans,
)


class RuleKind(StrEnum):
    """Kinds of validation rule. The values appear in the `regla` column of reports."""

    NOT_NULL = "no_nulo"
    PRIMARY_KEY = "clave_primaria"
    UNIQUE = "unico"
    RANGE = "rango"
    DOMAIN = "dominio"
    FOREIGN_KEY = "referencia"
    LENGTH = "longitud"
    OVERFLOW = "desborde"
    COMPUTED = "calculada"


class Rule(NamedTuple):
    """A row-level rule, violated when the `broken` predicate is true. A null result passes."""

    kind: RuleKind
    field: Field
    broken: str


def get_row_rules(table: Table, *kinds: RuleKind) -> list[Rule]:
    """Return the table's row-level rules, optionally filtered by kind."""
    rules = (rule for field in table.fields for rule in _iter_field_rules(field))
    return [rule for rule in rules if not kinds or rule.kind in kinds]


def build_violation_condition(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate that is true when a row violates any of the rules."""
    return " OR ".join(f"({rule.broken})" for rule in rules)


def find_rule_violations(
    rows: DataFrame,
    rules: Sequence[Rule],
    identified_by: Sequence[str] = ("fila_id", "lote_id"),
    **details: Callable[[Field], str],
) -> DataFrame:
    """Return the `identified_by` columns, `regla` and `columna` for each violation, in one scan.

    `details` maps extra column names to functions that return SQL for the failing field.
    """

    def build_violation_struct(rule: Rule) -> str:
        exprs = [f"'{rule.kind}' AS regla", f"'{rule.field.name}' AS columna"]
        exprs += [
            f"{build_expr(rule.field)} AS {name}"
            for name, build_expr in details.items()
        ]
        return f"struct(({rule.broken}) AS broken, {', '.join(exprs)})"

    return (
        rows.filter(build_violation_condition(rules))
        .selectExpr(
            *identified_by,
            f"inline(array({', '.join(map(build_violation_struct, rules))}))",
        )
        .filter("broken")
        .drop("broken")
    )


def find_conflicting_keys(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find incoming keys that violate uniqueness, with their incoming and stored row counts.

    Returns the key columns, `filas_carga`, `filas_guardadas` and `primera_fila`. Keys containing a
    null never conflict. Stored rows are prefiltered map-side by the incoming keys, which avoids
    shuffling a large table even when there are too many incoming keys to broadcast.
    """
    incoming_keys = _drop_null_keys(incoming, key).select(*key, "fila_id")
    stored_keys = prefilter_by_keys(stored.select(*key), incoming_keys, key)
    return (
        union_all([incoming_keys, stored_keys])
        .groupBy(*key)
        .agg(
            F.expr("count(fila_id) AS filas_carga"),
            F.expr("count_if(fila_id IS NULL) AS filas_guardadas"),
            F.expr("min(fila_id) AS primera_fila"),
        )
        .filter("filas_carga > 0 AND filas_carga + filas_guardadas > 1")
    )


def find_conflicting_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find incoming rows with a conflicting key, adding the `find_conflicting_keys` columns."""
    return skew_aware_join(
        _drop_null_keys(incoming, key),
        find_conflicting_keys(incoming, stored, key),
        key,
    )


def find_foreign_key_violations(
    incoming: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    """Return `fila_id`, `lote_id`, `regla` and `columna` where non-null `column` has no parent."""
    child_rows = _drop_null_keys(incoming, [column])
    parent_ids = prefilter_by_keys(
        parents.select("id"), child_rows.selectExpr(f"{column} AS id"), ["id"]
    )
    return find_orphans(child_rows, column, parent_ids).selectExpr(
        "fila_id",
        "lote_id",
        f"'{RuleKind.FOREIGN_KEY}' AS regla",
        f"'{column}' AS columna",
    )


def _drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))


def _iter_field_rules(field: Field) -> Iterator[Rule]:
    name = field.name
    if field is ID:
        yield Rule(
            RuleKind.PRIMARY_KEY, field, f"{name} IS NULL AND NOT {is_omitted(name)}"
        )
    if field.required:
        yield Rule(RuleKind.NOT_NULL, field, f"{name} IS NULL")
    if field.minimum is not None:
        yield Rule(RuleKind.RANGE, field, f"{name} < {field.minimum}")
    if field.allowed:
        yield Rule(
            RuleKind.DOMAIN,
            field,
            f"{name} NOT IN ({', '.join(map(repr, field.allowed))})",
        )
    if field.max_length:
        yield Rule(RuleKind.LENGTH, field, f"length({name}) > {field.max_length}")
    if field.limits:
        yield Rule(
            RuleKind.OVERFLOW,
            field,
            "{} NOT BETWEEN {} AND {}".format(name, *field.limits),
        )
    if field.computed_as:
        yield Rule(RuleKind.COMPUTED, field, f"NOT {is_omitted(name)}")
