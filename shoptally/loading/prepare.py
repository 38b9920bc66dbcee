"""Prepare load table rows for validation and storage.

Numeric columns keep their wide load types until validation passes, so overflow cannot fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.model import AMOUNT, PRICE, TIME, Field, Table
from shoptally.operators.ordered import with_row_numbers
from shoptally.scratch import checkpoint
from shoptally.sources.shop import conform_to_schema


def is_omitted(column: str) -> str:
    """Return a SQL predicate that is true when an incoming row omits `column`."""
    return f"(array_contains(omitidas, '{column}') IS TRUE)"


def as_batch(rows: DataFrame, table: Table, batch_id: int) -> DataFrame:
    """Convert rows with a subset of the table's columns to one batch in its load table schema.

    If `fila_id` is missing, it is generated once, in the current row order.
    """
    unknown_columns = sorted(set(rows.columns) - {"fila_id", *table.columns})
    if unknown_columns:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    omitted_columns = [column for column in table.columns if column not in rows.columns]
    if "fila_id" not in rows.columns:
        rows = rows.withColumn("fila_id", F.monotonically_increasing_id())
    batch = rows.selectExpr(
        "*",
        f"{batch_id} AS lote_id",
        f"array({', '.join(map(repr, omitted_columns))}) AS omitidas",
        *(f"NULL AS {column}" for column in omitted_columns),
    )
    return checkpoint(conform_to_schema(normalise(batch, table), table.load))


def prepare(rows: DataFrame, table: Table, now: datetime | None = None) -> DataFrame:
    """Apply defaults, normalise values and derive computed columns."""
    return derive_columns(normalise(apply_defaults(rows, table, now), table), table)


def apply_defaults(
    rows: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Overwrite columns marked as omitted with their defaults. Explicit nulls are preserved."""
    load_time = f"TIMESTAMP_NTZ '{(now or datetime.now()).isoformat()}'"

    def get_default_expr(field: Field) -> str:
        if field.type == TIME:
            return load_time
        return "NULL" if field.default is None else repr(field.default)

    return _replace(
        rows,
        {
            f.name: f"if({is_omitted(f.name)}, {get_default_expr(f)}, {f.name})"
            for f in table.fields
        },
    )


def normalise(rows: DataFrame, table: Table) -> DataFrame:
    """Round money to cents, half away from zero, and truncate text whose excess is only spaces."""
    exprs = {}
    for field in table.fields:
        name, limit = field.name, field.max_length
        if field.type in (PRICE, AMOUNT):
            exprs[name] = f"round({name}, 2)"
        elif limit:
            exprs[name] = (
                f"if(length(rtrim({name})) <= {limit}, left({name}, {limit}), {name})"
            )
    return _replace(rows, exprs)


def derive_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Populate the table's computed columns, such as an order line's subtotal."""
    return _replace(
        rows, {f.name: f.computed_as for f in table.fields if f.computed_as}
    )


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Assign sequential ids to rows with a null `id`. `order_by` must define a total order.

    Ids start after the maximum id in `stored` and `rows`, or at 1 if there is none.
    `rows` is scanned several times, and only the rows without an id are shuffled.
    """
    ids = stored.select("id").union(rows.select("id"))
    max_id = ids.selectExpr("coalesce(max(id), 0)").first()[0]
    numbered = with_row_numbers(rows.filter("id IS NULL"), order_by, "id", after=max_id)
    return rows.filter("id IS NOT NULL").unionByName(numbered)


def _replace(rows: DataFrame, exprs: dict[str, str]) -> DataFrame:
    columns = {name: name for name in rows.columns} | exprs
    return rows.selectExpr(*(f"{expr} AS {name}" for name, expr in columns.items()))
