"""Atomic inserts of raw rows, with the semantics of a SQL INSERT statement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.loading.prepare import as_batch, assign_ids, prepare
from shoptally.loading.rules import (
    RuleKind,
    find_rule_violations,
    find_conflicting_rows,
    find_foreign_key_violations,
    get_row_rules,
)
from shoptally.model import AMOUNT, PRICE, TABLES, Table
from shoptally.operators.joins import union_all
from shoptally.plans.job import (
    overlay_written_tables,
    copy_missing,
    open_input_and_output,
)
from shoptally.scratch import save_with_count, materialize
from shoptally.sources.shop import Shop, conform_to_schema


class RejectedBatch(ValueError):
    """Validation failed, so no rows were inserted. `offenders` holds all the invalid rows."""

    def __init__(self, message: str, offenders: DataFrame) -> None:
        super().__init__(message)
        self.offenders = offenders


def append_rows(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    rows: str | DataFrame,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert a DataFrame, Parquet file or CSV file into a table and return the new rows as stored.

    Missing columns take their defaults. If any row fails validation, no table is modified. Each
    invalid row is saved with one rule it violated, so that the valid rows can be resubmitted.

    If the input has a unique `fila_id`, new ids are assigned in that order and the result includes
    the column. If `output_dir` is set, rows are inserted into a copy of the dataset there.
    """
    source, store = open_input_and_output(spark, data_dir, output_dir or data_dir)
    shop = overlay_written_tables(source, store)
    rows = _read_rows(spark, rows, table) if isinstance(rows, str) else rows
    batch_df = as_batch(rows, table, batch_id=0)
    prepared_df = prepare(batch_df, table, now)

    violations_df, invalid_count = save_with_count(
        materialize, _find_first_violations(prepared_df, table, shop)
    )
    if invalid_count:
        rejects_path = store.files.location(store.new_folder(f"rechazos_{table.name}"))
        input_df = batch_df.select(
            "fila_id", *(c for c in rows.columns if c != "fila_id")
        )
        violations_df.join(input_df, "fila_id").write.parquet(rejects_path)
        first_violation = violations_df.orderBy("fila_id").first()
        raise RejectedBatch(
            f"{table.name} ({first_violation.columna}) breaks the rule {first_violation.regla};"
            f" all {invalid_count} offending rows are in {rejects_path}",
            spark.read.parquet(rejects_path),
        )

    copy_missing(source, store, TABLES if output_dir else [table])
    with_ids_df = assign_ids(
        conform_to_schema(prepared_df, table, "fila_id"), ["fila_id"], shop[table]
    )
    inserted_df = store.append(table.name, with_ids_df.select(*table.columns)).drop(
        "password_hash"
    )
    store.publish()
    if "fila_id" in rows.columns:
        return inserted_df.join(with_ids_df.select("id", "fila_id"), "id")
    return inserted_df


def _read_rows(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read `path` as CSV with a header if it ends in .csv, otherwise as Parquet."""
    if not path.lower().endswith(".csv"):
        return spark.read.parquet(path, mergeSchema=True)
    df = spark.read.csv(path, header=True, multiLine=True, escape='"', mode="FAILFAST")
    money_columns = [
        f.name
        for f in table.fields
        if f.type in (PRICE, AMOUNT) and f.name in df.columns
    ]
    return df.withColumns(
        {name: F.col(name).cast("decimal(38,18)") for name in money_columns}
    )


def _find_first_violations(rows: DataFrame, table: Table, shop: Shop) -> DataFrame:
    """Return one violation (`regla`, `columna`) per invalid row, keyed by `fila_id`."""
    unique_keys = {("id",): RuleKind.PRIMARY_KEY} | dict.fromkeys(
        table.unique, RuleKind.UNIQUE
    )
    unique_violations = (
        find_conflicting_rows(rows, shop[table], key).selectExpr(
            "fila_id", f"'{rule_kind}' AS regla", f"'{', '.join(key)}' AS columna"
        )
        for key, rule_kind in unique_keys.items()
    )
    fk_violations = (
        find_foreign_key_violations(rows, fk.name, shop[fk.parent])
        for fk in table.foreign_keys
    )
    return (
        union_all(
            [
                find_rule_violations(rows, get_row_rules(table)),
                *unique_violations,
                *fk_violations,
            ]
        )
        .groupBy("fila_id")
        .agg(F.min(F.struct("regla", "columna")).alias("breach"))
        .select("fila_id", "breach.*")
    )
