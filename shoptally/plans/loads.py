"""Jobs that load the five tables: initial seed, full reload from an export, or incremental load."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.money import or_zero
from shoptally.loading import checks
from shoptally.loading.batches import ValidatedBatches
from shoptally.loading.orphans import split_orphans
from shoptally.model import (
    AMOUNT_SUM,
    TABLES_BY_DEPENDENCY_LEVEL,
    LINES,
    ORDERS,
    PRODUCTS,
    TABLES,
    Table,
)
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.plans.job import (
    overlay_written_tables,
    copy_missing,
    open_input_and_output,
)
from shoptally.session import run_concurrently
from shoptally.sources.shop import Shop
from shoptally.sources.store import Store

LEDGER = "lotes"
VIOLATIONS = "violaciones"

_CONTROL_TOTAL_COLUMNS = {PRODUCTS: "precio", ORDERS: "total", LINES: "subtotal"}


def constraint_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Run every rule over all incoming batches without loading any, and count the failures.

    Publishes each violation in `violaciones`.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    store.forget(VIOLATIONS)

    def write_violations(check: Callable[[], DataFrame]) -> None:
        store.append(VIOLATIONS, check())

    run_concurrently(
        spark, (partial(write_violations, check) for check in checks.violations(shop))
    )
    store.publish()
    return checks.scorecard(store.read(VIOLATIONS))


def reset_and_seed(
    spark: SparkSession, data_dir: str, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Recreate the five tables and seed them from the staging tables, parent tables first.

    Atomically replaces the tables and the ledger `lotes`, which records a reason for each rejected
    batch. Returns each table's row count, batch counts and maximum id.
    """
    shop, store = open_input_and_output(spark, data_dir, output_dir)
    _reset_store(store)
    empty_tables = {
        table: store.read(table.name, or_empty=table.schema) for table in TABLES
    }
    source = shop.replacing(empty_tables)
    validated_batches = _validate_pending_batches(source, store, TABLES, now)
    for level in TABLES_BY_DEPENDENCY_LEVEL:
        _insert_batches(source, store, [validated_batches[table] for table in level])
    store.publish()

    table_stats_df = union_all(
        store.read(table.name).selectExpr(
            f"'{table.name}' AS tabla", "count(*) AS registros", "max(id) AS max_id"
        )
        for table in TABLES
    )
    count_conditions = {
        "lotes_aceptados": "aceptado",
        "lotes_rechazados": "NOT aceptado",
    }
    batch_counts_df = (
        store.read(LEDGER)
        .groupBy("tabla")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    summary_df = table_stats_df.join(batch_counts_df, "tabla", "left")
    return summary_df.select(
        "tabla", "registros", *map(or_zero, count_conditions), "max_id"
    )


def append_all_batches(
    spark: SparkSession, data_dir: str, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Append all pending batches to the stored tables, parent tables first, and return the ledger.

    The first run copies the stored tables into `output_dir`; later runs write only new rows. Rows
    are published atomically with their entries in the ledger `lotes`, and batches already in the
    ledger are skipped, so reruns are idempotent: no batch is lost or duplicated.
    """
    source, store = open_input_and_output(spark, data_dir, output_dir)
    validated_batches = _copy_tables_and_validate_batches(source, store, TABLES, now)
    for level in TABLES_BY_DEPENDENCY_LEVEL:
        _insert_batches(source, store, [validated_batches[table] for table in level])
        store.publish()
    return store.read(LEDGER)


def append_table_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: Table,
    now: datetime | None = None,
) -> DataFrame:
    """Load one table's pending batches and return the new rows with `fila_id` as the first column.

    Works like `append_all_batches`, but parent rows still in staging do not satisfy foreign keys.
    """
    source, store = open_input_and_output(spark, data_dir, output_dir)
    [inserted_df] = _insert_batches(
        source,
        store,
        _copy_tables_and_validate_batches(source, store, [table], now).values(),
    )
    store.publish()
    return inserted_df.drop("lote_id", "password_hash")


def reload_from_export(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the five tables from an export, quarantining rows whose parents were not loaded.

    Orphans go to `cuarentena_<table>` along with the failing foreign key columns. Returns control
    totals computed from the written files: rows loaded, rows quarantined and total amount loaded.
    If a directory contains both an export and published tables, the export takes precedence.
    """
    store, shop = Store(spark, output_dir), Shop.read_export(spark, data_dir)
    _reset_store(store)
    for level in TABLES_BY_DEPENDENCY_LEVEL:
        loaded_dfs = run_concurrently(
            spark, (partial(_reload_table, shop, store, table) for table in level)
        )
        shop = shop.replacing(dict(zip(level, loaded_dfs)))
    store.publish()
    return union_all(_compute_reload_totals(store, table) for table in TABLES)


def quarantine_of(table: Table) -> str:
    """Return the name of the quarantine table for `table`."""
    return f"cuarentena_{table.name}"


def _reset_store(store: Store) -> None:
    """Drop the five tables, their quarantine tables and the ledger from the next version."""
    store.forget(LEDGER, *(table.name for table in TABLES), *map(quarantine_of, TABLES))


def _copy_tables_and_validate_batches(
    source: Shop, store: Store, tables: Sequence[Table], now: datetime | None
) -> dict[Table, ValidatedBatches]:
    """Validate pending batches while concurrently copying the tables missing from the store."""
    validate = partial(
        _validate_pending_batches,
        overlay_written_tables(source, store),
        store,
        tables,
        now,
    )
    validated_batches, _ = run_concurrently(
        store.spark, [validate, partial(copy_missing, source, store, tables)]
    )
    return validated_batches


def _validate_pending_batches(
    shop: Shop, store: Store, tables: Sequence[Table], now: datetime | None
) -> dict[Table, ValidatedBatches]:
    """Validate the batches that are not in the ledger yet."""
    now = now or datetime.now()

    def validate(table: Table) -> ValidatedBatches:
        pending_df = shop[table.load]
        if LEDGER in store:
            processed_df = store.read(LEDGER).filter(F.col("tabla") == table.name)
            pending_df = skew_aware_join(pending_df, processed_df, ["lote_id"], "anti")
        return ValidatedBatches(table, pending_df, shop[table], now)

    return dict(
        zip(
            tables,
            run_concurrently(store.spark, (partial(validate, t) for t in tables)),
        )
    )


def _insert_batches(
    source: Shop, store: Store, validated_batches: Iterable[ValidatedBatches]
) -> list[DataFrame]:
    """Write new rows and ledger entries for tables that do not depend on each other."""
    parent_tables = overlay_written_tables(source, store)

    def insert(batches: ValidatedBatches) -> DataFrame:
        accepted_df, ledger_df = batches.admit(parent_tables)
        store.append_all(
            {
                batches.table.name: accepted_df.selectExpr(*batches.table.columns),
                LEDGER: ledger_df,
            }
        )
        return accepted_df

    return run_concurrently(
        store.spark, (partial(insert, batches) for batches in validated_batches)
    )


def _reload_table(shop: Shop, store: Store, table: Table) -> DataFrame:
    if not table.foreign_keys:
        return store.replace(table.name, shop[table])
    valid_df, orphans_df = split_orphans(shop, table)
    return store.replace_all({table.name: valid_df, quarantine_of(table): orphans_df})[
        table.name
    ]


def _compute_reload_totals(store: Store, table: Table) -> DataFrame:
    amount_expr = _CONTROL_TOTAL_COLUMNS.get(table, "NULL")
    loaded_df = store.read(table.name).selectExpr(
        "true AS kept", f"{amount_expr} AS amount"
    )
    quarantined_df = store.read(quarantine_of(table), or_empty=table.schema).selectExpr(
        "false", "NULL"
    )
    return loaded_df.union(quarantined_df).selectExpr(
        f"'{table.name}' AS tabla",
        "count_if(kept) AS registros",
        "count_if(NOT kept) AS en_cuarentena",
        f"CAST(sum(amount) AS {AMOUNT_SUM}) AS importe",
    )
