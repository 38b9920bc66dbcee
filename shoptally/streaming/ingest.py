"""Streaming order ingestion."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from shoptally.loading.prepare import prepare
from shoptally.loading.rules import build_violation_condition, get_row_rules
from shoptally.model import ORDERS
from shoptally.operators.joins import (
    skew_aware_join,
    find_existing_parent_ids,
    union_all,
)
from shoptally.sources.shop import Shop, conform_to_schema
from shoptally.sources.store import Store
from shoptally.streaming.job import StreamJob

ACCEPTED_ORDERS = "ordenes_aceptadas"
ORDERS_QUARANTINE = "cuarentena_ordenes"
ACCEPTED = "aceptada"


@dataclass
class IngestOrders(StreamJob):
    """Apply defaults to each incoming order, validate it, and accept or quarantine it exactly once.

    Rows are validated independently; load batches and ids are ignored. Rejected rows are stored as
    received, with their `resultado`. Missing timestamps are set to `now`, which defaults to the
    micro-batch's processing time. Small files are compacted every `merge_every` micro-batches.
    """

    now: datetime | None = None
    merge_every: int = 64

    def _stream(self) -> DataFrame:
        return self._arrivals(ORDERS.load)

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        customers = Shop.read(store.spark, self.data_dir).customers
        orders = prepare(
            batch_df.selectExpr("*", "struct(*) AS received"), ORDERS, self.now
        )
        known_ids = find_existing_parent_ids(
            orders, "usuario_id", customers
        ).selectExpr("*", "true AS known")
        validated = skew_aware_join(
            orders, known_ids, ["usuario_id"], "left"
        ).selectExpr("*", _validation_result_sql())
        accepted = conform_to_schema(
            validated.filter(f"resultado = '{ACCEPTED}'"), ORDERS, "fila_id"
        ).drop("id")
        rejected = validated.filter(f"resultado != '{ACCEPTED}'").select(
            "received.*", "resultado"
        )
        store.append_all({ACCEPTED_ORDERS: accepted, ORDERS_QUARANTINE: rejected})
        if (store.version + 1) % self.merge_every == 0:
            for table in (ACCEPTED_ORDERS, ORDERS_QUARANTINE):
                store.merge_last_parts(table, self.merge_every)

    def _result(self, store: Store) -> DataFrame:
        accepted = store.read(
            ACCEPTED_ORDERS, or_empty=f"fila_id bigint, {ORDERS.schema}"
        )
        rejected = store.read(
            ORDERS_QUARANTINE, or_empty="fila_id bigint, resultado string"
        )
        value_columns = ("usuario_id", "total", "status", "created_at")
        return union_all(
            [
                accepted.selectExpr(
                    "fila_id", f"'{ACCEPTED}' AS resultado", *value_columns
                ),
                rejected.select("fila_id", "resultado"),
            ]
        )


def _validation_result_sql() -> str:
    def violation_sql(column: str) -> str:
        return build_violation_condition(
            [rule for rule in get_row_rules(ORDERS) if rule.field.name == column]
        )

    return f"""CASE WHEN known IS NULL THEN 'usuario_invalido'
                    WHEN {violation_sql("total")} THEN 'total_invalido'
                    WHEN {violation_sql("status")} THEN 'status_invalido'
                    ELSE '{ACCEPTED}' END AS resultado"""
