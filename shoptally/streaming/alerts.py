"""Streaming order alerts. An alert is removed once later rows resolve it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.model import (
    AMOUNT,
    AMOUNT_SUM,
    LINES,
    ORDER_CHANGES,
    ORDERS,
    PENDING,
    TIME,
)
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.scratch import checkpoint, save_with_metrics
from shoptally.sources.incremental import UpsertTable
from shoptally.sources.store import Store
from shoptally.streaming.job import StreamJob

MISMATCHES = "ordenes_con_problemas"
UNPAID = "ordenes_sin_pagar"

_OPEN_WAITS = "esperas_en_plazo"
_LATEST_CHANGE_KEY = "latest_change"


class OrderMismatches(StreamJob):
    """Reconcile the order and order line streams and report mismatched orders.

    The streams are unioned and aggregated by order id instead of joined, so Spark's state
    is one small row per order, regardless of its line count or which side arrives first.
    """

    output_mode = "update"

    def _stream(self) -> DataFrame:
        headers = self._arrivals(ORDERS).selectExpr("id AS orden_id", "total")
        lines = self._arrivals(LINES).select("orden_id", "subtotal")
        mismatch_type_sql = """CASE WHEN total IS NULL THEN 'sin_orden'
                          WHEN lineas = 0 THEN 'sin_detalles'
                          WHEN total != suma_detalle THEN 'descuadre' END AS problema"""
        return (
            union_all([headers, lines])
            .groupBy("orden_id")
            .agg(
                F.expr("max(total) AS total"),
                F.expr("count(subtotal) AS lineas"),
                F.expr("coalesce(sum(subtotal), 0) AS suma_detalle"),
            )
            .selectExpr(
                "orden_id", mismatch_type_sql, "total", "lineas", "suma_detalle"
            )
        )

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        self._problems(store).revise(batch_df, keep=F.isnotnull("problema"))

    def _result(self, store: Store) -> DataFrame:
        return self._problems(store).read()

    @staticmethod
    def _problems(store: Store) -> UpsertTable:
        schema = f"orden_id bigint, problema string, total {AMOUNT}, lineas bigint"
        return UpsertTable(
            store, MISMATCHES, f"{schema}, suma_detalle {AMOUNT_SUM}", ["orden_id"]
        )


@dataclass
class UnpaidOrders(StreamJob):
    """Flag orders in the change feed that stay unpaid for more than `hours`.

    An order's pending period runs from its first pending change to the first non-pending change at
    or after it. The current time is event time: the maximum `updated_at` seen so far. Each
    micro-batch evaluates the orders it contains, plus those still pending and not yet overdue.
    """

    hours: int = 24

    def _stream(self) -> DataFrame:
        changes = self._arrivals(ORDER_CHANGES).filter("updated_at IS NOT NULL")
        return changes.selectExpr(
            "orden_id", "updated_at", f"status = '{PENDING}' AS pendiente"
        )

    def _update(self, store: Store, batch_df: DataFrame) -> None:
        history = UpsertTable(store, "pasos", batch_df.schema.toDDL(), batch_df.columns)
        changes, metrics = save_with_metrics(
            checkpoint,
            batch_df.distinct(),
            clock=f"string(greatest(max(updated_at), {_timestamp_literal(store.notes.get(_LATEST_CHANGE_KEY))}))",
        )
        store.notes[_LATEST_CHANGE_KEY] = metrics["clock"]

        changed_ids = changes.select("orden_id").distinct()
        periods = _compute_pending_periods(
            skew_aware_join(history.upsert(changes), changed_ids, ["orden_id"], "semi")
        )
        if _OPEN_WAITS in store:
            periods = periods.union(
                store.read(_OPEN_WAITS).join(changed_ids, "orden_id", "anti")
            )
        is_overdue = F.expr(
            f"coalesce(resuelta_at, {_timestamp_literal(metrics['clock'])})"
            f" > pendiente_desde + INTERVAL {self.hours} HOURS"
        )
        periods = checkpoint(periods)
        store.replace(
            _OPEN_WAITS, periods.filter(F.isnull("resuelta_at") & ~is_overdue)
        )
        self._flagged(store).revise(periods, keep=is_overdue)

    def _result(self, store: Store) -> DataFrame:
        return self._flagged(store).read()

    @staticmethod
    def _flagged(store: Store) -> UpsertTable:
        schema = f"orden_id bigint, pendiente_desde {TIME}, resuelta_at {TIME}"
        return UpsertTable(store, UNPAID, schema, ["orden_id"])


def _timestamp_literal(timestamp: str | None) -> str:
    return f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "NULL"


def _compute_pending_periods(changes: DataFrame) -> DataFrame:
    """Return `pendiente_desde` and `resuelta_at` for each order that has been pending."""
    pending_since = F.min("updated_at").alias("pendiente_desde")
    period_starts = changes.filter("pendiente").groupBy("orden_id").agg(pending_since)
    resolved_condition = "NOT pendiente AND updated_at >= pendiente_desde"
    return (
        skew_aware_join(changes, period_starts, ["orden_id"])
        .groupBy("orden_id", "pendiente_desde")
        .agg(F.expr(f"min(if({resolved_condition}, updated_at, NULL)) AS resuelta_at"))
    )
