"""Apply the order change feed (CDC) so that late or duplicate changes never overwrite newer state.

Versions of an order are ranked by `updated_at`, with null treated as oldest. Ties go to the higher
`cambio_id`, except that a stored order, which has no `cambio_id`, wins any tie with a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.model import ORDERS
from shoptally.operators.ordered import collapse_consecutive_runs
from shoptally.operators.ranking import first_per_group
from shoptally.scratch import cached, checkpoint
from shoptally.sources.incremental import UpsertTable
from shoptally.sources.store import Store

_UPSERT_CONDITION = """
    held IS NULL
    OR change.updated_at > held.updated_at
    OR change.updated_at IS NOT NULL AND held.updated_at IS NULL
    OR change.updated_at <=> held.updated_at AND change.cambio_id > held.cambio_id
"""


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, as the order columns followed by `cambio_id`."""
    versions = changes.withColumnRenamed("orden_id", "id").select(
        *ORDERS.columns, "cambio_id"
    )
    return first_per_group(
        versions, ["id"], [F.desc_nulls_last("updated_at"), F.desc("cambio_id")]
    )


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into `orders` without validating them."""
    joined = _join_current_versions(
        get_latest_changes(changes), _as_versions(orders), "full"
    )
    return _select_latest_versions(joined).drop("cambio_id")


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build each order's status history (SCD Type 2) as intervals from `desde` to `hasta`.

    The last interval is open-ended. Changes without a timestamp cannot be ordered and are dropped.
    """
    timestamped = changes.filter("updated_at IS NOT NULL")
    return collapse_consecutive_runs(
        timestamped, "orden_id", "status", "updated_at", "cambio_id"
    ).selectExpr(
        "orden_id", "int(run) AS paso", "status", "starts AS desde", "ends AS hasta"
    )


class OrderStates:
    """State table of each order's current version, used to update a summary incrementally."""

    def __init__(self, store: Store) -> None:
        schema = f"{ORDERS.schema}, cambio_id bigint"
        self._versions = UpsertTable(store, "estado_ordenes", schema, ["id"])

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the state from the stored orders."""
        self._versions.upsert(_as_versions(orders))

    def apply(self, changes: DataFrame) -> DataFrame:
        """Upsert changes into the state and return signed deltas for updating an order summary.

        New versions have `signo` 1, and the versions they replace are retracted with -1.
        Duplicate and stale changes produce no deltas.
        """
        affected = self._versions.touch(get_latest_changes(changes))
        with cached(
            _join_current_versions(affected.update, affected.held, "full")
        ) as joined:
            self._versions.rewrite(affected, _select_latest_versions(joined))
            delta_expr = "stack(2, change, 1, held, -1) AS (version, signo)"
            deltas = (
                joined.filter(_UPSERT_CONDITION)
                .selectExpr(delta_expr)
                .filter("version IS NOT NULL")
            )
            return checkpoint(deltas.select("version.*", "signo"))


def _select_latest_versions(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(f"if({_UPSERT_CONDITION}, change, held) AS winner").select(
        "winner.*"
    )


def _as_versions(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(*ORDERS.columns, "bigint(NULL) AS cambio_id")


def _join_current_versions(
    changes: DataFrame, current: DataFrame, how: str
) -> DataFrame:
    return changes.selectExpr("id", "struct(*) AS change").join(
        current.selectExpr("id", "struct(*) AS held"), "id", how
    )
