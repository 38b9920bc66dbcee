"""Atomic batch inserts.

A single violation rejects the whole batch. Keys must be unique within the batch and against stored
rows and earlier accepted batches; rejected batches reserve no keys. Stored rows are not validated.

The result is equivalent to inserting the batches sequentially in `lote_id` order, but all batches
for a table are validated together, and no batch has to fit in a single task.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.loading.prepare import assign_ids, prepare
from shoptally.loading.rules import (
    RuleKind,
    find_rule_violations,
    find_conflicting_rows,
    find_foreign_key_violations,
    get_row_rules,
)
from shoptally.model import Table
from shoptally.operators.claims import find_losing_claims
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.scratch import checkpoint, materialize, save_with_metrics
from shoptally.sources.shop import Shop, conform_to_schema

_REJECTION_COLUMNS = ["fila_id", "regla", "columna"]


class InsertResult(NamedTuple):
    """The result of inserting batches into a table.

    `rows` holds the accepted rows in the target schema, preceded by `fila_id` and `lote_id`.
    `ledger` has one row per batch: `tabla`, `lote_id`, `filas`, `aceptado` and `min_id`, plus the
    `fila_id`, `regla` and `columna` of one violation if the batch was rejected.
    """

    rows: DataFrame
    ledger: DataFrame


class ValidatedBatches:
    """The batches of a load table, validated against each other and the stored rows.

    This step does most of the work and needs no parent tables, so tables can be validated
    concurrently.
    """

    def __init__(
        self,
        table: Table,
        batches: DataFrame,
        stored: DataFrame,
        now: datetime | None = None,
    ) -> None:
        self.table, self._stored = table, stored
        self._rows = materialize(prepare(batches, table, now))
        # A null `key` marks a definite violation; otherwise it is a key conflict between batches.
        findings = [
            find_rule_violations(self._rows, get_row_rules(table)),
            self._key_findings(("id",), RuleKind.PRIMARY_KEY),
            *(self._key_findings(key, RuleKind.UNIQUE) for key in table.unique),
        ]
        self._findings, metrics = save_with_metrics(
            materialize, union_all(findings), claims="count(key)"
        )
        self._contested = metrics["claims"] > 0

    def admit(self, parents: Shop) -> InsertResult:
        """Validate foreign keys, accept or reject each batch, and assign missing ids.

        Generated ids start after the maximum stored or accepted id.
        """
        rejected = self._rejected(parents)
        valid_rows = skew_aware_join(self._rows, rejected, ["lote_id"], "anti")
        conformed = checkpoint(
            conform_to_schema(valid_rows, self.table, "fila_id", "lote_id")
        )
        accepted = assign_ids(conformed, ["lote_id", "fila_id"], self._stored)
        return InsertResult(accepted, self._ledger(accepted, rejected))

    def _key_findings(self, key: tuple[str, ...], kind: RuleKind) -> DataFrame:
        columns = ", ".join(key)
        return (
            find_conflicting_rows(self._rows, self._stored, key)
            .groupBy("lote_id", *key)
            .agg(
                F.expr("min(fila_id) AS fila_id"),
                F.expr("count(*) > 1 OR max(filas_guardadas) > 0 AS breach"),
            )
            .selectExpr(
                "fila_id",
                "lote_id",
                f"'{kind}' AS regla",
                f"'{columns}' AS columna",
                f"if(breach, NULL, to_json(struct({columns}))) AS key",
            )
        )

    def _rejected(self, parents: Shop) -> DataFrame:
        """Return one row per rejected batch, with one of its violations."""
        keys = self.table.foreign_keys
        fk_violations = (
            find_foreign_key_violations(self._rows, key.name, parents[key.parent])
            for key in keys
        )
        invalid_batches = materialize(
            union_all([self._findings.filter("key IS NULL"), *fk_violations])
            .groupBy("lote_id")
            .agg(F.min(F.struct(*_REJECTION_COLUMNS)).alias("earliest"))
            .select("lote_id", "earliest.*")
        )
        if not self._contested:
            return invalid_batches
        key_claims = skew_aware_join(
            self._findings, invalid_batches, ["lote_id"], "anti"
        )
        rejected_claims = find_losing_claims(
            key_claims.selectExpr("lote_id AS batch", "key", *_REJECTION_COLUMNS)
        )
        return invalid_batches.union(
            rejected_claims.select("batch", *_REJECTION_COLUMNS)
        )

    def _ledger(self, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
        entries = [
            self._rows.selectExpr("lote_id", "1 AS fila"),
            accepted.select("lote_id", "id"),
        ]
        return (
            union_all(entries)
            .groupBy("lote_id")
            .agg(F.count("fila").alias("filas"), F.min("id").alias("min_id"))
            .join(rejected, "lote_id", "left")
            .selectExpr(
                f"'{self.table.name}' AS tabla",
                "lote_id",
                "filas",
                "regla IS NULL AS aceptado",
                "min_id",
                *_REJECTION_COLUMNS,
            )
        )
