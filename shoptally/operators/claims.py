"""First-come, first-served conflict resolution for batches that each need all of their keys.

A batch wins unless an earlier *winning* batch claims one of its keys; a losing batch blocks no
others. An outcome can therefore depend on earlier ones, but most do not, so all batches are
resolved in parallel over a few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.components import connected_components
from shoptally.operators.joins import skew_aware_join, union_all
from shoptally.operators.ranking import top_per_group
from shoptally.scratch import materialize, save_with_metrics

CLAIMS_PER_CHAIN_STEP = 250_000
_PARALLEL_PASSES = 3


def find_losing_claims(
    claims: DataFrame, chain_step: int = CLAIMS_PER_CHAIN_STEP
) -> DataFrame:
    """Return one lost claim per losing batch. `claims` must be unique on `(batch, key)`.

    A parallel pass shortens a chain of conflicting batches by only two links. Batches still
    unresolved after three passes are grouped into chains that share no key. Parallel passes then
    alternate with sequential passes over the earliest `chain_step` claims of each chain, until
    every claim is resolved.
    """
    lost_claims = []
    for pass_index in count(-_PARALLEL_PASSES):
        if pass_index == 0:
            claims = materialize(_with_chain_ids(claims))
        is_sequential = pass_index >= 0 and pass_index % 2 == 0
        outcomes = (
            _resolve_earliest_claims(claims, chain_step)
            if is_sequential
            else _resolve_unblocked_batches(claims)
        )
        state, metrics = save_with_metrics(
            materialize, outcomes, open="count_if(lost IS NULL)"
        )
        lost_claims.append(state.filter("key = lost").drop("lost", "chain"))
        if not metrics["open"]:
            return union_all(lost_claims)
        claims = state.filter("lost IS NULL").drop("lost")


def _find_blocked_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys that an earlier batch also claims, with the earliest as `leader`."""
    leaders = claims.groupBy("key").agg(F.min("batch").alias("leader"))
    return skew_aware_join(claims, leaders, ["key"]).filter("batch > leader")


def _with_chain_ids(claims: DataFrame) -> DataFrame:
    edges = (
        _find_blocked_claims(claims).selectExpr("leader AS a", "batch AS b").distinct()
    )
    chains = connected_components(edges).selectExpr("node AS batch", "component")
    labelled = claims.join(chains, "batch", "left")
    return labelled.withColumn("chain", F.coalesce("component", "batch")).drop(
        "component"
    )


def _resolve_unblocked_batches(claims: DataFrame) -> DataFrame:
    """Run one parallel pass: unblocked batches win, and the batches they block lose.

    Returns the claims of all batches except the winners. For a losing batch, `lost` is a lost key.
    """
    blocked_claims = _find_blocked_claims(claims)
    blocked_batches = blocked_claims.select("batch").distinct()
    lost_claims = skew_aware_join(
        blocked_claims,
        blocked_batches.selectExpr("batch AS leader"),
        ["leader"],
        "anti",
    )
    losing_batches = lost_claims.groupBy("batch").agg(F.min("key").alias("lost"))
    return skew_aware_join(
        skew_aware_join(claims, blocked_batches, ["batch"], "semi"),
        losing_batches,
        ["batch"],
        "left",
    )


def _resolve_earliest_claims(claims: DataFrame, limit: int) -> DataFrame:
    """Mark losing batches by scanning each chain's earliest `limit` claims sequentially.

    Chains are distributed across tasks. The limit may truncate the last batch scanned in a chain,
    which is safe because only losses are recorded.
    """

    def resolve_chains(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for record_batch in record_batches for row in record_batch.to_pylist()
        )
        for _, chain_claims in groupby(rows, key=lambda row: row["chain"]):
            acquired_keys, losses = set(), []
            for batch, batch_claims in groupby(
                chain_claims, key=lambda row: row["batch"]
            ):
                keys = {row["key"] for row in batch_claims}
                if conflicts := keys & acquired_keys:
                    losses.append({"batch": batch, "lost": min(conflicts)})
                else:
                    acquired_keys |= keys
            if losses:
                yield pa.RecordBatch.from_pylist(losses)

    claim_order = ["batch", "key"]
    earliest = top_per_group(
        claims.select("chain", *claim_order), ["chain"], claim_order, limit
    )
    losing_batches = earliest.sortWithinPartitions("chain", "batch").mapInArrow(
        resolve_chains, claims.selectExpr("batch", "key AS lost").schema
    )
    return claims.join(losing_batches, "batch", "left")
