"""Weighted PageRank of an undirected graph.

Such a graph has real eigenvalues, so the second-order Richardson method applies (Golub and Varga,
1961): over-relaxing each step by a fixed factor converges in a third as many steps as plain power
iteration. The edges are partitioned once and reused, so each step shuffles only partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import skew_aware_join
from shoptally.scratch import cached, checkpoint, save_with_metrics
from shoptally.session import get_shuffle_partitions

EDGES_PER_SHARD = 200_000
_STEPS_PER_CHECKPOINT = 5


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm does not converge within the step limit."""


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_steps: int = 600,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return `(node, degree, score)` per node, given distinct edges `(a, b, weight)`, `a != b`.

    Stops when every score's relative residual is at most `tolerance`. The edges of a high-degree
    node are split across tasks in shards of about `links_per_shard`.
    """
    arcs = checkpoint(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )
    degrees = arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("out")
    )
    nodes, stats = save_with_metrics(
        checkpoint, degrees, nodes="count(*)", arcs="sum(degree)", widest="max(degree)"
    )
    if not stats["nodes"]:
        return nodes.selectExpr("node", "degree", "0D AS score")

    walk = _RandomWalk(arcs, nodes, stats, damping, links_per_shard)
    initial_score = f"1D / {stats['nodes']}"
    state = nodes.selectExpr(
        "node", "degree", f"{initial_score} AS score", f"{initial_score} AS previous"
    )
    with cached(walk.routes):
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        walk.routes.count()
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = walk.step(state)
            state, metrics = save_with_metrics(
                checkpoint, state, error="max(try_divide(error, abs(score)))"
            )
            if metrics["error"] <= tolerance:
                return state.select("node", "degree", "score")
    raise ConvergenceError(f"PageRank did not reach {tolerance} in {max_steps} steps")


class _RandomWalk:
    """The transition probabilities (`routes`) and score update (`step`) for PageRank.

    Each node also has a zero-weight self-loop. It carries the node's own state into the next
    step, which avoids a second join.
    """

    def __init__(
        self,
        arcs: DataFrame,
        nodes: DataFrame,
        stats: dict,
        damping: float,
        links_per_shard: int,
    ) -> None:
        spark = arcs.sparkSession
        target_partitions = max(
            spark.sparkContext.defaultParallelism, stats["arcs"] // links_per_shard
        )
        self._partitions = min(target_partitions, get_shuffle_partitions(spark))
        self._keys = (
            ["node", "shard"] if stats["widest"] > links_per_shard else ["node"]
        )
        self._shards = f"ceil(degree / {links_per_shard})"
        self._target = f"{(1 - damping) / stats['nodes']}D + {damping}D * inflow"
        self._overshoot = 2 / (1 + math.sqrt(1 - damping**2))

        transitions = skew_aware_join(arcs, nodes, ["node"]).selectExpr(
            "node",
            f"pmod(xxhash64(neighbour), {self._shards}) AS shard",
            "neighbour",
            "double(weight) / out AS share",
        )
        routes = transitions.union(nodes.selectExpr("node", "0L", "node", "0D"))
        self.routes = routes.repartition(self._partitions, *self._keys)

    def step(self, state: DataFrame) -> DataFrame:
        """Compute each node's next `score` and the residual (`error`) of its previous score."""
        if "shard" in self._keys:
            state = state.selectExpr(
                "*", f"explode(sequence(0L, {self._shards} - 1)) AS shard"
            )
        copartitioned_state = state.repartition(self._partitions, *self._keys).hint(
            "shuffle_hash"
        )
        state_cols = ("degree", "score", "previous")
        return (
            self.routes.join(copartitioned_state, self._keys)
            .groupBy("neighbour")
            .agg(
                F.expr("sum(share * score) AS inflow"),
                *(
                    F.expr(f"max(if(node = neighbour, {name}, NULL)) AS {name}")
                    for name in state_cols
                ),
            )
            .selectExpr(
                "neighbour AS node",
                "degree",
                f"previous + {self._overshoot}D * ({self._target} - previous) AS score",
                "score AS previous",
                f"abs({self._target} - score) AS error",
            )
        )
