"""Connected components of an undirected graph, given as edges `(a, b)`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.joins import skew_aware_join
from shoptally.scratch import save_with_count, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component, size)` per node in `edges`; a component's ID is its lowest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, which shrinks any graph by a constant fraction on average. The
    number of passes is logarithmic in the number of nodes, regardless of the graph's diameter.
    """
    edges = materialize(edges.select("a", "b"))
    merges = []
    while True:
        merges.append(_find_merge_targets(edges, seed=len(merges)))
        edges, edge_count = save_with_count(
            materialize, _contract_edges(edges, merges[-1])
        )
        if not edge_count:
            break

    labels = merges.pop()
    for merge in reversed(merges):
        final_targets = labels.selectExpr("node AS target", "target AS final")
        labels = skew_aware_join(merge, final_targets, ["target"], "left").selectExpr(
            "node", "coalesce(final, target) AS target"
        )
    labels = materialize(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_join(labels, components, ["target"]).select(
        "node", "component", "size"
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS best"))
        .selectExpr(
            "node",
            f"if(xxhash64(best, {seed}) < xxhash64(node, {seed}), best, node) AS target",
        )
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in "ab":
        targets = merges.selectExpr(f"node AS {endpoint}", f"target AS to_{endpoint}")
        edges = skew_aware_join(edges, targets, [endpoint])
    return (
        edges.filter("to_a != to_b")
        .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
        .distinct()
    )
