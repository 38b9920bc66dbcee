"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neither step adds edges,
and a long chain converges in a logarithmic number of steps. The neighbours of a high-degree node
are never collected: their minimum is aggregated and joined back, so Spark can split skewed keys.
Those joins involve only nodes that are not yet a star's leaf or centre, a set that shrinks quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.frames import save
from shoptally.scratch import save_with_count


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node reachable through the edges (`a`, `b`).

    Roots themselves have no row. Self-loops and duplicate edges are ignored.
    """
    oriented_edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = save(oriented_edges.distinct())
    while True:
        unconverged_nodes, n_unconverged = save_with_count(
            save, _find_unconverged_nodes(edges)
        )
        if not n_unconverged:
            return edges.selectExpr("high AS node", "low AS root")
        edges = save(_small_star(_large_star(edges, unconverged_nodes)))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with degree > 1 and a smaller neighbour, with the minimum neighbour as `least`."""
    return (
        edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lesser)")
        .groupBy("node")
        .agg(F.min("lesser").alias("least"), F.count("*").alias("degree"))
        .filter("least IS NOT NULL AND degree > 1")
        .drop("degree")
    )


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    joined = edges.join(
        unconverged_nodes.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    neighbour_bounds = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("most")
    )
    joined = edges.join(
        save(neighbour_bounds.filter("least < most").drop("most")), "high", "left"
    )
    endpoint_exprs = (
        "if(low > least, low, high) AS high",
        "coalesce(least, low) AS low",
    )
    return joined.selectExpr(*endpoint_exprs).distinct()
