"""Reference PageRank implementation that solves the linear system directly."""

from __future__ import annotations

import numpy as np


def exact_page_rank(edges: list[tuple], damping: float = 0.85) -> list[tuple]:
    """Return `(node, degree, score)` sorted by node, given undirected edges `(a, b, weight)`."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    if not nodes:
        return []
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return list(zip(nodes, np.count_nonzero(weights, axis=0).tolist(), scores.tolist()))
