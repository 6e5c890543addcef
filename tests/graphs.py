"""Exact reference implementations of graph algorithms for small inputs."""

from __future__ import annotations

import numpy as np


def exact_pagerank(edges: list[tuple], damping: float = 0.85) -> dict[int, float]:
    """Solve the full linear system for each node's PageRank, multiplied by the number of nodes."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transitions.T,
                np.full(len(nodes), 1 - damping),
            ),
        )
    )


def exact_components(edges: list[tuple]) -> list[tuple]:
    """Return each node with the minimum node id and the size of its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
