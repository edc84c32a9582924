"""Reference implementations of connected components (BFS) and random walk scores (dense matrix powers)."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return each component as a sorted node list, ordered by descending size and then by smallest node."""
    neighbours = defaultdict(set)
    visited = set()
    components = []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        if start not in visited:
            visited.add(start)
            components.append(members := [start])
            for node in members:
                members += (discovered := neighbours[node] - visited)
                visited |= discovered
    return sorted(map(sorted, components), key=lambda members: -len(members))


def compute_random_walk_scores(edges: list[tuple]) -> dict:
    """Score nodes from (source, target, weight) edges. A null target teleports uniformly within the component."""
    nodes = {node for edge in edges for node in edge[:2]} - {None}
    scores = {}
    for members in find_connected_components(
        nodes, [edge[:2] for edge in edges if None not in edge and edge[2]]
    ):
        node_index = {node: i for i, node in enumerate(members)}
        weights = np.zeros((len(members),) * 2)
        for source, target, weight in edges:
            if source in node_index and weight:
                target_indices = (
                    list(node_index.values())
                    if target is None
                    else [node_index[target]]
                )
                weights[node_index[source], target_indices] += weight / len(
                    target_indices
                )
        weights[weights.sum(axis=1) == 0] = 1
        transition = np.eye(len(members)) + weights / weights.sum(axis=1, keepdims=True)
        for _ in range(40):
            transition = transition @ transition
            transition /= transition.sum(axis=1, keepdims=True)
        scores |= zip(members, transition.sum(axis=0).tolist())
    return scores
