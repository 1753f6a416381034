"""Naive single-machine reference implementations of the graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from itertools import count

Edges = Collection[tuple[str, str]]


def symmetrise_edges(edges: Edges) -> set[tuple[str, str]]:
    return {*edges, *((dst, src) for src, dst in edges)}


def pagerank(nodes: Collection[str], edges: Edges) -> dict[str, float]:
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(150):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            new_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = new_scores
    return scores


def components(nodes: Collection[str], edges: Edges) -> dict[str, str]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def modularity(edges: Edges, community: Mapping[str, str]) -> float:
    symmetric_edges = symmetrise_edges(edges)
    n_internal = sum(community[src] == community[dst] for src, dst in symmetric_edges)
    volumes = Counter(community[src] for src, _ in symmetric_edges)
    return n_internal / len(symmetric_edges) - sum(
        (volume / len(symmetric_edges)) ** 2 for volume in volumes.values()
    )


def spread(
    seeds: Mapping[str, str], edges: Edges, choose_label: Callable[[Counter], str]
) -> dict[str, tuple]:
    """Propagate seed labels and return ``(label, iteration, votes)`` for each reachable node."""
    labelled = {node: (label, 0, None) for node, label in seeds.items()}
    for iteration in count(1):
        votes = defaultdict(Counter)
        for src, dst in edges:
            if src in labelled and dst not in labelled:
                votes[dst][labelled[src][0]] += 1
        if not votes:
            break
        labelled |= {
            node: (choose_label(counts), iteration, counts[choose_label(counts)])
            for node, counts in votes.items()
        }
    return labelled
