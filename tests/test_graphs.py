"""Test the iterative graph analyses against brute-force implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from typing import NamedTuple

import pytest

from chatterlens.operators.graph.communities import find_communities
from chatterlens.operators.graph.components import connected_components
from chatterlens.operators.graph.forests import find_roots
from chatterlens.operators.graph.pagerank import pagerank
from chatterlens.operators.graph.waves import smallest_label, propagate_labels
from chatterlens.plans.network import mentions
from tests import brute_force
from tests.support import make_df, collect_sorted_rows, query_reference_rows

NODES = "node string"
EDGES = "src string, dst string"


class Graph(NamedTuple):
    data_dir: str
    nodes: set[str]
    edges: set[tuple[str, str]]


def build_induced_subgraph(data_dir: str, table: str) -> Graph:
    nodes = {handle for (handle,) in query_reference_rows(data_dir, table, "handle")}
    mention_edges = query_reference_rows(data_dir, "mention_edges", "author, mentioned")
    return Graph(
        data_dir, nodes, {edge for edge in mention_edges if nodes.issuperset(edge)}
    )


@pytest.fixture(params=["sample", "odd"])
def graph(request, samples, odd_data):
    if request.param == "sample":
        return build_induced_subgraph(str(samples / "sf0.01"), "real_profiles")
    request.getfixturevalue("as_if_large")
    return build_induced_subgraph(odd_data, "real_profiles")


def test_influence(spark, graph):
    rows = collect_sorted_rows(mentions.mention_influence(spark, graph.data_dir))
    expected = brute_force.pagerank(graph.nodes, graph.edges)
    assert {row[0]: row[3] for row in rows} == pytest.approx(expected, rel=0.01)
    assert sum(row[3] for row in rows) == pytest.approx(1)
    out_degrees, in_degrees = (
        Counter(endpoints) for endpoints in zip(*graph.edges, strict=True)
    )
    assert [row[:3] for row in rows] == sorted(
        (n, in_degrees[n], out_degrees[n]) for n in graph.nodes
    )


def test_components(spark, graph):
    expected = brute_force.components(graph.nodes, graph.edges)
    sizes = Counter(expected.values())
    rows = collect_sorted_rows(mentions.mention_components(spark, graph.data_dir))
    assert rows == sorted(
        (node, label, sizes[label]) for node, label in expected.items()
    )


def test_communities(spark, graph):
    rows = collect_sorted_rows(mentions.mention_communities(spark, graph.data_dir))
    degrees = Counter(src for src, _ in brute_force.symmetrise_edges(graph.edges))
    assert [row[:2] for row in rows] == sorted(degrees.items())
    community_by_node = {node: label for node, _, label in rows}
    component_by_node = brute_force.components(graph.nodes, graph.edges)
    for node, label in community_by_node.items():
        assert (
            community_by_node[label] == label <= node
            and component_by_node[label] == component_by_node[node]
        )
    assert brute_force.modularity(graph.edges, community_by_node) >= 0.2


def test_cohort_reach(spark, graph):
    cohort_flags = query_reference_rows(
        graph.data_dir, "real_profiles", "handle, in_cohort"
    )
    reached = brute_force.spread(
        {h: h for h, in_cohort in cohort_flags if in_cohort}, graph.edges, min
    )
    expected = [
        (node, *reached.get(node, (None, None))[1::-1]) for node in sorted(graph.nodes)
    ]
    assert collect_sorted_rows(mentions.cohort_reach(spark, graph.data_dir)) == expected


def test_location_inference(spark, graph):
    author_graph = build_induced_subgraph(graph.data_dir, "real_tweets")
    known_locations = {
        h: loc
        for h, loc in query_reference_rows(graph.data_dir, "homes", "handle, location")
        if loc
    }
    inferred_locations = brute_force.spread(
        known_locations,
        brute_force.symmetrise_edges(author_graph.edges),
        lambda votes: max(votes, key=lambda location: (votes[location], location)),
    )
    unlabelled_nodes = sorted(author_graph.nodes - set(known_locations))
    expected = [
        (node, *inferred_locations.get(node, [None] * 3)) for node in unlabelled_nodes
    ]
    assert (
        collect_sorted_rows(mentions.location_inference(spark, graph.data_dir))
        == expected
    )


def test_pagerank_with_hub_linking_to_sink_cycles(spark, scratch):
    edges = {
        *pairwise("aba"),
        *pairwise("cdec"),
        ("hub", "a"),
        ("hub", "c"),
        ("hub", "end"),
    }
    edges |= {(f"fan{n}", "hub") for n in range(200)}
    nodes = {node for edge in edges for node in edge}
    scores_df = pagerank(
        make_df(spark, zip(nodes), NODES), make_df(spark, edges, EDGES), scratch
    )
    expected = brute_force.pagerank(nodes, edges)
    assert dict(
        collect_sorted_rows(scores_df.select("node", "score"))
    ) == pytest.approx(expected, rel=0.01)


def test_long_chain_is_single_component(spark, scratch):
    nodes = [f"{n:03}" for n in range(400)]
    edges_df = make_df(
        spark, brute_force.symmetrise_edges(list(pairwise(nodes))), EDGES
    )
    components_df = connected_components(
        make_df(spark, zip(nodes), NODES), edges_df, scratch
    )
    assert collect_sorted_rows(components_df) == [(node, "000", 400) for node in nodes]


def test_find_roots_resolves_deep_chain(spark):
    parents_df = make_df(
        spark, [(n, n - 1) for n in range(700)], "node bigint, parent bigint"
    )
    assert collect_sorted_rows(find_roots(parents_df)) == [
        (n, 0, n) for n in range(700)
    ]


def test_label_propagation_reaches_end_of_chain(spark, scratch):
    nodes = [f"{n:02}" for n in range(20)]
    seeds_df = make_df(spark, [("00", "start")], "node string, label string")
    edges_df = make_df(
        spark, brute_force.symmetrise_edges(list(pairwise(nodes))), EDGES
    )
    reached_df = propagate_labels(seeds_df, edges_df, smallest_label, scratch).select(
        "wave", "node"
    )
    assert collect_sorted_rows(reached_df) == list(enumerate(nodes))


def test_community_detection_separates_bridged_cliques(spark, scratch):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abcd"]
    edges = {pair for clique in cliques for pair in combinations(clique, 2)}
    edges |= set(pairwise(clique[0] for clique in cliques))
    result = find_communities(
        make_df(spark, brute_force.symmetrise_edges(edges), EDGES), scratch
    )
    community_by_node = dict(
        collect_sorted_rows(result.members.select("node", "community"))
    )
    assert community_by_node == {
        node: clique[0] for clique in cliques for node in clique
    }
    assert result.modularity == pytest.approx(
        brute_force.modularity(edges, community_by_node)
    )
