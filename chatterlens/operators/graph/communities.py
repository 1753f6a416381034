"""Community detection using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring group with the highest modularity gain. Once the remaining gain is
small, the groups are contracted into the nodes of a smaller graph and the process repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, pmod, struct, when, xxhash64

from chatterlens.functions.values import sum_columns, total
from chatterlens.operators.graph.edges import resolve_top_level_groups
from chatterlens.operators.joins import (
    PartitionedFacts,
    lookup_join,
    with_group_aggregates,
)
from chatterlens.storage.scratch import Scratch

MOVE_SAMPLE_PERCENT = 60


@dataclass(frozen=True)
class Communities:
    """Community assignments and their modularity.

    ``members`` has ``node``, ``degree`` and ``community`` (the community's smallest node ID).
    ``converged`` is false if the last level hit the sweep limit before its estimated gain fell
    below the threshold.
    """

    members: DataFrame
    modularity: float
    converged: bool


def find_communities(
    links: DataFrame, scratch: Scratch, min_gain: float = 0.02, max_sweeps: int = 8
) -> Communities:
    """Assign every node with at least one link to a community.

    A level ends when its estimated modularity gain falls below ``min_gain``, or after
    ``max_sweeps``. The algorithm stops at the first level that gains less than ``min_gain``.
    """
    node_degrees = links.groupBy(col("src").alias("node")).agg(
        count("*").alias("degree")
    )
    node_degrees, metrics = scratch.save_measured(node_degrees, volume=total("degree"))
    graph = _Graph(
        node_degrees, links.withColumn("weight", lit(1)), max(metrics["volume"], 1)
    )
    levels: list[DataFrame] = []
    modularity = 0.0
    while True:
        with PartitionedFacts(graph.links, ["dst"], spread_by=["src"]) as neighbours:
            groups, converged = _move_nodes(
                graph, neighbours, scratch, min_gain, max_sweeps
            )
            contracted_graph, new_modularity = _merge_groups(
                graph, groups, neighbours, scratch
            )
        scratch.release(graph.links)
        graph = contracted_graph
        gain = new_modularity - modularity
        if gain > 0 or not levels:
            levels.append(groups)
            modularity = new_modularity
        if gain < min_gain:
            break
    members = resolve_top_level_groups(levels, scratch)
    labelled = with_group_aggregates(
        members, ["group"], ["node"], community=F.min("node")
    )
    members = labelled.join(node_degrees, "node").select("node", "degree", "community")
    return Communities(members, modularity, converged)


@dataclass(frozen=True)
class _Graph:
    """A weighted graph: nodes with ``degree``, links with ``weight``, and the total degree."""

    nodes: DataFrame
    links: DataFrame
    volume: int


def _move_nodes(
    graph: _Graph,
    neighbours: PartitionedFacts,
    scratch: Scratch,
    min_gain: float,
    max_sweeps: int,
) -> tuple[DataFrame, bool]:
    """Run the local moving phase and return each node's ``group`` and a convergence flag."""
    groups = with_volume = graph.nodes.withColumns(
        {"group": col("node"), "volume": col("degree")}
    )
    for sweep in range(max_sweeps):
        new_groups = _run_sweep(with_volume, neighbours, graph.volume, sweep)
        new_groups, metrics = scratch.save_measured(
            new_groups, promised=total("promised")
        )
        scratch.release(groups)
        groups = new_groups
        if 2 * metrics["promised"] / graph.volume < min_gain:
            return groups, True
        with_volume = with_group_aggregates(
            groups, ["group"], ["node"], volume=F.sum("degree")
        )
    return groups, False


def _run_sweep(
    groups: DataFrame, neighbours: PartitionedFacts, volume: int, sweep: int
) -> DataFrame:
    """Move a random sample of nodes to their best group.

    Moving all nodes at once would make neighbours swap groups indefinitely. Each group's ``volume``
    is joined to the links together with the node assignments, which avoids another large join.
    """
    neighbour_groups = neighbours.join(
        groups.select(col("node").alias("dst"), "group", "volume")
    )
    own_groups = groups.select("node", "group", "volume", lit(0).alias("weight"))
    candidates = (
        neighbour_groups.select(col("src").alias("node"), "group", "volume", "weight")
        .unionByName(own_groups)
        .groupBy("node", "group", "volume")
        .agg(*sum_columns("weight"))
    )
    current_groups = groups.select("node", "degree", col("group").alias("current"))
    candidates = lookup_join(candidates, current_groups, ["node"], ["group"])

    is_current = col("group") == col("current")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - volume_without_node / volume * col("degree")
    best_moves = candidates.groupBy("node", "degree", "current").agg(
        max_by("group", struct(gain, is_current, xxhash64("group"))).alias("best"),
        (F.max(gain) - F.max(when(is_current, gain))).alias("promised"),
    )
    is_sampled = pmod(xxhash64("node", lit(sweep)), lit(100)) < MOVE_SAMPLE_PERCENT
    new_group = when(is_sampled, col("best")).otherwise(col("current"))
    return best_moves.select("node", "degree", new_group.alias("group"), "promised")


def _merge_groups(
    graph: _Graph, groups: DataFrame, neighbours: PartitionedFacts, scratch: Scratch
) -> tuple[_Graph, float]:
    """Contract each group into one node and return the new graph and the grouping's modularity."""
    volume_fraction = col("degree") / graph.volume
    nodes, node_metrics = scratch.save_measured(
        groups.groupBy(col("group").alias("node")).agg(*sum_columns("degree")),
        expected_between=total(volume_fraction * (1 - volume_fraction)),
    )
    src_groups, dst_groups = (
        groups.select(
            col("node").alias(endpoint), col("group").alias(f"{endpoint}_group")
        )
        for endpoint in ("src", "dst")
    )
    links, link_metrics = scratch.save_measured(
        lookup_join(neighbours.join(dst_groups), src_groups, ["src"], ["dst"])
        .filter(col("src_group") != col("dst_group"))
        .groupBy(col("src_group").alias("src"), col("dst_group").alias("dst"))
        .agg(*sum_columns("weight")),
        between=total("weight") / graph.volume,
    )
    return (
        _Graph(nodes, links, graph.volume),
        node_metrics["expected_between"] - link_metrics["between"],
    )
