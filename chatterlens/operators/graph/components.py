"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from chatterlens.operators.graph.edges import contract_edges, resolve_top_level_groups
from chatterlens.operators.joins import with_group_aggregates
from chatterlens.storage.scratch import Scratch


def connected_components(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and the component's ``size``.

    Each iteration groups every node under the lowest-hashing node among itself and its neighbours,
    then contracts the groups into nodes. This removes a constant fraction of the nodes on any
    graph, so even a long chain needs a logarithmic number of iterations, each smaller than the
    last. The first iteration orders by node ID instead, which immediately resolves any component
    whose members are all adjacent to its smallest node. The result reads from ``scratch``.
    """
    levels = [nodes.select("node", col("node").alias("group"))]
    representative = least(F.min("dst"), "src")
    while True:
        groups = links.groupBy("src").agg(representative.alias("group"))
        levels.append(scratch.save(groups.withColumnRenamed("src", "node")))
        remaining_links = contract_edges(links, levels[-1]).distinct()
        remaining_links, metrics = scratch.save_measured(
            remaining_links, n_links=count("*")
        )
        if len(levels) > 2:
            scratch.release(links)
        if not metrics["n_links"]:
            break
        links, seed = remaining_links, len(levels)
        representative = least(
            F.min(_random_priority("dst", seed)), _random_priority("src", seed)
        )["node"]
    members = resolve_top_level_groups(levels, scratch)
    components = with_group_aggregates(
        members, ["group"], ["node"], component=F.min("node"), size=count("*")
    )
    return components.select("node", "component", "size")


def _random_priority(node_col: str, seed: int) -> Column:
    """Build a (hash, node) sort key that varies with ``seed`` but is stable across retries."""
    return struct(
        xxhash64(node_col, lit(seed)).alias("draw"), col(node_col).alias("node")
    )
