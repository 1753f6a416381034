"""Building blocks shared by the graph algorithms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    posexplode,
    struct,
)

from chatterlens.operators.joins import lookup_join
from chatterlens.storage.scratch import Scratch


def to_undirected_links(edges: DataFrame) -> DataFrame:
    """Add the reverse of every edge and deduplicate the result."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, backward))).distinct()


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``in_degree`` and ``out_degree`` for every node, including isolated nodes."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    return (
        endpoints.unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count_if(col("end") == 1).alias("in_degree"),
            count_if(col("end") == 0).alias("out_degree"),
        )
    )


def with_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node column to both endpoints of each edge as ``src_<column>`` and ``dst_<column>``."""
    src_values, dst_values = (
        nodes.select(
            col("node").alias(endpoint), col(column).alias(f"{endpoint}_{column}")
        )
        for endpoint in ("src", "dst")
    )
    edges = lookup_join(edges, src_values, ["src"], spread_by=["dst"])
    return lookup_join(edges, dst_values, ["dst"], spread_by=["src"])


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each endpoint with its ``group`` and drop the resulting self-loops."""
    with_groups = with_endpoint_values(edges, groups, "group").drop("src", "dst")
    contracted = with_groups.withColumnsRenamed(
        {"src_group": "src", "dst_group": "dst"}
    )
    return contracted.filter(col("src") != col("dst"))


def resolve_top_level_groups(
    levels: Sequence[DataFrame], scratch: Scratch
) -> DataFrame:
    """Map each ``node`` of the first level to its top-level ``group``.

    Each level's groups are the next level's nodes. Levels get smaller, so they are joined in
    reverse order and the largest is read only once.
    """
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        lookup = resolved.select(
            col("node").alias("group"), col("group").alias("outer")
        )
        joined = lookup_join(level, lookup, ["group"], spread_by=["node"], how="left")
        resolved = joined.select("node", coalesce("outer", "group").alias("group"))
    return scratch.save(resolved.select("node", "group"))
