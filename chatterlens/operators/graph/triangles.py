"""Exact triangle counting by intersecting degree-ordered adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    try_divide,
)

from chatterlens.functions.values import total
from chatterlens.operators.graph.edges import degrees, with_endpoint_values
from chatterlens.operators.joins import lookup_join
from chatterlens.storage.scratch import Scratch


def triangle_counts(nodes: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node``, ``degree``, ``n_triangles`` and the local ``clustering`` coefficient.

    Each adjacency list holds only higher-degree neighbours. With ``m`` links, no list is longer
    than ``sqrt(2m)`` and a hub's list is nearly empty, so a hub's neighbours are never collected or
    paired. Each triangle is found once, from the lists of its two lower-degree nodes.
    """
    node_degrees = degrees(nodes, links).select(
        "node", col("out_degree").alias("degree")
    )
    node_degrees = scratch.save(node_degrees)
    adjacency = scratch.save(_higher_degree_neighbours(links, node_degrees))
    dst_adjacency = adjacency.select(
        col("src").alias("dst"), col("higher").alias("theirs")
    )
    oriented_edges = adjacency.withColumn("dst", explode("higher"))
    triangles = lookup_join(
        oriented_edges, dst_adjacency, ["dst"], spread_by=["src"]
    ).select("src", "dst", explode(array_intersect("higher", "theirs")).alias("apex"))
    vertices = triangles.select(explode(array("src", "dst", "apex")).alias("node"))
    counts = (
        node_degrees.unionByName(
            vertices.withColumn("found", lit(1)), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), total("found").alias("n_triangles"))
    )
    degree = col("degree").cast("double")
    clustering = try_divide(2 * col("n_triangles"), degree * (degree - 1))
    return counts.withColumn("clustering", coalesce(clustering, lit(0.0)))


def _higher_degree_neighbours(links: DataFrame, node_degrees: DataFrame) -> DataFrame:
    src_degree = col("src_degree")
    dst_degree = col("dst_degree")
    is_ascending = (src_degree < dst_degree) | (
        (src_degree == dst_degree) & (col("src") < col("dst"))
    )
    oriented_edges = with_endpoint_values(links, node_degrees, "degree").filter(
        is_ascending
    )
    return oriented_edges.groupBy("src").agg(collect_list("dst").alias("higher"))
