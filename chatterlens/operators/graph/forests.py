"""Find the root and depth of every node in a forest using pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from chatterlens.operators.joins import lookup_join
from chatterlens.storage.scratch import Scratch, materialise


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for a materialised table of ``node`` and ``parent``.

    The input must be acyclic. A node whose parent is null or unknown is a root. Each iteration
    replaces a node's pointer with its ancestor's pointer, so a chain of depth ``d`` takes
    ``log2(d)`` iterations. Roots and already resolved nodes are skipped.
    """
    is_unresolved = ~col("at_root")
    node = col("node")
    valid_parents = parents.select(node.alias("parent"))
    children = lookup_join(
        parents.dropna(), valid_parents, ["parent"], ["node"], "left_semi"
    )
    initial_cols = {"ancestor": col("parent"), "depth": lit(1), "at_root": lit(False)}
    with Scratch(parents.sparkSession) as scratch:
        pointers = children.withColumns(initial_cols).drop("parent")
        resolved: list[DataFrame] = []
        while True:
            pointers, metrics = scratch.save_measured(
                pointers, n_open=count_if(is_unresolved)
            )
            descendants = reduce(DataFrame.unionByName, resolved, pointers)
            if not metrics["n_open"]:
                break
            resolved.append(pointers.filter(~is_unresolved))
            pointers = _jump_pointers(pointers.filter(is_unresolved), descendants)
        joined = parents.join(descendants, "node", "left").fillna({"depth": 0})
        return materialise(
            joined.select(node, coalesce("ancestor", node).alias("root"), "depth")
        )


def _jump_pointers(pointers: DataFrame, descendants: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. An ancestor missing from ``descendants`` is a root."""
    next_hops = descendants.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("onward"),
    )
    return lookup_join(
        pointers, next_hops, ["ancestor"], spread_by=["node"], how="left"
    ).select(
        "node",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        coalesce("onward.at_root", lit(True)).alias("at_root"),
    )
