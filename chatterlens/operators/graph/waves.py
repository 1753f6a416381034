"""Breadth-first label propagation from seed nodes, one hop per iteration (wave)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatterlens.operators.joins import PartitionedFacts
from chatterlens.operators.ranking import first_per_key, last_per_key
from chatterlens.storage.scratch import Scratch

LabelSelector = Callable[[DataFrame], DataFrame]

WAVES_PER_TABLE = 16


def smallest_label(offers: DataFrame) -> DataFrame:
    """Select the smallest candidate label for each node."""
    return first_per_key(offers, ["node"], ["label"])


def most_common_label(offers: DataFrame) -> DataFrame:
    """Select the label with the most votes for each node, breaking ties by the largest label."""
    return last_per_key(offers, ["node"], ["votes", "label"])


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, select_label: LabelSelector, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``label``, ``votes`` and ``wave`` for every node reachable from a seed.

    ``seeds`` has ``node`` and ``label`` columns and is wave 0. Each node is labelled once, when
    first reached, and ``votes`` counts the edges that propagated its label in that wave. Only the
    current frontier propagates labels, and iteration stops when no new nodes are reached. Edges are
    shuffled once, and the per-wave tables are periodically compacted to keep the query plan small.
    """
    initial_cols = {"votes": lit(None).cast("bigint"), "wave": lit(0)}
    with PartitionedFacts(edges, ["src"], spread_by=["dst"]) as out_edges:
        frontiers = [
            scratch.save(seeds.select("node", "label").withColumns(initial_cols))
        ]
        for hop in count(1):
            labelled = reduce(DataFrame.unionByName, frontiers)
            candidates = (
                out_edges.join(frontiers[-1].select(col("node").alias("src"), "label"))
                .groupBy(col("dst").alias("node"), "label")
                .agg(F.count("*").alias("votes"))
            )
            newly_labelled = select_label(candidates).join(
                labelled, "node", "left_anti"
            )
            next_frontier, metrics = scratch.save_measured(
                newly_labelled.withColumn("wave", lit(hop)), n_nodes=F.count("*")
            )
            if not metrics["n_nodes"]:
                break
            if len(frontiers) == WAVES_PER_TABLE:
                frontiers, old_frontiers = [scratch.save(labelled)], frontiers
                scratch.release(*old_frontiers)
            frontiers.append(next_frontier)
        return labelled
