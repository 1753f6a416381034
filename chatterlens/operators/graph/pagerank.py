"""PageRank by power iteration, with a guaranteed error bound for every node."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from chatterlens.functions.values import total
from chatterlens.operators.graph.edges import degrees
from chatterlens.operators.joins import PartitionedFacts
from chatterlens.storage.scratch import Scratch

STEPS_PER_CHECKPOINT = 4


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    damping: float = 0.85,
    relative_error: float = 0.01,
) -> DataFrame:
    """Return ``node``, ``in_degree``, ``out_degree`` and PageRank ``score``. Scores sum to 1.

    Dangling nodes distribute their score uniformly, so each iteration gives every node the same
    ``base`` plus the contributions of its incoming edges. The true scores are proportional to the
    fixed point for any base. If no score changes by more than ``e * base`` between checkpoints,
    each is within a factor ``1 +- e`` of that fixed point, and has a relative error of at most
    ``2e / (1 - e)`` after normalisation. Iteration stops once this bound meets ``relative_error``.

    Closed cycles (rank sinks) converge only at the rate of the damping factor. Once they dominate
    the residual, their geometric series is summed in closed form (power extrapolation; Haveliwala
    et al., 2003).
    """
    if not 0 <= damping < 1 or relative_error <= 0:
        raise ValueError(
            "damping must lie in [0, 1) and relative_error must be positive"
        )
    decay = damping**STEPS_PER_CHECKPOINT
    score = col("score")
    delta = col("score") - col("previous")
    with PartitionedFacts(edges, ["src"], spread_by=["dst"]) as out_edges:
        initial_scores = degrees(nodes, edges).withColumn("score", lit(1.0))
        scores, metrics = scratch.save_measured(initial_scores, **_sums())
        residual, has_extrapolated = math.inf, False
        while metrics["n_nodes"]:
            base = (
                (1 - damping) * metrics["mass"] + damping * metrics["stranded"]
            ) / metrics["n_nodes"]
            previous, updated = scores, _run_power_iterations(
                scores, out_edges, base, damping
            )
            scores, metrics = scratch.save_measured(
                updated, change=F.max(F.abs(delta)), **_sums()
            )
            scratch.release(previous)
            if metrics["change"] <= base * relative_error / (2 + relative_error):
                break
            is_slow, residual = (
                metrics["change"] > 0.9 * decay * residual,
                metrics["change"],
            )
            if is_slow and not has_extrapolated:
                extrapolated = scores.withColumn(
                    "score", score + delta * decay / (1 - decay)
                )
                scores, metrics = scratch.save_measured(extrapolated, **_sums())
                has_extrapolated = True
        return scores.withColumn("score", score / metrics["mass"]).drop("previous")


def _sums() -> dict[str, Column]:
    return {
        "n_nodes": count("*"),
        "mass": total("score"),
        "stranded": total(when(col("out_degree") == 0, F.abs("score"))),
    }


def _run_power_iterations(
    initial_scores: DataFrame, out_edges: PartitionedFacts, base: float, damping: float
) -> DataFrame:
    """Chain several iterations in one query plan so that the scores are written only once.

    Each node's own row is aggregated with its incoming contributions, saving a join per iteration.
    """
    scores = initial_scores
    for _ in range(STEPS_PER_CHECKPOINT):
        contributions = scores.select(
            col("node").alias("src"), try_divide("score", "out_degree").alias("share")
        ).hint("shuffle_hash")
        incoming = out_edges.join(contributions).select(
            col("dst").alias("node"), "share"
        )
        scores = (
            initial_scores.unionByName(incoming, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("in_degree").alias("in_degree"),
                F.max("out_degree").alias("out_degree"),
                F.max("score").alias("previous"),
                (base + damping * total("share")).alias("score"),
            )
        )
    return scores
