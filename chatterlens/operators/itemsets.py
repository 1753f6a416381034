"""Level-wise frequent itemset mining (AprioriTid; Agrawal and Srikant, 1994)."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    product,
    sequence,
    size,
    sort_array,
    when,
)

from chatterlens.functions.values import total
from chatterlens.operators.joins import lookup_join
from chatterlens.storage.scratch import Scratch, materialise

SUFFIXES_PER_BLOCK = 128


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_count: int, min_support: Fraction
) -> DataFrame:
    """Return ``items``, ``n`` and ``lift`` for frequent itemsets of 2 to ``max_size`` items.

    ``baskets`` has one array column, ``items``; empty baskets are ignored. Identical baskets are
    deduplicated and weighted by their count. Each candidate of size k is built from two frequent
    itemsets of size k - 1 in the same basket, so infrequent items are never combined. Unlike
    FP-growth, this stops at ``max_size``, so a long, frequent basket does not yield all its subsets.
    """
    items = sort_array(array_distinct("items")).alias("items")
    weighted_baskets = baskets.groupBy(items).agg(count("*").alias("weight"))
    with Scratch(baskets.sparkSession) as scratch:
        weighted_baskets, metrics = scratch.save_measured(
            weighted_baskets.withColumn("basket", monotonically_increasing_id()),
            n_baskets=total(when(size("items") > 0, col("weight"))),
        )
        n_baskets = metrics["n_baskets"]
        threshold = max(min_count, math.ceil(n_baskets * min_support))
        candidates = weighted_baskets.withColumn("item", explode("items")).select(
            "basket", "weight", array("item").alias("items")
        )
        levels = [scratch.save(_filter_by_support(candidates, threshold))]
        while len(levels) < max_size:
            candidates = generate_candidate_itemsets(
                lookup_join(candidates, levels[-1], ["items"], ["basket"], "left_semi")
            )
            if len(levels) + 1 < max_size:
                candidates = scratch.save(candidates)
            levels.append(scratch.save(_filter_by_support(candidates, threshold)))
        itemsets = reduce(DataFrame.unionByName, levels[1:])
        return materialise(_with_lift(itemsets, levels[0], n_baskets))


def _filter_by_support(candidates: DataFrame, threshold: int) -> DataFrame:
    return (
        candidates.groupBy("items")
        .agg(F.sum("weight").alias("n"))
        .filter(col("n") >= threshold)
    )


def generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Within each ``basket``, combine pairs of itemsets that differ only in their last item.

    The suffixes are split into blocks, and the block pairs are repartitioned before being
    exploded, so a very large basket is spread across all tasks.
    """
    prefix = F.slice("items", 1, size("items") - 1).alias("stem")
    suffixes = sort_array(collect_list(element_at("items", -1))).alias("endings")
    n_suffixes = size("endings")
    block_size = lit(SUFFIXES_PER_BLOCK)
    n_partitions = int(itemsets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        itemsets.groupBy("basket", "weight", prefix)
        .agg(suffixes)
        .filter(n_suffixes > 1)
        .withColumn("start", explode(sequence(lit(1), n_suffixes, block_size)))
        .withColumn("later_start", explode(sequence("start", n_suffixes, block_size)))
        .withColumn("firsts", F.slice("endings", "start", block_size))
        .withColumn("endings", F.slice("endings", "later_start", block_size))
        .repartition(n_partitions, "basket", "stem", "start", "later_start")
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("endings"))
        .filter(col("first") < col("second"))
        .select(
            "basket", "weight", concat("stem", array("first", "second")).alias("items")
        )
    )


def _with_lift(itemsets: DataFrame, singletons: DataFrame, n_baskets: int) -> DataFrame:
    """Add ``lift``, the ratio of an itemset's support to that expected for independent items."""
    support = col("n") / n_baskets
    item_support = singletons.select(
        element_at("items", 1).alias("item"), support.alias("share")
    )
    joined = lookup_join(
        itemsets.withColumn("item", explode("items")), item_support, ["item"], ["items"]
    )
    return joined.groupBy("items", "n").agg((support / product("share")).alias("lift"))
