"""Test the skew-safe operators against equivalent naive implementations."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from chatterlens.operators.itemsets import (
    find_frequent_itemsets,
    generate_candidate_itemsets,
)
from chatterlens.operators.joins import (
    ROWS_PER_SALT_SETTING,
    PartitionedFacts,
    lookup_join,
)
from chatterlens.operators.ordering import with_position, with_running_totals
from chatterlens.operators.ranking import top_per_group
from chatterlens.operators.substrings import find_substrings
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 50)
    return spark.range(2_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.fixture(params=["split", "salted"])
def skew_handling(request, spark):
    """Configure AQE to treat a partition of a few hundred rows as skewed, or disable AQE."""
    aqe_conf = {
        "spark.sql.adaptive.enabled": str(request.param == "split"),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, aqe_conf):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, skew_handling, how):
    facts_df = skewed.union(
        make_df(spark, [(None, -n) for n in range(9)], "key bigint, id bigint")
    )
    lookup_rows = [(0, "hot"), (0, "twice"), (1, "one"), (99, "unused"), (None, "null")]
    lookup_df = make_df(spark, lookup_rows, "key int, name string")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(skewed, skew_handling):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], ["id"])
    rows = collect_sorted_rows(joined_df.select("*", spark_partition_id()))
    partition_counts = Counter(
        partition_id for key, *_, partition_id in rows if key == 0
    )
    assert len(partition_counts) >= 6 and max(partition_counts.values()) < 350


def test_partitioned_facts_distribute_hot_key_and_join_without_reshuffle(spark, skewed):
    with PartitionedFacts(skewed, ["key"], ["id"]) as facts:
        joined_df = facts.join(spark.range(50).toDF("key"))
        plan_above_cache = get_physical_plan(joined_df).partition("InMemoryTableScan")[
            0
        ]
        assert "Join" in plan_above_cache and "Exchange" not in plan_above_cache
        rows = collect_sorted_rows(joined_df.select("key", spark_partition_id()))
    partition_counts = Counter(partition_id for key, partition_id in rows if key == 0)
    assert (
        len(rows) == 2_000
        and len(partition_counts) >= 6
        and max(partition_counts.values()) < 350
    )


def test_small_fact_table_uses_at_most_one_partition_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    facts_df = spark.range(1_000).withColumn("key", col("id"))
    conf = {
        "spark.sql.shuffle.partitions": str(10 * n_cores),
        ROWS_PER_SALT_SETTING: "1000",
    }
    with settings(spark, conf), PartitionedFacts(facts_df, ["key"], ["id"]) as facts:
        joined_df = facts.join(spark.range(1_000).toDF("key").hint("shuffle_hash"))
        partition_ids = collect_sorted_rows(joined_df.select(spark_partition_id()))
    assert len(partition_ids) == 1_000 and len(set(partition_ids)) <= n_cores


def test_positions_and_running_totals_match_window_functions(skewed):
    window_spec = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = skewed.withColumn("position", row_number().over(window_spec))
    assert collect_sorted_rows(
        with_position(skewed, [desc("id")], ["key"])
    ) == collect_sorted_rows(expected_df)
    expected_df = skewed.select(
        "*", F.sum("id").over(window_spec), F.sum("id").over(Window.partitionBy("key"))
    )
    totals_df = with_running_totals(skewed, [desc("id")], {"ids": "id"}, ["key"])
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


def test_top_per_group_limits_rows_before_shuffle(spark, skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 3)
    plan_below_shuffle = get_physical_plan(top_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in plan_below_shuffle
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert collect_sorted_rows(
            top_per_group(skewed, ["key"], ["id"], 3)
        ) == collect_sorted_rows(top_df)


@pytest.mark.parametrize("alphabet", ["ab", "ab_ ]^\\-é🙂\n"])
def test_substring_join_matches_brute_force(spark, alphabet):
    rng = Random(3)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(60)]
    substrings = {
        text[rng.randrange(40) :][: rng.randrange(1, 40)] for text in texts * 2
    }
    patterns = (substrings | {pattern[::-1] for pattern in substrings}) - {""}
    texts_df = make_df(spark, enumerate(texts), "id int, text string")
    matches_df = find_substrings(
        texts_df, "text", "id", make_df(spark, zip(patterns), "needle string")
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (i, p) for i, t in enumerate(texts) for p in patterns if p in t
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    baskets = [rng.choices("aaabbcdefgh", k=rng.randrange(8)) for _ in range(120)]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(set(basket)), size)
    )
    itemsets_df = find_frequent_itemsets(
        make_df(spark, zip(baskets), "items array<string>"), 4, 3, Fraction(1, 25)
    )
    n_nonempty = sum(map(bool, baskets))
    expected = sorted(
        (list(subset), n) for subset, n in subset_counts.items() if n * 25 >= n_nonempty
    )
    assert collect_sorted_rows(itemsets_df.select("items", "n")) == expected


def test_candidate_pairs_for_large_basket_are_distributed_across_partitions(spark):
    items_df = spark.range(2_000).selectExpr(
        "0 AS basket", "1 AS weight", "array(id) AS items"
    )
    partition_counts = dict(
        collect_sorted_rows(
            generate_candidate_itemsets(items_df).groupBy(spark_partition_id()).count()
        )
    )
    assert (
        sum(partition_counts.values()) == 1_999_000
        and max(partition_counts.values()) < 500_000
    )
