"""Approximate distinct counts of handles and words by location, day and hashtag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    when,
)

from chatterlens.functions.sketches import (
    estimate_cardinality,
    estimate_intersection_size,
    estimate_union_size,
    build_sketch,
    union_of,
)
from chatterlens.functions.text import words
from chatterlens.operators.summaries import summarise
from chatterlens.plans.tweets.hashtags import explode_hashtags
from chatterlens.sources.profiles import load_profiles, join_home_location
from chatterlens.sources.tweets import dated_tweets, load_tweets, real_tweets
from chatterlens.storage.scratch import new_scratch_path, materialise
from chatterlens.storage.tables import write_table

DAILY_SCHEMA = "day date, n_tweets bigint, handles binary"
TOP_K_HASHTAGS = 50


def estimate_location_totals(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute exact ``n_tweets`` and approximate distinct handle and word counts per location.

    To compute all three in one pass, each tweet and its author are counted only on its first word's row.
    """
    location_words = join_home_location(real_tweets(tweets), profiles).select(
        "location", "handle", posexplode_outer(words("text")).alias("place", "word")
    )
    author = when(coalesce("place", lit(0)) == 0, col("handle"))
    totals = summarise(
        location_words,
        ["location"],
        n_tweets=(count(author), F.sum),
        approx_handles=(build_sketch(author), union_of),
        approx_words=(build_sketch("word"), union_of),
    )
    return totals.withColumns(
        {
            name: estimate_cardinality(name)
            for name in ("approx_handles", "approx_words")
        }
    )


def store_daily_summaries(tweets: DataFrame, path: str) -> DataFrame:
    """Write each day's tweet count and a sketch of its distinct handles to ``path``."""
    daily_summaries = summarise(
        dated_tweets(tweets).select("day", "handle"),
        ["day"],
        n_tweets=(count("*"), F.sum),
        handles=(build_sketch("handle"), union_of),
    )
    return write_table(daily_summaries, path, DAILY_SCHEMA)


def rolling_active_handles(
    summaries: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate ``active_<n>d``, the distinct handles in the ``n`` days ending on each summarised day."""
    day_offset = col("age")
    exploded = summaries.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
    )
    active_counts = [
        estimate_cardinality(union_of(when(day_offset < n_days, col("handles")))).alias(
            f"active_{n_days}d"
        )
        for n_days in window_sizes
    ]
    return (
        exploded.groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            F.max(when(day_offset == 0, col("n_tweets"))).alias("n_tweets"),
            *active_counts,
        )
        .dropna(subset=["n_tweets"])
    )


def audience_overlap(tweets: DataFrame, k: int = TOP_K_HASHTAGS) -> DataFrame:
    """Estimate audience union size and Jaccard similarity for each pair of the top ``k`` hashtags.

    Only ``k`` sketches are compared; user-level rows are never joined to each other or shuffled.
    """
    hashtag_users = explode_hashtags(real_tweets(tweets)).select("hashtag", "handle")
    top_hashtags = (
        hashtag_users.groupBy("hashtag")
        .count()
        .orderBy(desc("count"), "hashtag")
        .limit(k)
    )
    hashtag_users = hashtag_users.join(broadcast(top_hashtags), "hashtag", "left_semi")
    audiences = materialise(
        summarise(
            hashtag_users, ["hashtag"], audience=(build_sketch("handle"), union_of)
        )
    )
    hashtag_names = audiences.agg(sort_array(collect_list("hashtag")).alias("names"))
    pairs = hashtag_names.select(
        "names", posexplode("names").alias("place", "hashtag_a")
    ).select(
        "hashtag_a", explode(F.slice("names", col("place") + 2, k)).alias("hashtag_b")
    )
    union_size = estimate_union_size("a", "b")
    intersection_size = estimate_intersection_size("a", "b")
    return (
        pairs.join(broadcast(audiences.toDF("hashtag_a", "a")), "hashtag_a")
        .join(broadcast(audiences.toDF("hashtag_b", "b")), "hashtag_b")
        .select(
            "hashtag_a",
            "hashtag_b",
            union_size.alias("approx_union"),
            least(intersection_size / union_size, lit(1.0)).alias("approx_jaccard"),
        )
    )


def approx_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors and vocabulary size per location, along with exact tweet counts."""
    return estimate_location_totals(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def approx_rolling_active_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active handles from stored daily summaries."""
    path = new_scratch_path(spark, "daily_summaries")
    return rolling_active_handles(
        store_daily_summaries(load_tweets(spark, data_dir), path)
    )


def approx_hashtag_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between the top hashtags."""
    return audience_overlap(load_tweets(spark, data_dir))
