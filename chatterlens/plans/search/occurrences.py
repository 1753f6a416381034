"""Occurrences of profile handles in tweet lines: as the author, a mention or any substring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from chatterlens.operators.substrings import find_substrings
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import profile_handles
from chatterlens.storage.scratch import materialise


def count_handle_occurrences(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count matching raw lines, self-authored matches and distinct authors per profile handle."""
    patterns = materialise(
        profile_handles(profiles).withColumnRenamed("handle", "needle")
    )
    lines = tweets.select("line_id", col("handle").alias("author"), "line")
    counts = (
        find_substrings(lines, "line", "line_id", patterns)
        .groupBy("needle")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("author") == col("needle")).alias("n_own"),
            count_distinct("author").alias("n_authors"),
        )
    )
    return (
        patterns.join(counts, "needle", "left")
        .fillna(0)
        .withColumnRenamed("needle", "handle")
    )


def handle_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every profile handle against every tweet line by substring."""
    tweets = load_handles(spark, data_dir, "tweet_lines")
    return count_handle_occurrences(
        tweets, load_handles(spark, data_dir, "profile_lines")
    )
