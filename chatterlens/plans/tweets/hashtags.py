"""Trending hashtags and frequently co-occurring hashtags."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count_distinct,
    desc,
    explode,
    size,
    unix_date,
)

from chatterlens.functions.text import hashtags
from chatterlens.operators.itemsets import find_frequent_itemsets
from chatterlens.operators.ranking import top_per_group
from chatterlens.sources.tweets import dated_tweets, load_tweets, real_tweets

MIN_SUPPORT_COUNT = 3
MIN_SUPPORT_RATIO = Fraction(1, 5_000)


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode each tweet into one row per distinct ``hashtag``."""
    return tweets.withColumn("hashtag", explode(array_distinct(hashtags("text"))))


def find_trending_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hashtags per day by day-over-day growth in distinct users.

    User counts are aggregated first, so the window processes one row per hashtag and day.
    """
    exploded = explode_hashtags(dated_tweets(tweets))
    daily = exploded.groupBy("hashtag", "day").agg(
        count_distinct("handle").alias("n_handles")
    )
    previous_day = (
        Window.partitionBy("hashtag").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    trending = (
        daily.withColumn("previous_handles", F.sum("n_handles").over(previous_day))
        .fillna({"previous_handles": 0})
        .withColumn("growth", col("n_handles") - col("previous_handles"))
        .filter(col("growth") > 0)
    )
    ranked = top_per_group(trending, ["day"], [desc("growth"), "hashtag"], k)
    return ranked.select(
        "day", "rank", "hashtag", "n_handles", "previous_handles", "growth"
    )


def find_frequent_hashtag_sets(
    tweets: DataFrame,
    max_size: int = 3,
    min_support_count: int = MIN_SUPPORT_COUNT,
    min_support_ratio: Fraction = MIN_SUPPORT_RATIO,
) -> DataFrame:
    """Return hashtag sets that meet both minimum support thresholds among tweets with hashtags."""
    baskets = real_tweets(tweets).select(hashtags("text").alias("items"))
    return find_frequent_itemsets(
        baskets, max_size, min_support_count, min_support_ratio
    ).select(
        array_join("items", " ").alias("hashtags"),
        size("items").alias("size"),
        col("n").alias("n_tweets"),
        "lift",
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten trending hashtags for each day."""
    return find_trending_hashtags(load_tweets(spark, data_dir))


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs and triples of hashtags that frequently co-occur."""
    return find_frequent_hashtag_sets(load_tweets(spark, data_dir))
