"""Tweets by author: scorecards, activity distribution and the most favourited authors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from chatterlens.functions.text import alnum_word_count, word_count
from chatterlens.functions.times import utc_day
from chatterlens.functions.values import total
from chatterlens.operators.ordering import with_running_totals
from chatterlens.operators.ranking import first_per_key
from chatterlens.plans.reports.buckets import activity_bucket
from chatterlens.plans.reports.favourites import TOP_TWEETS, rank_by_favourites
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import homes, in_cohort, load_profiles, real_profiles
from chatterlens.sources.tweets import (
    dated_tweets,
    load_tweets,
    parse_tweets,
    real_tweets,
)
from chatterlens.storage.scratch import materialise

BASELINE_DATE = date(2024, 4, 1)


def summarise_authors(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return word counts, favourites, active period, home location and cohort flag per author."""
    authors = (
        real_tweets(tweets)
        .groupBy("handle")
        .agg(
            count("*").alias("n_tweets"),
            F.sum(word_count("text")).alias("n_words"),
            F.sum(alnum_word_count("text")).alias("n_alnum_words"),
            F.sum("favs").alias("total_favs"),
            F.max("favs").alias("max_favs"),
            F.min("created").alias("first_tweet"),
            F.max("created").alias("last_tweet"),
            count_distinct(utc_day("created")).alias("active_days"),
        )
    )
    members = profiles.filter(in_cohort()).select(
        "handle", lit(True).alias("in_cohort")
    )
    return (
        authors.join(homes(profiles), "handle", "left")
        .join(members.distinct(), "handle", "left")
        .fillna({"in_cohort": False})
    )


def top_tweets_with_authors(
    tweets: DataFrame, profiles: DataFrame, k: int = TOP_TWEETS
) -> DataFrame:
    """Join the ``k`` most favourited lines, including ties, to each author's first profile line."""
    top_tweets = materialise(parse_tweets(rank_by_favourites(tweets, k, ties="keep")))
    authors = profiles.join(broadcast(top_tweets), "handle", "left_semi")
    first_rows = first_per_key(
        authors.select("handle", "line_id", "line"), ["handle"], ["line_id"]
    )
    user_lines = first_rows.select("handle", col("line").alias("user_line"))
    return top_tweets.join(user_lines, "handle", "left").select(
        "rank", "line_id", "handle", "favs", "text", "user_line"
    )


def compute_activity_distribution(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count handles at, below and above each tweet count, with the tweet share of those above."""
    by_handle = _union_tweets_and_profiles(tweets, profiles).groupBy("handle")
    counts = by_handle.agg(count_if("is_tweet").alias("tweet_count"))
    histogram = counts.groupBy("tweet_count").agg(count("*").alias("n_handles"))
    measures = {"handles": "n_handles", "tweets": col("tweet_count") * col("n_handles")}
    tweets_above = col("tweets_total") - col("tweets_so_far")
    return with_running_totals(histogram, ["tweet_count"], measures).select(
        "tweet_count",
        "n_handles",
        (col("handles_so_far") - col("n_handles")).alias("handles_below"),
        (col("handles_total") - col("handles_so_far")).alias("handles_above"),
        try_divide(tweets_above, "tweets_total").alias("tweet_share_above"),
    )


def find_bucket_changes(
    tweets: DataFrame, profiles: DataFrame, since: date = BASELINE_DATE
) -> DataFrame:
    """Return handles whose activity bucket changed relative to the data loaded before ``since``."""
    in_baseline = col("load_date") < since
    counts = (
        _union_tweets_and_profiles(tweets, profiles, "load_date")
        .groupBy("handle")
        .agg(
            bool_or(in_baseline).alias("was_known"),
            count_if(in_baseline & col("is_tweet")).alias("old_count"),
            count_if("is_tweet").alias("new_count"),
        )
    )
    old_bucket = when(col("was_known"), activity_bucket("old_count")).otherwise(
        "absent"
    )
    return counts.select(
        "handle",
        old_bucket.alias("old_bucket"),
        activity_bucket("new_count").alias("new_bucket"),
        "old_count",
        "new_count",
    ).filter(col("old_bucket") != col("new_bucket"))


def compute_follower_changes(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute follower growth and tweet count between each handle's first and last snapshots.

    Handles need follower counts on at least two load dates; the last line of each date is used.
    Tweets are pre-aggregated by day before the join to profiles.
    """
    load_date = col("load_date")
    line_id = col("line_id")
    changes = (
        real_profiles(profiles)
        .filter(col("followers") >= 0)
        .groupBy("handle")
        .agg(
            F.min(load_date).alias("first_load"),
            F.max(load_date).alias("last_load"),
            min_by("followers", struct(load_date, -line_id)).alias("first_followers"),
            max_by("followers", struct(load_date, line_id)).alias("last_followers"),
        )
        .filter(col("first_load") < col("last_load"))
        .withColumn("growth", col("last_followers") - col("first_followers"))
    )
    in_period = (col("day") >= col("first_load")) & (col("day") < col("last_load"))
    return (
        changes.join(
            dated_tweets(tweets).groupBy("handle", "day").count(), "handle", "left"
        )
        .groupBy(*changes.columns)
        .agg(total(when(in_period, col("count"))).alias("n_tweets"))
    )


def handle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts, favourites, active period, home location and cohort flag per author."""
    return summarise_authors(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def top_favourited_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most favourited tweets, ties included, each with its author's profile."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return top_tweets_with_authors(load_tweets(spark, data_dir), profiles)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of tweets per handle, for evaluating bucket thresholds."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return compute_activity_distribution(load_tweets(spark, data_dir), profiles)


def activity_bucket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the handles that are new or have changed activity bucket since the baseline date."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return find_bucket_changes(load_tweets(spark, data_dir), profiles)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each handle's follower growth and tweet count over the same period."""
    return compute_follower_changes(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def _union_tweets_and_profiles(
    tweets: DataFrame, profiles: DataFrame, *columns: str
) -> DataFrame:
    """Union tweets and profiles so that a single aggregation can replace an outer join."""
    tweet_rows = real_tweets(tweets).select(
        "handle", *columns, lit(True).alias("is_tweet")
    )
    profile_rows = real_profiles(profiles).select(
        "handle", *columns, lit(False).alias("is_tweet")
    )
    return tweet_rows.unionByName(profile_rows)
