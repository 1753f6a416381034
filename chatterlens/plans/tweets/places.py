"""Tweets by location: leaderboards, favourites, activity buckets and distinctive words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    try_divide,
    when,
)

from chatterlens.functions.text import words
from chatterlens.functions.values import sum_columns, total
from chatterlens.operators.joins import lookup_join, with_group_aggregates
from chatterlens.operators.ordering import with_running_totals
from chatterlens.operators.quantiles import describe
from chatterlens.operators.ranking import top_per_group, top_scores
from chatterlens.plans.incremental.profile_merges import (
    location_versions,
    get_daily_locations,
)
from chatterlens.plans.reports.buckets import activity_bucket, count_tweets_by_handle
from chatterlens.plans.reports.favourites import TOP_TWEETS
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import (
    homes,
    load_profiles,
    real_profiles,
    join_home_location,
)
from chatterlens.sources.text_files import with_stable_ids
from chatterlens.sources.tweets import (
    dated_tweets,
    load_tweets,
    filter_rankable_tweets,
    real_tweets,
)
from chatterlens.storage.scratch import materialise

SUBTOTAL = "*"


def rank_all_locations(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return resident, author and line counts, ``rank`` with ties and ``share`` per location."""
    residents = homes(profiles).join(tweets.groupBy("handle").count(), "handle", "left")
    locations = materialise(
        residents.groupBy("location").agg(
            count("*").alias("n_residents"),
            count("count").alias("n_authors"),
            total("count").alias("n_tweets"),
        )
    )
    histogram = locations.groupBy("n_tweets").agg(count("*").alias("n_tied"))
    measures = {"places": "n_tied", "tweets": col("n_tweets") * col("n_tied")}
    rank_lookup = with_running_totals(histogram, [desc("n_tweets")], measures).select(
        "n_tweets",
        (col("places_so_far") - col("n_tied") + 1).alias("rank"),
        try_divide("n_tweets", "tweets_total").alias("share"),
    )
    ranked = lookup_join(locations, rank_lookup, ["n_tweets"], spread_by=["location"])
    return ranked.select(*locations.columns, "rank", "share")


def top_tweets_by_location(
    tweets: DataFrame, profiles: DataFrame, k: int = TOP_TWEETS
) -> DataFrame:
    """Return the last line for each of the ``k`` highest favourite counts per location.

    Ranking uses only counts and line ids; the text is joined back for the selected rows.
    """
    lines = with_stable_ids(
        filter_rankable_tweets(tweets).select("favs", "line_id", "handle", "text")
    )
    scores = join_home_location(lines, profiles).select("location", "favs", "line_id")
    ranked = materialise(
        top_scores(scores, "favs", "line_id", k, keys=["location"]).drop("favs")
    )
    return ranked.join(lines, "line_id").select("location", "rank", *lines.columns)


def favourites_by_location(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the count, mean, exact percentiles and maximum of ``favs`` per location."""
    tweets_with_location = join_home_location(real_tweets(tweets), profiles)
    return describe(
        tweets_with_location, ["location"], "favs", percentiles=(50, 90, 99)
    ).select(
        "location",
        col("n").alias("n_tweets"),
        col("mean").alias("mean_favs"),
        "p50",
        "p90",
        "p99",
        col("max").alias("max_favs"),
    )


def buckets_by_location(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count handles and tweets per home location and activity bucket; ``*`` marks subtotals."""
    residents = homes(real_profiles(profiles)).join(
        count_tweets_by_handle(tweets), "handle", "left"
    )
    return (
        residents.fillna({"tweet_count": 0})
        .withColumn("bucket", activity_bucket("tweet_count"))
        .cube("location", "bucket")
        .agg(
            count("*").alias("n_handles"),
            count_if(col("tweet_count") == 0).alias("n_silent"),
            F.sum("tweet_count").alias("n_tweets"),
        )
        .fillna(SUBTOTAL)
    )


def count_by_point_in_time_location(
    tweets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count tweets by the author's location as of the tweet date.

    ``n_moved`` counts tweets where that differs from the home location. Both sides are first
    aggregated to one row per handle and date, so the date range bounds each handle's join input.
    """
    daily = (
        dated_tweets(tweets).groupBy("handle", "day").agg(count("*").alias("n_tweets"))
    )
    versions = location_versions(get_daily_locations(profiles)).join(
        homes(profiles).withColumnRenamed("location", "home"), "handle"
    )
    day, valid_to = col("day"), col("valid_to")
    is_effective = (day >= col("valid_from")) & (valid_to.isNull() | (day < valid_to))
    non_home_count = when(col("location") != col("home"), col("n_tweets"))
    return (
        daily.join(versions, "handle")
        .filter(is_effective)
        .groupBy("location")
        .agg(
            *sum_columns("n_tweets"),
            count_distinct("handle").alias("n_handles"),
            total(non_home_count).alias("n_moved"),
        )
    )


def find_distinctive_words(
    tweets: DataFrame, profiles: DataFrame, k: int = 5, min_handles: int = 3
) -> DataFrame:
    """Return the top ``k`` words per location by that location's ``share`` of their occurrences.

    A word needs at least ``min_handles`` users in the location, so one author cannot qualify it.
    """
    tweets_with_location = join_home_location(real_tweets(tweets), profiles)
    word_counts = materialise(
        tweets_with_location.select(
            "location", "handle", explode(words("text")).alias("word")
        )
        .groupBy("location", "word")
        .agg(count("*").alias("n"), count_distinct("handle").alias("n_handles"))
    )
    candidates = (
        with_group_aggregates(
            word_counts, ["word"], ["location"], everywhere=F.sum("n")
        )
        .filter(col("n_handles") >= min_handles)
        .withColumn("share", col("n") / col("everywhere"))
    )
    ranked = top_per_group(
        candidates, ["location"], [desc("share"), desc("n"), "word"], k
    )
    return ranked.select("location", "rank", "word", "n", "share")


def location_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by tweet count, including ties and locations with no tweets."""
    tweets = load_handles(spark, data_dir, "tweet_lines")
    return rank_all_locations(tweets, load_profiles(spark, data_dir))


def top_tweets_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most favourited tweets in each location."""
    return top_tweets_by_location(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def favourite_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of favourite counts for each location."""
    return favourites_by_location(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def location_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by location and activity bucket, with subtotals and a grand total."""
    return buckets_by_location(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )


def location_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets by the author's point-in-time location instead of the first profile's."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return count_by_point_in_time_location(tweets, profiles)


def location_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most distinctive words in each location's tweets."""
    return find_distinctive_words(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )
