"""Streaming versions of the cohort, location and favourites reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chatterlens.functions.values import sum_columns
from chatterlens.operators.ranking import top_scores
from chatterlens.plans.reports.cohort import (
    cohort_aggregates,
    find_cohort_members,
    aggregate_member_activity,
)
from chatterlens.plans.reports.favourites import TOP_TWEETS
from chatterlens.plans.reports.locations import TOP_LOCATIONS
from chatterlens.sources.handles import load_handles
from chatterlens.sources.profiles import homes, load_profiles
from chatterlens.sources.tweets import (
    dated_tweets,
    parse_tweets,
    filter_rankable_tweets,
)
from chatterlens.storage.layout import Table, by_column, by_month
from chatterlens.storage.scratch import new_scratch_path, materialise
from chatterlens.storage.store import Update
from chatterlens.streaming.arrivals import replay_table
from chatterlens.streaming.jobs import StreamJob

MEMBER_DAYS = Table(
    "member_days",
    "day date, handle string, n_tweets bigint, n_words bigint",
    by_column("day"),
)
COHORT_DAYS = Table(
    "cohort_days",
    "day date, n_users bigint, n_tweets bigint, n_words bigint, avg_tweets bigint, "
    "avg_words bigint",
    by_month("day"),
)
LOCATION_DAYS = Table(
    "location_days", "day date, location string, n_tweets bigint", by_column("day")
)
LOCATION_LEADERBOARD = Table(
    "location_board",
    "day date, rank int, location string, n_tweets bigint",
    by_month("day"),
)
FAVOURITES_LEADERBOARD = Table(
    "favourites_board",
    "rank int, favs int, line_id bigint, handle string, tweet_line string",
)


def cohort_activity_job(tweet_lines: DataFrame, profiles: DataFrame) -> StreamJob:
    """Build a job that maintains the Georgia cohort's daily totals and averages.

    Distinct user counts are exact because one row is stored per member per day.
    """
    members = materialise(find_cohort_members(profiles))

    def sum_activity(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "handle").agg(*sum_columns("n_tweets", "n_words"))

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        partitions = store.merge(
            MEMBER_DAYS, aggregate_member_activity(tweets, members, "day"), sum_activity
        )
        daily_stats = (
            store.read(MEMBER_DAYS, partitions).groupBy("day").agg(*cohort_aggregates())
        )
        store.upsert(COHORT_DAYS, daily_stats, ["day"])

    return StreamJob(
        _tweets(tweet_lines, "day", "handle", "text"), apply_batch, COHORT_DAYS
    )


def location_board_job(
    tweet_lines: DataFrame, profiles: DataFrame, k: int = TOP_LOCATIONS
) -> StreamJob:
    """Build a job that maintains each day's top ``k`` locations by tweet count.

    Counts are stored for all locations, so one that drops off the leaderboard can re-enter with
    its full count.
    """
    user_locations = materialise(homes(profiles))

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "location").agg(*sum_columns("n_tweets"))

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        counts = tweets.groupBy("day", "handle").agg(count("*").alias("n_tweets"))
        partitions = store.merge(
            LOCATION_DAYS, counts.join(user_locations, "handle"), sum_counts
        )
        leaderboard = top_scores(
            store.read(LOCATION_DAYS, partitions),
            "n_tweets",
            "location",
            k,
            keys=["day"],
        )
        store.upsert(LOCATION_LEADERBOARD, leaderboard, ["day"])

    return StreamJob(
        _tweets(tweet_lines, "day", "handle"), apply_batch, LOCATION_LEADERBOARD
    )


def favourites_board_job(tweet_lines: DataFrame, k: int = TOP_TWEETS) -> StreamJob:
    """Build a job that keeps the last tweet line for each of the ``k`` highest favourite counts.

    A line that misses the leaderboard can never qualify later, so no other state is needed.
    Once the leaderboard is full, lines below its minimum count are filtered out on read.
    """

    def apply_batch(store: Update, lines: DataFrame) -> None:
        leaderboard = store.read(FAVOURITES_LEADERBOARD)
        min_favs = dict(leaderboard.select("rank", "favs").collect()).get(k)
        leaderboard = top_scores(
            leaderboard.drop("rank").unionByName(lines),
            "favs",
            "line_id",
            k,
            floor=min_favs,
        )
        store.replace(
            FAVOURITES_LEADERBOARD, store.parts(FAVOURITES_LEADERBOARD), leaderboard
        )

    lines = filter_rankable_tweets(parse_tweets(tweet_lines)).select(
        "favs", "line_id", "handle", col("line").alias("tweet_line")
    )
    return StreamJob(lines, apply_batch, FAVOURITES_LEADERBOARD)


def stream_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Georgia cohort's daily averages from the tweet stream."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    job = cohort_activity_job(lines, load_handles(spark, data_dir, "profile_lines"))
    return job.drain(new_scratch_path(spark, "cohort_days"))


def stream_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top five locations by tweet count from the tweet stream."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    job = location_board_job(lines, load_profiles(spark, data_dir))
    return job.drain(new_scratch_path(spark, "location_board"))


def stream_top_favourited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a leaderboard of the ten most favourited tweets from the tweet stream."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    return favourites_board_job(lines).drain(
        new_scratch_path(spark, "favourites_board")
    )


def _tweets(tweet_lines: DataFrame, *columns: str) -> DataFrame:
    """Parse the stream and select ``columns`` from the tweets that have a timestamp.

    The projection is applied to the stream because Spark cannot prune source columns from inside
    ``foreachBatch``.
    """
    return dated_tweets(parse_tweets(tweet_lines)).select(*columns)
