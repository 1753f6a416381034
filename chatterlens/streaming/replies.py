"""Streaming join of replies to their parent tweets, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, posexplode, unix_seconds

from chatterlens.functions.times import SECONDS_PER_HOUR, time_slot
from chatterlens.operators.joins import lookup_join
from chatterlens.sources.tweets import dated_tweets, parse_tweets
from chatterlens.storage.layout import (
    Table,
    by_id_range,
    by_utc_day,
    day_partitions_within,
)
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update
from chatterlens.streaming.arrivals import replay_table
from chatterlens.streaming.jobs import StreamJob

SEEN_TWEETS = Table(
    "seen_tweets",
    "tweet_id bigint, handle string, created timestamp, reply_to bigint",
    by_utc_day("created"),
)
QUICK_REPLIES = Table(
    "quick_replies",
    "reply_id bigint, parent_id bigint, reply_handle string, parent_handle string, "
    "delay_seconds int",
    by_id_range("reply_id"),
)


def match_replies(
    replies: DataFrame, parents: DataFrame, within_seconds: int
) -> DataFrame:
    """Join replies to parents posted up to ``within_seconds`` earlier, excluding self-replies.

    The join key is the parent id and a time bucket. Hot keys (tweets with many replies) are split
    to mitigate skew.
    """
    time_bucket = time_slot("created", within_seconds)
    keyed_replies = replies.dropna(subset=["reply_to"]).select(
        col("tweet_id").alias("reply_id"),
        col("reply_to").alias("parent_id"),
        col("handle").alias("reply_handle"),
        unix_seconds("created").alias("replied_at"),
        explode(array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    keyed_parents = parents.select(
        col("tweet_id").alias("parent_id"),
        col("handle").alias("parent_handle"),
        unix_seconds("created").alias("written_at"),
        time_bucket.alias("slot"),
    )
    delay = col("replied_at") - col("written_at")
    return (
        lookup_join(
            keyed_replies, keyed_parents, ["parent_id", "slot"], spread_by=["reply_id"]
        )
        .filter(
            delay.between(0, within_seconds)
            & (col("reply_handle") != col("parent_handle"))
        )
        .withColumn("delay_seconds", delay.cast("int"))
        .drop("replied_at", "written_at", "slot")
    )


def quick_replies_job(
    tweet_lines: DataFrame, within_seconds: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Build a job that stores each quick reply once, as soon as it and its parent have arrived.

    Tweets are retained indefinitely, partitioned by event date. Each batch scans its own and
    neighbouring day partitions once, keeping only the parents of and replies to its tweets.
    """

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        new_tweets = store.scratch.save(tweets.distinct())
        partitions = store.append(SEEN_TWEETS, new_tweets)
        stored_tweets = store.read(
            SEEN_TWEETS, day_partitions_within(partitions, within_seconds)
        )
        candidates = store.scratch.save(
            _find_linked_tweets(stored_tweets, new_tweets)
        ).unionByName(new_tweets)
        matches = store.scratch.save(
            match_replies(candidates, candidates, within_seconds).distinct()
        )
        store.insert_new(QUICK_REPLIES, matches, matches.columns)

    tweets_with_id = dated_tweets(parse_tweets(tweet_lines)).dropna(subset=["tweet_id"])
    tweets = tweets_with_id.select("tweet_id", "handle", "created", "reply_to")
    return StreamJob(tweets, apply_batch, QUICK_REPLIES)


def stream_quick_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match replies in the tweet stream to parent tweets posted up to an hour earlier."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    return quick_replies_job(lines).drain(new_scratch_path(spark, "quick_replies"))


def _find_linked_tweets(stored_tweets: DataFrame, new_tweets: DataFrame) -> DataFrame:
    """Return the stored tweets that are parents of, or replies to, the new tweets."""
    stored_keys = posexplode(array("tweet_id", "reply_to")).alias("role", "link")
    lookup_keys = posexplode(array("reply_to", "tweet_id")).alias("role", "link")
    links = new_tweets.select(lookup_keys).dropna().distinct()
    keyed_tweets = stored_tweets.select("*", stored_keys)
    return lookup_join(
        keyed_tweets, links, links.columns, ["tweet_id"], "left_semi"
    ).drop(*links.columns)
