"""Streaming jobs for per-handle activity: daily volume alerts and tweet sessionisation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sort_array,
)

from chatterlens.functions.text import word_count
from chatterlens.functions.values import sum_columns
from chatterlens.operators.ranking import last_per_key, top_per_group
from chatterlens.operators.sessions import join_spans, aggregate_slot_spans
from chatterlens.plans.reports.buckets import ACTIVITY_THRESHOLD
from chatterlens.sources.tweets import dated_tweets, parse_tweets
from chatterlens.storage.layout import Table, by_column, by_month
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update
from chatterlens.streaming.arrivals import replay_table
from chatterlens.streaming.jobs import StreamJob

SESSION_GAP_SECONDS = 30 * 60

ALERTS = Table(
    "alerts",
    "handle string, day date, crossed_at timestamp, n_tweets bigint",
    by_month("day"),
    combine=partial(last_per_key, keys=["handle", "day"], order=["n_tweets"]),
)

_HANDLE_DAY_KEYS = ["handle", "day"]
_HANDLE_DAYS_SCHEMA = (
    "handle string, day date, n_tweets bigint, earliest array<timestamp>"
)
_SESSIONS_SCHEMA = "handle string, session_start timestamp, session_end timestamp, n_tweets bigint, n_words bigint"
_SESSION_MEASURES = ["n_tweets", "n_words"]


def alerts_job(
    tweet_lines: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> StreamJob:
    """Build a job that maintains one alert per handle and day with more than ``threshold`` tweets.

    Each alert records when the threshold was exceeded. Late data can change that time, so the
    earliest ``threshold + 1`` timestamps per handle and day are stored with the count. A tweet with
    a later timestamp can never be the first to exceed the threshold.
    """
    max_timestamps = threshold + 1

    def merge_daily_stats(df: DataFrame) -> DataFrame:
        timestamps = sort_array(flatten(collect_list("earliest")))
        earliest = F.slice(timestamps, 1, max_timestamps).alias("earliest")
        return df.groupBy(*_HANDLE_DAY_KEYS).agg(*sum_columns("n_tweets"), earliest)

    handle_days = Table(
        "handle_days", _HANDLE_DAYS_SCHEMA, by_column("day"), merge_daily_stats
    )

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        counts = tweets.groupBy(*_HANDLE_DAY_KEYS).agg(count("*").alias("n_tweets"))
        earliest_tweets = top_per_group(
            tweets, _HANDLE_DAY_KEYS, ["created"], max_timestamps
        )
        timestamps = earliest_tweets.select(
            *_HANDLE_DAY_KEYS, array("created").alias("earliest")
        )
        changes = store.scratch.save(
            merge_daily_stats(counts.unionByName(timestamps, allowMissingColumns=True))
        )
        affected_days = store.append(handle_days, changes)
        daily_stats = store.read(
            handle_days, affected_days, keys=changes.select(*_HANDLE_DAY_KEYS)
        )
        above_threshold = daily_stats.filter(col("n_tweets") > threshold)
        store.append(
            ALERTS, above_threshold.withColumn("crossed_at", array_max("earliest"))
        )

    tweets = dated_tweets(parse_tweets(tweet_lines)).select(
        *_HANDLE_DAY_KEYS, "created"
    )
    return StreamJob(tweets, apply_batch, ALERTS)


def sessions_table(gap_seconds: int = SESSION_GAP_SECONDS) -> Table:
    """Define a table that merges sessions that overlap or are at most ``gap_seconds`` apart."""
    merge_sessions = partial(
        join_spans, key="handle", gap_seconds=gap_seconds, measures=_SESSION_MEASURES
    )
    return Table("sessions", _SESSIONS_SCHEMA, combine=merge_sessions)


def sessions_job(
    tweet_lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Build a job that sessionises tweets by handle, splitting on gaps longer than ``gap_seconds``.

    Each micro-batch appends its own sessions without reading stored ones, even for late data. The
    table merges them with adjacent or overlapping sessions on read, so readers never see a
    superseded session.
    """
    sessions = sessions_table(gap_seconds)

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        spans = aggregate_slot_spans(
            tweets, "handle", "created", gap_seconds, _SESSION_MEASURES
        )
        store.append(sessions, sessions.combine(spans))

    tweets = dated_tweets(parse_tweets(tweet_lines)).select(
        "handle",
        "created",
        lit(1).alias("n_tweets"),
        word_count("text").alias("n_words"),
    )
    return StreamJob(tweets, apply_batch, sessions)


def stream_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay tweets as a stream and flag each handle once it exceeds ten tweets in a day."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    return alerts_job(lines).drain(new_scratch_path(spark, "alerts"))


def stream_tweet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay tweets as a stream and group them into sessions per handle."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    return sessions_job(lines).drain(new_scratch_path(spark, "sessions"))
