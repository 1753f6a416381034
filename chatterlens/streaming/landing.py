"""Streaming ingestion of raw tweet lines into a typed, deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatterlens.functions.values import fingerprint
from chatterlens.sources.tables import LINE_SCHEMA
from chatterlens.sources.tweets import is_tweet, parse_tweets, real_tweets
from chatterlens.storage.layout import (
    Table,
    by_first_non_null,
    by_id_range,
    by_month,
    by_utc_day,
)
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update
from chatterlens.streaming.arrivals import replay_table
from chatterlens.streaming.jobs import StreamJob

TWEETS = Table(
    "tweets",
    "line string, handle string, text string, created timestamp, favs int, tweet_id bigint, "
    "digest binary",
    by_first_non_null(by_utc_day("created"), by_id_range("tweet_id")),
)
QUARANTINE = Table("quarantine", LINE_SCHEMA, by_month("load_date"))


def landing_job(tweet_lines: DataFrame) -> StreamJob:
    """Build a job that stores deduplicated tweet lines and quarantines rows that are not tweets.

    Duplicate lines share an event time, so however late one arrives, only the day partitions in
    its batch need to be searched for the original's digest. Tweets without a timestamp are
    partitioned by id range instead.
    """
    return StreamJob(tweet_lines, _ingest_batch, TWEETS, bookkeeping=("digest",))


def stream_tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tweet stream into a typed table, dropping duplicate lines."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    return landing_job(lines).drain(new_scratch_path(spark, "landed_tweets"))


def _ingest_batch(store: Update, lines: DataFrame) -> None:
    tweets = real_tweets(
        parse_tweets(lines.select("line", fingerprint("line").alias("digest")))
    )
    store.insert_new(
        TWEETS, tweets.dropDuplicates(["digest", "created", "tweet_id"]), ["digest"]
    )
    invalid_lines = parse_tweets(lines).filter(~is_tweet()).select(*lines.columns)
    store.append(
        QUARANTINE, invalid_lines.unionByName(lines.filter(col("line").isNull()))
    )
