"""Incremental merges for deduplicated tweets and each handle's daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from chatterlens.functions.text import word_count
from chatterlens.functions.values import sum_columns
from chatterlens.plans.incremental.loads import backfill
from chatterlens.sources.tables import LINE_SCHEMA, read_table
from chatterlens.sources.tweets import dated_tweets, parse_tweets, real_tweets
from chatterlens.storage.layout import Table, by_column, by_id_range, by_month
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update

CURRENT_TWEETS = Table(
    "current_tweets",
    "tweet_id bigint, handle string, text string, created timestamp, favs int, n_copies bigint, "
    "last_load date, first_copy struct<load_date date, line_id bigint>, "
    "favs_copy struct<load_date date, line_id bigint>",
    by_id_range("tweet_id"),
)
UNIDENTIFIED_TWEETS = Table("unidentified_tweets", LINE_SCHEMA, by_month("load_date"))
DAILY_ACTIVITY = Table(
    "daily_activity",
    "day date, handle string, n_tweets bigint, n_words bigint, n_late bigint, last_load date",
    by_column("day"),
)


def merge_current_tweets(store: Update, lines: DataFrame) -> None:
    """Upsert tweets by id, keeping the earliest record and the latest non-null favourite count.

    ``first_copy`` and ``favs_copy`` track the source of those values, so loads can be applied
    in any order. Tweets without a valid id are written to a separate table.
    """
    tweets = real_tweets(parse_tweets(lines))
    has_id = col("tweet_id").isNotNull()
    sequence_key = struct("load_date", "line_id")
    updates = tweets.filter(has_id).withColumns(
        {
            "n_copies": lit(1),
            "last_load": col("load_date"),
            "first_copy": sequence_key,
            "favs_copy": when(col("favs").isNotNull(), sequence_key),
        }
    )
    store.merge(CURRENT_TWEETS, updates, _combine_duplicate_tweets)
    store.append(UNIDENTIFIED_TWEETS, tweets.filter(~has_id))


def merge_daily_activity(store: Update, lines: DataFrame) -> None:
    """Merge a load into the daily totals by tweet date, rewriting only the affected partitions."""
    updates = dated_tweets(parse_tweets(lines)).withColumns(
        {
            "n_tweets": lit(1),
            "n_words": word_count("text"),
            "n_late": (col("load_date") > col("day")).cast("int"),
            "last_load": col("load_date"),
        }
    )
    store.merge(DAILY_ACTIVITY, updates, _combine_activity)


def tweet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and re-crawled tweets, one load at a time."""
    lines = read_table(spark, data_dir, "tweet_lines")
    store_path = new_scratch_path(spark, "tweets")
    current_tweets = backfill(lines, store_path, merge_current_tweets).read(
        CURRENT_TWEETS
    )
    return current_tweets.drop("first_copy", "favs_copy")


def daily_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each handle's daily activity, updating past days for late-arriving tweets."""
    lines = read_table(spark, data_dir, "tweet_lines")
    store_path = new_scratch_path(spark, "activity")
    return backfill(lines, store_path, merge_daily_activity).read(DAILY_ACTIVITY)


def _combine_duplicate_tweets(rows: DataFrame) -> DataFrame:
    combined = rows.groupBy("tweet_id").agg(
        F.min(struct("first_copy", "handle", "text", "created")).alias("first"),
        F.max(struct("favs_copy", "favs")).alias("latest"),
        F.sum("n_copies").alias("n_copies"),
        F.max("last_load").alias("last_load"),
    )
    return combined.select("tweet_id", "first.*", "latest.*", "n_copies", "last_load")


def _combine_activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "handle").agg(
        *sum_columns("n_tweets", "n_words", "n_late"),
        F.max("last_load").alias("last_load"),
    )
