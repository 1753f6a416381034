"""Ingest raw exports into typed tables. Invalid values become null and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, length, lit

from chatterlens.functions.decoding import clean_post_text
from chatterlens.functions.text import word_count
from chatterlens.sources.posts import ATTRIBUTES, load_posts
from chatterlens.sources.profiles import in_cohort, load_profiles, filter_with_location
from chatterlens.sources.tweets import load_tweets
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.tables import write_table

TWEETS_SCHEMA = (
    "line_id bigint, load_date date, handle string, text string, created timestamp, favs int, "
    "tweet_id bigint, reply_to bigint"
)
PROFILES_SCHEMA = (
    "line_id bigint, handle string, location_raw string, location string, followers int, "
    "following int, in_cohort boolean, is_home boolean"
)
POST_HISTORY_SCHEMA = (
    "line_id bigint, row_id bigint, post_id bigint, type_id string, user_id string, "
    "creation_date string, created timestamp, text string"
)


def write_tweets(tweets: DataFrame, path: str) -> DataFrame:
    """Write all parsed tweet lines. There is no shuffle, so the files preserve input order."""
    return write_table(tweets, path, TWEETS_SCHEMA)


def write_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write all parsed profile lines with ``in_cohort`` and ``is_home`` flags.

    ``is_home`` marks each handle's first line with a location. The join key is the unique
    ``line_id``, so heavily duplicated handles do not cause skew.
    """
    first_lines = (
        filter_with_location(profiles)
        .groupBy("handle")
        .agg(F.min("line_id").alias("line_id"))
    )
    home_flags = first_lines.select("line_id", lit(True).alias("is_home"))
    flagged = profiles.withColumn("in_cohort", in_cohort()).join(
        home_flags, "line_id", "left"
    )
    return write_table(flagged.fillna({"is_home": False}), path, PROFILES_SCHEMA)


def write_post_history(posts: DataFrame, path: str) -> DataFrame:
    """Write the post lines that have at least one known attribute."""
    has_known_attribute = arrays_overlap("attributes.name", lit(list(ATTRIBUTES)))
    return write_table(posts.filter(has_known_attribute), path, POST_HISTORY_SCHEMA)


def clean_texts(posts: DataFrame) -> DataFrame:
    """Return ``clean_text``, its ``length`` and ``n_words`` for each line with non-null text."""
    clean_text = clean_post_text("text").alias("clean_text")
    cleaned = posts.dropna(subset=["text"]).select("line_id", clean_text)
    return cleaned.withColumns(
        {"length": length("clean_text"), "n_words": word_count("clean_text")}
    )


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tweet exports into a typed table."""
    return write_tweets(load_tweets(spark, data_dir), new_scratch_path(spark, "tweets"))


def ingest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw profile exports into a typed table."""
    return write_profiles(
        load_profiles(spark, data_dir), new_scratch_path(spark, "profiles")
    )


def ingest_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the post history dumps into a typed table."""
    return write_post_history(
        load_posts(spark, data_dir), new_scratch_path(spark, "post_history")
    )


def clean_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean each post's text, and compute its length and word count."""
    return clean_texts(load_posts(spark, data_dir))
