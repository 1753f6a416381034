"""Running aggregates: search terms per window, posts per day and posts per user."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from chatterlens.functions.times import utc_day
from chatterlens.functions.values import sum_columns
from chatterlens.operators.ranking import last_per_key
from chatterlens.operators.terms import TERM_KEY, term_matcher
from chatterlens.plans.reports.post_summary import summarise_users
from chatterlens.sources.parameters import load_search_terms
from chatterlens.sources.posts import parse_posts, type_label
from chatterlens.sources.tweets import dated_tweets, parse_tweets
from chatterlens.storage.layout import Table, by_month, by_utc_month
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update
from chatterlens.streaming.arrivals import replay_table
from chatterlens.streaming.jobs import StreamJob, build_upsert_job

KEYWORD_WINDOWS = Table(
    "keyword_windows",
    "window_start timestamp, term string, case_sensitive boolean, n bigint",
    by_utc_month("window_start"),
    combine=lambda df: df.groupBy("window_start", *TERM_KEY).agg(*sum_columns("n")),
)

# Running counts increase monotonically, so the row with the highest count is the latest per key.
POST_TYPES = Table(
    "post_types",
    "day date, label string, n bigint",
    by_month("day"),
    combine=partial(last_per_key, keys=["day", "label"], order=["n"]),
)
USER_SUMMARIES = Table(
    "user_summaries",
    "user_id string, n_posts bigint, first_post timestamp, last_post timestamp, avg_length bigint",
    combine=partial(last_per_key, keys=["user_id"], order=["n_posts"]),
)


def keyword_windows_job(
    tweet_lines: DataFrame,
    terms: DataFrame,
    length: str = "60 minutes",
    step: str = "30 minutes",
) -> StreamJob:
    """Build a job that counts the tokens containing each term over sliding event-time windows."""
    match_terms = term_matcher(terms)

    def apply_batch(store: Update, tweets: DataFrame) -> None:
        counts = (
            match_terms(tweets, "text")
            .groupBy(window("created", length, step), *TERM_KEY)
            .agg(F.sum("n_tokens").alias("n"))
        )
        store.append(
            KEYWORD_WINDOWS, counts.withColumn("window_start", col("window.start"))
        )

    tweets = dated_tweets(parse_tweets(tweet_lines)).select(
        "line_id", "created", "text"
    )
    return StreamJob(tweets, apply_batch, KEYWORD_WINDOWS)


def post_types_job(post_lines: DataFrame) -> StreamJob:
    """Build a job that counts questions and responses per day."""
    day = utc_day("created").alias("day")
    label = type_label().alias("label")
    posts = parse_posts(post_lines).select(day, label).dropna()
    counts = posts.groupBy("day", "label").agg(count("*").alias("n"))
    return build_upsert_job(counts, POST_TYPES)


def user_summaries_job(post_lines: DataFrame) -> StreamJob:
    """Build a job that incrementally maintains the batch report's per-user summary."""
    return build_upsert_job(summarise_users(parse_posts(post_lines)), USER_SUMMARIES)


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search term matches in the tweet stream over sliding one-hour windows."""
    lines = replay_table(spark, data_dir, "tweet_lines")
    terms = load_search_terms(spark, data_dir)
    return keyword_windows_job(lines, terms).drain(
        new_scratch_path(spark, "keyword_windows")
    )


def stream_post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily question and response counts from the post stream."""
    lines = replay_table(spark, data_dir, "post_lines")
    return post_types_job(lines).drain(new_scratch_path(spark, "post_types"))


def stream_user_post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's posting summary from the post stream."""
    lines = replay_table(spark, data_dir, "post_lines")
    return user_summaries_job(lines).drain(new_scratch_path(spark, "user_summaries"))
