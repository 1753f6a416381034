"""Conversation threads, built by resolving each tweet's reply chain to its root.

Tweets are deduplicated by id, keeping the lowest ``line_id``. A parent must exist in the data and
have a smaller id, so there are no cycles. A self-reply or a reply to a missing tweet is a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, when

from chatterlens.operators.graph.forests import find_roots
from chatterlens.operators.joins import with_group_aggregates
from chatterlens.sources.tweets import load_tweets, real_tweets
from chatterlens.storage.scratch import materialise


def resolve_reply_threads(tweets: DataFrame) -> DataFrame:
    """Return ``tweet_id``, ``root_id``, ``depth`` and ``thread_size`` for each tweet with an id."""
    roots = find_roots(_materialise_reply_nodes(tweets))
    return with_group_aggregates(
        roots, ["root"], ["node"], thread_size=count("*")
    ).select(
        col("node").alias("tweet_id"),
        col("root").alias("root_id"),
        "depth",
        "thread_size",
    )


def summarise_conversations(tweets: DataFrame) -> DataFrame:
    """Return the root author, size, depth and time span of each thread with at least one reply."""
    nodes = _materialise_reply_nodes(tweets, "handle", "created")
    return (
        nodes.join(find_roots(nodes.select("node", "parent")), "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            min_by("handle", "depth").alias("starter"),
            count("*").alias("n_tweets"),
            count_distinct("handle").alias("n_handles"),
            F.max("depth").alias("max_depth"),
            F.min("created").alias("first_at"),
            F.max("created").alias("last_at"),
        )
        .filter(col("n_tweets") > 1)
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every tweet to the root tweet of its reply chain."""
    return resolve_reply_threads(load_tweets(spark, data_dir))


def conversation_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation's root author, participant count and time span."""
    return summarise_conversations(load_tweets(spark, data_dir))


def _materialise_reply_nodes(tweets: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialise one row per tweet id (``node``) with its ``parent`` and ``extra_columns``."""
    parent_id = when(col("reply_to") < col("tweet_id"), col("reply_to"))
    return materialise(
        real_tweets(tweets)
        .dropna(subset=["tweet_id"])
        .withColumn("parent", parent_id)
        .groupBy(col("tweet_id").alias("node"))
        .agg(
            *(
                min_by(name, "line_id").alias(name)
                for name in ("parent", *extra_columns)
            )
        )
    )
