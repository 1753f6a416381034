"""A combined text corpus of tweets, posts and free text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatterlens.functions.decoding import clean_post_text
from chatterlens.functions.text import tokens, words
from chatterlens.functions.values import prevent_filter_pushdown
from chatterlens.sources.posts import load_posts, real_posts
from chatterlens.sources.tables import read_table
from chatterlens.sources.tweets import load_tweets, real_tweets


def build_corpus(
    tweets: DataFrame, posts: DataFrame, text_lines: DataFrame
) -> DataFrame:
    """Return the ``words``, ``tokens`` and ``source`` (tweets, posts or text) of each record."""
    sources = {
        "tweets": (real_tweets(tweets), col("text")),
        "posts": (real_posts(posts), clean_post_text("text")),
        "text": (text_lines.dropna(subset=["line"]), col("line")),
    }
    source_dfs = [
        df.select(
            lit(source).alias("source"), prevent_filter_pushdown(text).alias("text")
        )
        for source, (df, text) in sources.items()
    ]
    token_columns = {"words": words("text"), "tokens": tokens("text")}
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .withColumns(token_columns)
        .drop("text")
    )


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from the tables in ``data_dir``."""
    text_lines = read_table(spark, data_dir, "text_lines")
    return build_corpus(
        load_tweets(spark, data_dir), load_posts(spark, data_dir), text_lines
    )
