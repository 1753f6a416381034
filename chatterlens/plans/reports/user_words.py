"""Total word count of a single handle's tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chatterlens.functions.text import remove_literal, word_count
from chatterlens.sources.tables import Paths, read_lines, table_path
from chatterlens.sources.tweets import parse_tweets
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

DEFAULT_HANDLE = "quillovar_wire"


def filter_by_handle(tweets: DataFrame, handle: str) -> DataFrame:
    """Return the rows for ``handle``, ignoring double quotes in the exported handle."""
    return tweets.filter(remove_literal("handle", '"') == handle)


def count_user_words(tweets: DataFrame, handle: str) -> DataFrame:
    """Return ``handle`` and ``n_words`` (possibly 0), or no rows if the handle has no lines."""
    total = filter_by_handle(tweets, handle).agg(
        F.sum(word_count("text")).alias("n_words")
    )
    return total.dropna().select(lit(handle).alias("handle"), "n_words")


def run_user_word_count(
    spark: SparkSession, tweets: Paths, handle: str, output: str
) -> Report:
    """Write the word count report as ``handle<TAB>n_words``."""
    writer = ReportWriter(
        spark, "user_word_count", output, tweets=tweets, handle=handle
    )
    counts = materialise(
        count_user_words(parse_tweets(read_lines(spark, tweets)), handle)
    )
    writer.write(counts, ["handle", "n_words"])
    return writer.publish(counts)


def user_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words tweeted by the default handle."""
    tweets = table_path(data_dir, "tweet_lines")
    output = new_scratch_path(spark, "user_word_count")
    return run_user_word_count(spark, tweets, DEFAULT_HANDLE, output).rows
