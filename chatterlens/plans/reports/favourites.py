"""The most favourited tweets, joined to the profiles whose handles they contain."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, explode, struct

from chatterlens.operators.ranking import TieStrategy, top_scores
from chatterlens.sources.handles import with_handle
from chatterlens.sources.tables import Paths, read_lines, tweet_and_profile_paths
from chatterlens.sources.tweets import (
    parse_tweets,
    filter_rankable_tweets,
    tweet_faults,
)
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

TOP_TWEETS = 10

MatchMode = Literal["contains", "author"]


def rank_by_favourites(
    tweets: DataFrame, k: int = TOP_TWEETS, ties: TieStrategy = "collapse"
) -> DataFrame:
    """Return the ``k`` most favourited tweets with their ``rank``; ties go to the later line."""
    candidates = filter_rankable_tweets(tweets).select(
        "favs", "line_id", "handle", "line"
    )
    return top_scores(candidates, "favs", "line_id", k, ties)


def join_with_profiles(
    top_tweets: DataFrame, profiles: DataFrame, match: MatchMode = "contains"
) -> DataFrame:
    """Join tweets from :func:`rank_by_favourites` to each profile line whose handle they contain.

    A handle matches anywhere in the raw line, even inside a longer handle; ``match="author"``
    joins on the author's handle instead. Unmatched tweets are dropped and not replaced. The top
    tweets are sent to each task as one array of ``k`` rows, so the profiles are never shuffled.
    """
    join_conditions = {
        "contains": col("winner.line").contains(col("handle")),
        "author": col("winner.handle") == col("handle"),
    }
    if match not in join_conditions:
        raise ValueError(
            f"match must be one of {sorted(join_conditions)}, not {match!r}"
        )
    top_tweets_array = top_tweets.agg(
        collect_list(struct("favs", "handle", "line"))
    ).scalar()
    return (
        profiles.withColumn("board", top_tweets_array)
        .withColumn("winner", explode("board"))
        .filter(join_conditions[match])
        .select(
            col("line_id").alias("profile_line_id"),
            col("handle").alias("user_handle"),
            col("line").alias("user_line"),
            col("winner.favs").alias("favs"),
            col("winner.line").alias("tweet_line"),
        )
    )


def run_top_favourited(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write ``user_line<TAB>tweet_line`` in profile order, and count the malformed tweet lines."""
    report = ReportWriter(
        spark, "top_favourited", output, tweets=tweets, profiles=profiles
    )
    parsed = report.count_faults(
        parse_tweets(read_lines(spark, tweets)), tweet_faults()
    )
    top_tweets = materialise(rank_by_favourites(parsed))
    pairs = materialise(
        join_with_profiles(top_tweets, with_handle(read_lines(spark, profiles)))
    )
    report.write(
        pairs, ["user_line", "tweet_line"], order=["profile_line_id", desc("favs")]
    )
    return report.publish(pairs)


def top_favourited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ten most favourited tweets to the profiles whose handles they contain."""
    output = new_scratch_path(spark, "top_favourited")
    return run_top_favourited(spark, *tweet_and_profile_paths(data_dir), output).rows
