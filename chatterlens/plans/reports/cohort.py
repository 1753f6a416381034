"""Tweet activity metrics for a cohort of users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from chatterlens.functions.text import alnum_word_count
from chatterlens.functions.values import total, integer_mean
from chatterlens.sources.handles import with_handle
from chatterlens.sources.profiles import GEORGIA_MARKERS, in_cohort
from chatterlens.sources.tables import Paths, read_lines, tweet_and_profile_paths
from chatterlens.sources.tweets import parse_tweets
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

# Report line template. It starts with a tab because the key field is empty.
REPORT_TEMPLATE = (
    "\tUsers from Georgia have tweeted an average of %d tweets and %d words"
)


def find_cohort_members(
    profiles: DataFrame,
    markers: Sequence[str] = GEORGIA_MARKERS,
    column: str = "line",
    distinct: bool = False,
) -> DataFrame:
    """Return each member's ``handle`` and ``n_listings``, the weight applied to their tweets.

    The weight is the number of profile lines with a marker in ``column``, or 1 if ``distinct``.
    """
    n_listings = lit(1) if distinct else count("*")
    members = profiles.filter(in_cohort(markers, column)).groupBy("handle")
    return members.agg(n_listings.alias("n_listings"))


def aggregate_activity_by_handle(tweets: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate ``n_tweets`` and ``n_words`` per handle to avoid skew in downstream joins."""
    return tweets.groupBy(*keys, "handle").agg(
        count("*").alias("n_tweets"), F.sum(alnum_word_count("text")).alias("n_words")
    )


def aggregate_member_activity(
    tweets: DataFrame, members: DataFrame, *keys: str
) -> DataFrame:
    """Return tweet and word counts for members who tweeted, weighted by ``n_listings``.

    Words are counted before the join, so no text is shuffled regardless of cohort size.
    """
    weighted = {name: col(name) * col("n_listings") for name in ("n_tweets", "n_words")}
    activity = aggregate_activity_by_handle(tweets, *keys).join(members, "handle")
    return activity.withColumns(weighted).drop("n_listings")


def cohort_aggregates() -> list[Column]:
    """Return aggregate expressions for the totals, tweets per user and words per tweet.

    The expressions expect one input row per member.
    """
    n_users = count("n_tweets")
    n_tweets = total("n_tweets")
    n_words = total("n_words")
    return [
        n_users.alias("n_users"),
        n_tweets.alias("n_tweets"),
        n_words.alias("n_words"),
        integer_mean(n_tweets, n_users).alias("avg_tweets"),
        integer_mean(n_words, n_tweets).alias("avg_words"),
    ]


def summarise_cohort(tweets: DataFrame, members: DataFrame) -> DataFrame:
    """Return a single summary row for members who tweeted. Blank and short lines are counted."""
    return aggregate_member_activity(tweets, members).agg(*cohort_aggregates())


def run_cohort_activity(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write the Georgia cohort's summary line. Averages are ``null`` if it has no tweets."""
    report = ReportWriter(
        spark, "cohort_activity", output, tweets=tweets, profiles=profiles
    )
    members = find_cohort_members(with_handle(read_lines(spark, profiles)))
    activity = materialise(
        summarise_cohort(parse_tweets(read_lines(spark, tweets)), members)
    )
    report.write(activity, [format_string(REPORT_TEMPLATE, "avg_tweets", "avg_words")])
    return report.publish(activity)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average tweets per user and words per tweet for the Georgia cohort."""
    output = new_scratch_path(spark, "cohort_activity")
    return run_cohort_activity(spark, *tweet_and_profile_paths(data_dir), output).rows
