"""Handles bucketed by tweet count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from chatterlens.functions.values import ColumnOrName, as_column, concat_in_order
from chatterlens.sources.handles import with_handle
from chatterlens.sources.profiles import real_profiles
from chatterlens.sources.tables import Paths, read_lines, tweet_and_profile_paths
from chatterlens.sources.tweets import parse_tweets, real_tweets
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

ACTIVITY_THRESHOLD = 10

# Bucket names (also used as output names) and the template for a report line's value field.
BELOW = "belowtentweets"
EXACTLY = "exactlytentweets"
ABOVE = "abovetentweets"
DETAILS_TEMPLATE = "Details %s Count %d"


def count_tweets_by_handle(tweets: DataFrame) -> DataFrame:
    """Return ``handle`` and ``tweet_count`` for every author."""
    return real_tweets(tweets).groupBy("handle").agg(F.count("*").alias("tweet_count"))


def activity_bucket(
    tweet_count: ColumnOrName, threshold: int = ACTIVITY_THRESHOLD
) -> Column:
    """Return the bucket name for a count below, above or equal to the threshold."""
    count = as_column(tweet_count)
    return (
        when(count < threshold, BELOW).when(count > threshold, ABOVE).otherwise(EXACTLY)
    )


def bucket_handles(
    tweets: DataFrame,
    profiles: DataFrame,
    threshold: int = ACTIVITY_THRESHOLD,
    keep_equal: bool = False,
) -> DataFrame:
    """Return ``bucket``, ``handle``, ``details`` and ``tweet_count`` for handles in either input.

    ``details`` concatenates a handle's profile lines in input order. Handles whose count equals
    the threshold are excluded unless ``keep_equal`` is set.
    """
    details = (
        real_profiles(profiles)
        .groupBy("handle")
        .agg(concat_in_order("line", "line_id").alias("details"))
    )
    handles = count_tweets_by_handle(tweets).join(details, "handle", "full")
    bucket = activity_bucket("tweet_count", threshold).alias("bucket")
    bucketed = handles.fillna({"tweet_count": 0, "details": ""}).select(
        bucket, "handle", "details", "tweet_count"
    )
    return bucketed if keep_equal else bucketed.filter(col("bucket") != EXACTLY)


def run_activity_buckets(
    spark: SparkSession, tweets: Paths, profiles: Paths, output: str
) -> Report:
    """Write handles above and below ten tweets to separate named outputs, sorted by handle."""
    report = ReportWriter(
        spark, "activity_buckets", output, tweets=tweets, profiles=profiles
    )
    parsed = parse_tweets(read_lines(spark, tweets))
    handles = materialise(
        bucket_handles(parsed, with_handle(read_lines(spark, profiles)))
    )
    fields = ["handle", format_string(DETAILS_TEMPLATE, "details", "tweet_count")]
    for bucket in (ABOVE, BELOW):
        report.write(
            handles.filter(col("bucket") == bucket), fields, ["handle"], output=bucket
        )
    return report.publish(handles)


def activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket handles as above or below ten tweets, with their profiles and tweet counts."""
    output = new_scratch_path(spark, "activity_buckets")
    return run_activity_buckets(spark, *tweet_and_profile_paths(data_dir), output).rows
