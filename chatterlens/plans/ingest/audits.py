"""Data quality audits of the exports: attribute statistics, profile coverage and load quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    trim,
    when,
)

from chatterlens.functions.text import remove_literal
from chatterlens.functions.times import utc_day
from chatterlens.functions.values import fingerprint, first_matching_label, total
from chatterlens.operators.joins import lookup_join
from chatterlens.sources.handles import is_header, load_handles
from chatterlens.sources.posts import with_attributes
from chatterlens.sources.profiles import profile_handles, real_profiles
from chatterlens.sources.tables import read_table
from chatterlens.sources.tweets import is_tweet, load_tweets, parse_tweets, real_tweets


def profile_attributes(post_lines: DataFrame) -> DataFrame:
    """Compute the line count, cardinality and maximum value length of each attribute.

    Distinct values are counted in two stages, the first keyed by value, so an attribute present on
    every line does not cause skew. Long values are hashed before the shuffle.
    """
    attributes = with_attributes(post_lines).select(
        "load_date",
        col("attributes.name").alias("names"),
        posexplode("attributes").alias("place", "found"),
    )
    is_last_of_name = array_position("names", col("found.name")) == col("place") + 1
    value = col("found.value")
    is_short = octet_length(value) < 32
    value_key = when(is_short, value.cast("binary")).otherwise(fingerprint(value))
    value_counts = (
        attributes.filter(is_last_of_name)
        .groupBy(
            col("found.name").alias("attribute"),
            length(value).alias("length"),
            value_key,
        )
        .agg(count("*").alias("n"), F.min("load_date").alias("first_load"))
    )
    return value_counts.groupBy("attribute").agg(
        F.sum("n").alias("n_lines"),
        total(when(col("length") == 0, col("n"))).alias("n_empty"),
        count("*").alias("n_values"),
        F.max("length").alias("max_length"),
        F.min("first_load").alias("first_load"),
    )


def audit_coverage(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count handles, tweets and profile lines by tweet-to-profile match status.

    A ``near_match`` matches a profile only after normalising quotes, surrounding spaces and case.
    An ``orphan`` has no match even then, and a ``silent`` handle has a profile but no tweets.
    """
    tweet_counts = (
        real_tweets(tweets).groupBy("handle").agg(count("*").alias("n_tweets"))
    )
    profile_counts = (
        real_profiles(profiles)
        .groupBy("handle")
        .agg(count("*").alias("n_profile_lines"))
    )
    handles = tweet_counts.join(profile_counts, "handle", "full").withColumn(
        "loose", _normalised_handle()
    )
    normalised_keys = profile_counts.select(
        _normalised_handle().alias("loose"), lit(True).alias("is_near")
    ).distinct()
    status = first_matching_label(
        {
            "silent": col("n_tweets").isNull(),
            "matched": col("n_profile_lines") == 1,
            "matched_repeatedly": col("n_profile_lines") > 1,
            "near_match": col("is_near"),
            "orphan": lit(True),
        }
    )
    return (
        lookup_join(handles, normalised_keys, ["loose"], ["handle"], "left")
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("n_handles"),
            total("n_tweets").alias("n_tweets"),
            total("n_profile_lines").alias("n_profile_lines"),
        )
    )


def suggest_handle_corrections(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the smallest candidate ``profile_handle`` and the candidate count per near match."""
    known_handles = profile_handles(profiles)
    tweet_counts = (
        real_tweets(tweets).groupBy("handle").agg(count("*").alias("n_tweets"))
    )
    unmatched = tweet_counts.join(known_handles, "handle", "left_anti").withColumn(
        "loose", _normalised_handle()
    )
    candidates = known_handles.groupBy(_normalised_handle().alias("loose")).agg(
        F.min("handle").alias("profile_handle"), count("*").alias("n_candidates")
    )
    return lookup_join(unmatched, candidates, ["loose"], ["handle"]).drop("loose")


def audit_loads(tweet_lines: DataFrame) -> DataFrame:
    """Count total, null, header, duplicate and late-arriving rows per load date.

    Duplicates are computed as a load's tweets minus those first seen in that load, so identical
    lines are aggregated map-side instead of all being shuffled to one task.
    """
    filled_lines = tweet_lines.withColumn("is_null", col("line").isNull()).fillna(
        {"line": ""}
    )
    parsed = parse_tweets(filled_lines)
    lines = parsed.withColumns(
        {"is_tweet": is_tweet(), "days_late": datediff("load_date", utc_day("created"))}
    )
    days_late = when(col("is_tweet"), col("days_late"))
    load_stats = lines.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        count_if("is_null").alias("n_null"),
        count_if(is_header()).alias("n_headers"),
        count_if("is_tweet").alias("n_tweets"),
        count(days_late).alias("n_dated"),
        count_if(days_late > 0).alias("n_late"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )
    first_seen_counts = (
        real_tweets(parsed)
        .groupBy(fingerprint("line"))
        .agg(min_by("load_date", "line_id").alias("load_date"))
        .groupBy("load_date")
        .agg(count("*").alias("n_originals"))
    )
    return load_stats.join(first_seen_counts, "load_date", "left").select(
        "load_date",
        "n_rows",
        "n_null",
        "n_headers",
        "n_tweets",
        (col("n_tweets") - coalesce("n_originals", lit(0))).alias("n_repeats"),
        (col("n_tweets") - col("n_dated")).alias("n_undated"),
        "n_late",
        "max_days_late",
    )


def post_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of each attribute in the post dumps."""
    return profile_attributes(read_table(spark, data_dir, "post_lines"))


def profile_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped by exact handle joins and fan-out caused by duplicate profiles."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return audit_coverage(load_tweets(spark, data_dir), profiles)


def handle_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a profile for each author whose handle differs only in quotes, padding or case."""
    profiles = load_handles(spark, data_dir, "profile_lines")
    return suggest_handle_corrections(load_tweets(spark, data_dir), profiles)


def tweet_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each daily tweet load for null, duplicate and late-arriving lines."""
    return audit_loads(read_table(spark, data_dir, "tweet_lines"))


def _normalised_handle() -> Column:
    return lower(trim(remove_literal("handle", '"')))
