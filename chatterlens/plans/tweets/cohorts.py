"""Comparison of average tweet activity across cohorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chatterlens.operators.joins import lookup_join
from chatterlens.operators.substrings import find_substrings
from chatterlens.plans.reports.cohort import (
    aggregate_activity_by_handle,
    cohort_aggregates,
    find_cohort_members,
    aggregate_member_activity,
)
from chatterlens.sources.parameters import load_cohort_markers
from chatterlens.sources.profiles import load_profiles, real_profiles
from chatterlens.sources.tweets import load_tweets, real_tweets


def compare_cohorts(
    tweets: DataFrame, profiles: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return the member count, totals and averages for each cohort, including empty cohorts.

    A handle is a member if the raw location of any of its profiles contains one of the
    cohort's markers. Members are deduplicated within each cohort.
    """
    patterns = markers.filter(col("marker") != "").select(
        "cohort", col("marker").alias("needle")
    )
    locations = real_profiles(profiles).select("handle", "location_raw")
    matches = find_substrings(
        locations, "location_raw", "handle", patterns.select("needle").distinct()
    )
    members = lookup_join(matches, patterns, ["needle"], ["handle"]).select(
        "handle", "cohort"
    )
    activity = members.distinct().join(
        aggregate_activity_by_handle(real_tweets(tweets)), "handle", "left"
    )
    return (
        activity.unionByName(markers.select("cohort"), allowMissingColumns=True)
        .groupBy("cohort")
        .agg(count("handle").alias("n_members"), *cohort_aggregates())
    )


def compare_cohort_rules(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the Georgia cohort report for each membership rule that matches at least one tweet.

    ``searched`` is the profile column that must contain a marker, and ``counted_once`` indicates
    whether profiles are deduplicated. The tweets are scanned once for all four rules.
    """
    members_by_rule = [
        find_cohort_members(
            profiles, column=search_column, distinct=deduplicate
        ).withColumns(
            {"searched": lit(search_column), "counted_once": lit(deduplicate)}
        )
        for search_column in ("line", "location_raw")
        for deduplicate in (False, True)
    ]
    activity = aggregate_member_activity(
        tweets, reduce(DataFrame.unionByName, members_by_rule)
    )
    return activity.groupBy("searched", "counted_once").agg(*cohort_aggregates())


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average tweet activity across all configured cohorts."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return compare_cohorts(tweets, profiles, load_cohort_markers(spark, data_dir))


def cohort_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how false matches (e.g. MEGA) and duplicate profiles affect the Georgia averages."""
    return compare_cohort_rules(
        load_tweets(spark, data_dir), load_profiles(spark, data_dir)
    )
