"""Monthly activity, cohort retention and post length statistics for Q&A users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, months_between

from chatterlens.functions.times import utc_month
from chatterlens.functions.values import sum_columns
from chatterlens.operators.quantiles import describe
from chatterlens.plans.reports.post_summary import compute_post_lengths
from chatterlens.sources.posts import (
    QUESTION,
    RESPONSE,
    is_type,
    load_posts,
    real_posts,
    type_label,
)


def aggregate_user_months(posts: DataFrame) -> DataFrame:
    """Count posts by type per user and ``month``; ``cohort_month`` is the user's first month.

    Posts are aggregated first, so the window has one row per month even for the most active user.
    """
    user_months = (
        real_posts(posts)
        .groupBy("user_id", utc_month("created").alias("month"))
        .agg(
            count_if(is_type(QUESTION)).alias("n_questions"),
            count_if(is_type(RESPONSE)).alias("n_responses"),
            count_if(type_label().isNull()).alias("n_other"),
        )
    )
    return user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )


def aggregate_monthly_activity(posts: DataFrame) -> DataFrame:
    """Return monthly post counts by type, with active, new and cumulative user counts.

    The running sum is computed after aggregation, over one row per month.
    """
    monthly = (
        aggregate_user_months(posts)
        .groupBy("month")
        .agg(
            *sum_columns("n_questions", "n_responses", "n_other"),
            count("*").alias("n_users"),
            count_if(col("month") == col("cohort_month")).alias("n_new_users"),
        )
    )
    return monthly.withColumn(
        "total_users", F.sum("n_new_users").over(Window.orderBy("month"))
    )


def compute_cohort_retention(posts: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort that posts ``month_offset`` months later."""
    offset = (
        F.round(months_between("month", "cohort_month"))
        .cast("int")
        .alias("month_offset")
    )
    active = (
        aggregate_user_months(posts)
        .groupBy("cohort_month", offset)
        .agg(count("*").alias("n_users"))
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return active.withColumns(
        {"cohort_size": cohort_size, "retention": col("n_users") / cohort_size}
    )


def compute_length_stats(posts: DataFrame) -> DataFrame:
    """Return the min, exact median, max and standard deviation of each user's post lengths."""
    stats = ("min", "median", "max", "stddev")
    return describe(compute_post_lengths(posts), ["user_id"], "length").select(
        "user_id",
        col("n").alias("n_posts"),
        *(col(stat).alias(f"{stat}_length") for stat in stats),
    )


def monthly_post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions, responses, active users and new users per month."""
    return aggregate_monthly_activity(load_posts(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, grouping users by the month of their first post."""
    return compute_cohort_retention(load_posts(spark, data_dir))


def user_post_length_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each user's post lengths."""
    return compute_length_stats(load_posts(spark, data_dir))
