"""Post count, first and last post times, and average text length per Q&A user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string

from chatterlens.functions.decoding import clean_post_length
from chatterlens.functions.times import format_report_time
from chatterlens.functions.values import integer_mean
from chatterlens.operators.ordering import with_position
from chatterlens.sources.posts import parse_posts, post_faults, real_posts
from chatterlens.sources.tables import Paths, read_lines, table_path
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

# Report line template. Its whitespace is part of the output format.
REPORT_TEMPLATE = "User %s\t has posted %d times, first post : %s, last post :  %s, average length : %d"

TOTALS_SCHEMA = "user_id string, n_posts bigint, first_post timestamp, last_post timestamp, total_length bigint"


def compute_post_lengths(posts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``user_id``, ``created``, cleaned text ``length`` and extra columns per valid post."""
    length = clean_post_length("text").alias("length")
    return real_posts(posts).select("user_id", "created", length, *extra_columns)


def aggregate_user_totals(post_lengths: DataFrame) -> DataFrame:
    """Aggregate post totals per user. The average is omitted so that totals can be merged."""
    return post_lengths.groupBy("user_id").agg(
        count("*").alias("n_posts"),
        F.min("created").alias("first_post"),
        F.max("created").alias("last_post"),
        F.sum("length").alias("total_length"),
    )


def with_average_length(totals: DataFrame) -> DataFrame:
    """Add ``avg_length``, truncated to an integer."""
    return totals.withColumn("avg_length", integer_mean("total_length", "n_posts"))


def summarise_users(posts: DataFrame) -> DataFrame:
    """Return ``n_posts``, ``first_post``, ``last_post`` and ``avg_length`` per ``user_id``."""
    return with_average_length(aggregate_user_totals(compute_post_lengths(posts))).drop(
        "total_length"
    )


def format_summary_line() -> Column:
    """Format a summary row as a report line."""
    first = format_report_time("first_post")
    last = format_report_time("last_post")
    return format_string(
        REPORT_TEMPLATE, "user_id", "n_posts", first, last, "avg_length"
    )


def run_user_post_summary(spark: SparkSession, posts: Paths, output: str) -> Report:
    """Write one line per user in byte order of ``user_id``, and count the malformed input lines."""
    report = ReportWriter(spark, "user_post_summary", output, posts=posts)
    parsed = report.count_faults(parse_posts(read_lines(spark, posts)), post_faults())
    summary = materialise(summarise_users(parsed))
    report.write(summary, [format_summary_line()], order=["user_id"])
    return report.publish(summary)


def number_report_lines(summary: DataFrame) -> DataFrame:
    """Return each user's ``report_line`` with its ``position`` across all report files."""
    report_lines = summary.select("user_id", format_summary_line().alias("report_line"))
    return with_position(report_lines, ["user_id"]).select(
        "position", "user_id", "report_line"
    )


def user_post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's posts in the post history."""
    posts = table_path(data_dir, "post_lines")
    output = new_scratch_path(spark, "user_post_summary")
    return run_user_post_summary(spark, posts, output).rows


def user_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-user summary and return the report lines with their positions."""
    return number_report_lines(user_post_summary(spark, data_dir))
