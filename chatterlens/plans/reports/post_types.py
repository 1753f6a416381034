"""Question and response counts for a post history dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chatterlens.sources.posts import parse_posts, post_faults, type_label
from chatterlens.sources.tables import Paths, read_lines, table_path
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise


def count_post_types(posts: DataFrame) -> DataFrame:
    """Return ``label`` and line count ``n`` for questions and responses, omitting absent types."""
    return (
        posts.groupBy(type_label().alias("label")).agg(count("*").alias("n")).dropna()
    )


def run_post_type_counts(spark: SparkSession, posts: Paths, output: str) -> Report:
    """Write ``label<TAB>n`` in label order, and count the malformed lines."""
    report = ReportWriter(spark, "post_type_counts", output, posts=posts)
    parsed = report.count_faults(parse_posts(read_lines(spark, posts)), post_faults())
    counts = materialise(count_post_types(parsed))
    report.write(counts, ["label", "n"], order=["label"])
    return report.publish(counts)


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions and responses in the post history."""
    posts = table_path(data_dir, "post_lines")
    output = new_scratch_path(spark, "post_type_counts")
    return run_post_type_counts(spark, posts, output).rows
