"""A per-user post summary, updated incrementally without reprocessing earlier dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.times import utc_month
from chatterlens.functions.values import fingerprint, sum_columns
from chatterlens.plans.incremental.loads import backfill
from chatterlens.plans.reports.post_summary import (
    TOTALS_SCHEMA,
    compute_post_lengths,
    aggregate_user_totals,
    with_average_length,
)
from chatterlens.sources.posts import parse_posts
from chatterlens.sources.tables import read_table
from chatterlens.storage.layout import Table, by_column
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update


def _combine_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        *sum_columns("n_posts", "total_length"),
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"),
    )


USER_TOTALS = Table("user_totals", TOTALS_SCHEMA, combine=_combine_totals)
SEEN_POSTS = Table("seen_posts", "fingerprint binary, month date", by_column("month"))


def merge_user_totals(store: Update, lines: DataFrame) -> None:
    """Deduplicate posts against earlier loads and add the new ones to the per-user totals.

    Line fingerprints are stored in a table partitioned by post month. Duplicate lines have the same
    month, so a load is only checked against the partitions it touches.
    """
    dedup_cols = [
        fingerprint("line").alias("fingerprint"),
        utc_month("created").alias("month"),
    ]
    posts = store.scratch.save(
        compute_post_lengths(parse_posts(lines), *dedup_cols).distinct()
    )
    new_posts = store.insert_new(SEEN_POSTS, posts, ["fingerprint"])
    store.append(USER_TOTALS, aggregate_user_totals(new_posts))


def user_post_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user post summary incrementally, deduplicating redelivered rows."""
    lines = read_table(spark, data_dir, "post_lines")
    store_path = new_scratch_path(spark, "user_totals")
    return with_average_length(
        backfill(lines, store_path, merge_user_totals).read(USER_TOTALS)
    )
