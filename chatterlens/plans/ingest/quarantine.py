"""Validate the structured exports and quarantine malformed lines with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chatterlens.functions.values import first_matching_label
from chatterlens.sources.posts import parse_posts, post_faults
from chatterlens.sources.profiles import parse_profiles, profile_faults
from chatterlens.sources.tables import read_table
from chatterlens.sources.tweets import parse_tweets, tweet_faults
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.tables import write_table_metadata, write_table

QUARANTINE_SCHEMA = "source string, line_id bigint, reason string, line string"

_FORMATS = {
    "tweet_lines": (parse_tweets, tweet_faults),
    "profile_lines": (parse_profiles, profile_faults),
    "post_lines": (parse_posts, post_faults),
}


def find_invalid_lines(source: str, lines: DataFrame) -> DataFrame:
    """Return the invalid rows of a line table, each with its first failed check as ``reason``."""
    parse, get_error_conditions = _FORMATS[source]
    filled_lines = lines.withColumn("as_delivered", col("line")).fillna({"line": ""})
    reason = first_matching_label(
        {"null_line": col("as_delivered").isNull(), **get_error_conditions()}
    )
    checked_lines = parse(filled_lines).select(
        lit(source).alias("source"),
        "line_id",
        reason.alias("reason"),
        col("as_delivered").alias("line"),
    )
    return checked_lines.dropna(subset=["reason"])


def quarantine(sources: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the invalid rows of the given line tables to ``path`` and return them.

    Counts per source and reason are logged and saved as table metadata.
    """
    invalid_lines = reduce(
        DataFrame.unionByName,
        (find_invalid_lines(*source) for source in sources.items()),
    )
    quarantined = write_table(invalid_lines, path, QUARANTINE_SCHEMA)
    counts = [
        row.asDict()
        for row in sorted(quarantined.groupBy("source", "reason").count().collect())
    ]
    write_table_metadata(quarantined.sparkSession, path, counts)
    return quarantined


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed tweet, profile and post line with its rejection reason."""
    sources = {name: read_table(spark, data_dir, name) for name in _FORMATS}
    return quarantine(sources, new_scratch_path(spark, "quarantine"))
