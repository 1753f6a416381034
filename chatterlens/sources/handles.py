"""Shared parsing for tweet and profile exports: comma-separated lines that begin with a handle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from chatterlens.functions.values import prevent_filter_pushdown
from chatterlens.sources.tables import read_table

HEADER_HANDLE = "Handle"


def with_handle(lines: DataFrame) -> DataFrame:
    """Drop null lines and add ``handle``, the raw value of the first field."""
    non_null_lines = lines.filter(col("line").isNotNull())
    return non_null_lines.withColumn("handle", substring_index("line", ",", 1))


def load_handles(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an export and parse only ``handle``, for jobs that need no other fields."""
    return with_handle(read_table(spark, data_dir, table))


def with_fields(lines: DataFrame) -> DataFrame:
    """Apply :func:`with_handle` and add the ``fields`` array.

    Quoting is unreliable, so lines are split on every comma and fields are indexed from both ends.
    """
    return with_handle(lines).withColumn(
        "fields", prevent_filter_pushdown(split("line", ","))
    )


def field_from_end(position: int, min_fields: int) -> Column:
    """Return the field at 1-based ``position`` from the end; null if there are too few fields."""
    return when(size("fields") >= min_fields, try_element_at("fields", lit(-position)))


def is_header() -> Column:
    """Check whether a line is a header. Headers can appear anywhere in an export."""
    return col("handle") == HEADER_HANDLE


def has_handle() -> Column:
    """Check that a line's handle is neither empty nor the header value."""
    return ~col("handle").isin("", HEADER_HANDLE)
