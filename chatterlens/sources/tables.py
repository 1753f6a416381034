"""Readers for the tables in a data directory, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatterlens.sources.text_files import read_text_files
from chatterlens.storage.files import SharedPath

LINE_SCHEMA = "line_id bigint, file_name string, load_date date, line string"

SCHEMAS = {
    "tweet_lines": LINE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
    "post_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "documents": "doc_id bigint, text string",
    "search_terms": "term string, case_sensitive boolean",
    "cohort_markers": "cohort string, marker string",
}

Paths = str | Sequence[str]


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def tweet_and_profile_paths(data_dir: str) -> tuple[str, str]:
    """Return the two input paths for reports that join tweets to profiles."""
    return table_path(data_dir, "tweet_lines"), table_path(data_dir, "profile_lines")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a job's non-null input lines as ``line_id``, ``file_name`` and ``line``.

    Paths ending in ``.parquet`` are read as line tables, and all others as text files or
    directories. In both cases, ``line_id`` sorts in input order.
    """
    if not _are_tables(paths):
        return read_text_files(spark, paths)
    lines = spark.read.schema(LINE_SCHEMA).parquet(*_as_list(paths))
    return lines.filter(col("line").isNotNull()).drop("load_date")


def check_input(spark: SparkSession, paths: Paths) -> None:
    """Validate that the input paths for :func:`read_lines` all exist and share one format."""
    _are_tables(paths)
    for path in _as_list(paths):
        if SharedPath(spark, path).last_match() is None:
            raise FileNotFoundError(f"input does not exist: {path}")


def _are_tables(paths: Paths) -> bool:
    parquet_flags = {path.rstrip("/").endswith(".parquet") for path in _as_list(paths)}
    if len(parquet_flags) != 1:
        raise ValueError(f"an input is either line tables or text files, not {paths}")
    return parquet_flags.pop()


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
