"""Text file readers that track line order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.types import StructType

from chatterlens.storage.scratch import materialise

_SPLIT_KEYS = ["file_path", "split_start"]


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more text files or directories as ``line_id``, ``file_name`` and ``line``.

    LF, CR and CRLF are all treated as line endings, and a leading byte-order mark is dropped.
    ``line_id`` is a struct that sorts by file name and then by position in the file, regardless of
    how files are split across tasks. Computing it requires no extra pass.
    """
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    file_name = url_decode(escaped_name).alias("file_name")
    line_id = struct(
        file_name,
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("task_row"),
    )
    raw_lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return raw_lines.select(
        line_id.alias("line_id"), file_name, make_valid_utf8("value").alias("line")
    )


def with_stable_ids(lines: DataFrame) -> DataFrame:
    """Make ``line_id`` stable across reads so that it can be used as a join key.

    Lines from text files are materialised because a second scan could produce different splits.
    """
    return (
        materialise(lines)
        if isinstance(lines.schema["line_id"].dataType, StructType)
        else lines
    )


def number_lines(lines: DataFrame, by: str = "file_name") -> DataFrame:
    """Convert :func:`read_text_files` output to ``file_name``, ``line_number`` and ``line``.

    The lines are never sorted. Row IDs are consecutive within an input split, so a running sum of
    each file's per-split line counts gives the offset from row ID to line number. The input is
    materialised first because a second scan could produce different splits. Pass
    ``by="file_path"`` to return full paths instead of file names.
    """
    materialised = materialise(lines.select("line_id.*", "line"))
    split_stats = materialised.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n_lines"), F.max("task_row").alias("last_row")
    )
    running_count = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *_SPLIT_KEYS, (running_count - col("last_row")).alias("shift")
    )
    line_number = (col("task_row") + col("shift")).alias("line_number")
    return materialised.join(offsets, _SPLIT_KEYS).select(by, line_number, "line")
