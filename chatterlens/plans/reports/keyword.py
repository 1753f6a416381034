"""Counts of free-text tokens that contain a keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_count

from chatterlens.functions.text import token_search_pattern
from chatterlens.sources.tables import Paths, read_lines, table_path
from chatterlens.storage.reports import Report, ReportWriter
from chatterlens.storage.scratch import new_scratch_path, materialise

DEFAULT_WORD = "the"


def count_keyword(
    lines: DataFrame, word: str, case_sensitive: bool = True
) -> DataFrame:
    """Return ``word`` and ``n``, the number of tokens containing it as a literal substring.

    The result is empty if nothing matches. Case-insensitive matching lower-cases only the lines,
    so ``word`` must then be passed in lower case.
    """
    text = col("line") if case_sensitive else lower("line")
    n_tokens = regexp_count(text, lit(token_search_pattern(word)))
    total = lines.filter(text.contains(word)).agg(F.sum(n_tokens).alias("n"))
    return total.filter(col("n") > 0).select(lit(word).alias("word"), "n")


def run_keyword_count(
    spark: SparkSession,
    text: Paths,
    word: str,
    output: str,
    case_sensitive: bool = True,
) -> Report:
    """Write ``word<TAB>n``, and record the count in the ``matching_tokens`` counter."""
    report = ReportWriter(
        spark,
        "keyword_count",
        output,
        text=text,
        word=word,
        case_sensitive=case_sensitive,
    )
    counts = materialise(count_keyword(read_lines(spark, text), word, case_sensitive))
    report.write(counts, ["word", "n"])
    row = counts.first()
    return report.publish(counts, matching_tokens=row.n if row else 0)


def keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free-text tokens that contain ``the``."""
    text = table_path(data_dir, "text_lines")
    return run_keyword_count(
        spark, text, DEFAULT_WORD, new_scratch_path(spark, "keyword_count")
    ).rows
