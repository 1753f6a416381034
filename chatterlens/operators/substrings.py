"""A substring join between two tables of any size, implemented with equi-joins.

Search strings (needles) are bucketed by length: 1, 2-3, 4-7, 8-15 and so on. For each bucket,
candidate substrings that could start with a needle are extracted from the text. A join on the first
1, 2, 4 or 8 characters looks up the needle lengths for that prefix. Candidates are then truncated to
those lengths and joined to the needles. No candidate is compared against a list of needles, so the
cost does not grow with the number of needles that share a prefix.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from chatterlens.functions.text import escape_regex
from chatterlens.operators.joins import lookup_join

_NON_ASCII = "\x80"


def find_substrings(
    df: DataFrame, text_col: str, id_col: str, needles: DataFrame
) -> DataFrame:
    """Return one row per input row and ``needle`` found in its text, dropping ``text_col``.

    ``needles`` is a materialised table with a single ``needle`` column of distinct non-empty strings.
    """
    bucketed_needles = needles.withColumn("_length", length("needle")).withColumn(
        "_width", expr("shiftleft(1, length(bin(_length)) - 1)")
    )
    columns = df.drop(text_col).columns
    candidate_exprs = [
        struct(
            lit(width).alias("_width"),
            array_distinct(regexp_extract_all(text_col, lit(pattern), 1)).alias(
                "_stretches"
            ),
        )
        for width, pattern in _build_candidate_patterns(bucketed_needles)
    ]
    if not candidate_exprs:
        return df.select(*columns, col(text_col).alias("needle")).limit(0)
    candidates = (
        df.select(*columns, inline(array(*candidate_exprs)))
        .select(*columns, "_width", explode("_stretches").alias("_stretch"))
        .select(*columns, "_stretch", left("_stretch", "_width").alias("_prefix"))
    )
    prefixes = bucketed_needles.groupBy(left("needle", "_width").alias("_prefix")).agg(
        collect_set("_length").alias("_lengths")
    )
    substrings = (
        lookup_join(candidates, prefixes, ["_prefix"], [id_col])
        .withColumn("_length", explode("_lengths"))
        .filter(col("_length") <= length("_stretch"))
        .select(*columns, left("_stretch", "_length").alias("needle"))
    )
    matches = lookup_join(substrings, needles, ["needle"], [id_col], "left_semi")
    return matches.select(*columns, "needle").distinct()


def _build_candidate_patterns(bucketed_needles: DataFrame) -> list[tuple[int, str]]:
    """Return each needle bucket's prefix width and a regex that extracts overlapping candidates.

    Candidates are limited to the characters in the bucket's needles, which prunes most of the text.
    Needles with punctuation or spaces get separate buckets, so that a few of them do not make every
    pattern less selective. There are at most 62 buckets of at most 129 characters each.
    """
    chars = split(regexp_replace("needle", r"\P{ASCII}", _NON_ASCII), "")
    bucket_stats = (
        bucketed_needles.select(
            "*", posexplode(array_distinct(chars)).alias("place", "letter")
        )
        .groupBy("_width", col("needle").rlike(r"\W"))
        .agg(
            F.min("_length").alias("shortest"),
            F.max("_length").alias("longest"),
            collect_set(when(col("place") == 0, col("letter"))).alias("initials"),
            collect_set("letter").alias("letters"),
        )
    )
    patterns = []
    for row in bucket_stats.collect():
        suffix_pattern = (
            f"{_character_class(row.letters)}{{{row.shortest - 1},{row.longest - 1}}}"
        )
        patterns.append(
            (row["_width"], f"(?=({_character_class(row.initials)}{suffix_pattern}))")
        )
    return sorted(patterns)


def _character_class(chars: Collection[str]) -> str:
    """Build a regex character class as a flat list of characters, which Java matches fastest."""
    if _NON_ASCII not in chars:
        return f"[{escape_regex(''.join(sorted(chars)))}]"
    excluded = "".join(char for char in map(chr, range(0x80)) if char not in chars)
    return f"[^{escape_regex(excluded)}]" if excluded else "(?s:.)"
