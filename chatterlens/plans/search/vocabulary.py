"""Token frequencies and a word-to-line inverted index for the free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lower,
    shiftright,
    sort_array,
    struct,
)

from chatterlens.functions.text import tokens, words
from chatterlens.functions.values import sum_columns
from chatterlens.operators.ordering import with_position
from chatterlens.sources.tables import read_table
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.tables import write_table

INDEX_SCHEMA = (
    "word string, file_name string, block bigint, n bigint, line_ids array<bigint>"
)
BLOCK_BITS = 16


def rank_tokens(lines: DataFrame) -> DataFrame:
    """Return each lower-cased ``token`` with its count, file count and ``position`` by count."""
    occurrences = lines.select(
        "file_name", explode(tokens(lower("line"))).alias("token")
    )
    counts = occurrences.groupBy("token").agg(
        count("*").alias("n"), count_distinct("file_name").alias("n_files")
    )
    return with_position(counts, [desc("n"), "token"])


def write_inverted_index(lines: DataFrame, path: str) -> DataFrame:
    """Write an inverted index with the occurrence count and line ids for each word and file.

    Posting lists are split into blocks of 65,536 consecutive ids to bound row and task size for
    common words and large files. Output files are sorted by word to enable data skipping.
    """
    block = shiftright("line_id", BLOCK_BITS).alias("block")
    occurrences = lines.select(
        "file_name", "line_id", explode(words("line")).alias("word")
    )
    postings = occurrences.groupBy("word", "file_name", block).agg(
        count("*").alias("n"), sort_array(collect_set("line_id")).alias("line_ids")
    )
    return write_table(postings.sortWithinPartitions("word"), path, INDEX_SCHEMA)


def find_lines_with_word(index: DataFrame, word: str) -> DataFrame:
    """Look up ``word`` in a stored index and return each match's ``file_name`` and ``line_id``."""
    postings = index.filter(col("word") == word.replace("'", "").lower())
    return postings.select("file_name", explode("line_ids").alias("line_id"))


def merge_posting_blocks(index: DataFrame) -> DataFrame:
    """Merge the blocks of a stored index into one posting list per word and file."""
    blocks = sort_array(collect_list(struct("block", "line_ids")))
    return index.groupBy("word", "file_name").agg(
        *sum_columns("n"), flatten(blocks["line_ids"]).alias("line_ids")
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every token in the free text."""
    return rank_tokens(read_table(spark, data_dir, "text_lines"))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a word-to-line inverted index of the free text."""
    lines = read_table(spark, data_dir, "text_lines")
    return merge_posting_blocks(
        write_inverted_index(lines, new_scratch_path(spark, "word_index"))
    )
