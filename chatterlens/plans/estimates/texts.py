"""Approximate post length quantiles and word frequencies."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
)

from chatterlens.functions.times import utc_month
from chatterlens.operators.summaries import summarise
from chatterlens.plans.reports.post_summary import compute_post_lengths
from chatterlens.sources.corpus import load_corpus
from chatterlens.sources.posts import load_posts, type_label


def estimate_length_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate length percentiles per month and label, with rank error of at most ``1 / accuracy``."""
    post_lengths = compute_post_lengths(posts, type_label().alias("label")).dropna(
        subset=["label"]
    )
    quantiles = percentile_approx("length", [p / 100 for p in percentiles], accuracy)
    return post_lengths.groupBy(utc_month("created").alias("month"), "label").agg(
        count("*").alias("n_posts"),
        *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
    )


def estimate_frequent_words(corpus: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find all words with a relative frequency of at least ``min_support`` within their source.

    Each task builds a bounded-size Misra-Gries sketch, and only the sketches are shuffled. Tracking
    ``12 / min_support`` words keeps the error below a quarter of the threshold, so filtering at three
    quarters of it gives no false negatives and no words below half the threshold.
    """
    max_tracked = lit(math.ceil(12 / min_support))
    max_reported = lit(math.ceil(2 / min_support))

    def merge_sketches(sketch_col: str) -> Column:
        return call_function("approx_top_k_combine", col(sketch_col), max_tracked)

    sketches = summarise(
        corpus.select("source", explode("words").alias("word")),
        ["source"],
        summary=(
            call_function("approx_top_k_accumulate", col("word"), max_tracked),
            merge_sketches,
        ),
        total_words=(count("*"), F.sum),
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("summary"), max_reported)
    )
    word_counts = sketches.select(
        "source", estimates.alias("word", "approx_n"), "total_words"
    )
    return word_counts.filter(
        col("approx_n") >= 0.75 * min_support * col("total_words")
    )


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly length percentiles for questions and responses."""
    return estimate_length_quantiles(load_posts(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in tweets, posts and free text without a full word count."""
    return estimate_frequent_words(load_corpus(spark, data_dir))
