"""Rule-based document quality checks, and host-level filtering by failure rate.

A host's raw failure rate is unreliable when it has few documents. Host rates are modelled as draws
from a shared beta prior, fitted by the method of moments, and each host is scored by its posterior
mean: small hosts shrink towards the global rate, while large hosts stay near their observed rate.
Everything runs on built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from chatterlens.functions.values import (
    ColumnOrName,
    as_column,
    prevent_filter_pushdown,
    total,
)
from chatterlens.llm.text_columns import has_words, split_lines, words_of
from chatterlens.operators.joins import lookup_join
from chatterlens.storage.scratch import Scratch, materialise

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Failure thresholds: ``max_host_failure_rate`` applies to hosts, the rest to documents."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_hundred_words: int = 25
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``host``, the :func:`compute_text_stats` counts and flags per input row.

    ``base_failed`` flags too few words or too many repeated words, and ``failed`` any failed rule.
    ``host_failure_rate`` is the smoothed fraction of the host's documents that failed, and ``kept``
    is true if neither the document nor its host failed. For URLs, use :func:`extract_domain`.

    Null or empty text has no words and fails. Duplicate rows are all counted and ids may be null.
    Rows with a null host skip the host check and get a null rate. Other input columns are ignored.
    """
    texts = documents.select(
        "doc_id", as_column(host).cast("string").alias("host"), "text"
    )
    with Scratch(documents.sparkSession) as scratch:
        checked = scratch.save(_with_failure_flags(compute_text_stats(texts), rules))
        host_counts = scratch.save(
            checked.dropna(subset="host")
            .groupBy("host")
            .agg(F.count("*").alias("n"), count_if("failed").alias("n_failed"))
        )
        alpha, beta = fit_beta_prior(host_counts)
        posterior_mean = (col("n_failed") + alpha) / (col("n") + alpha + beta)
        host_rates = host_counts.select(
            "host", posterior_mean.alias("host_failure_rate")
        )
        joined = lookup_join(checked, host_rates, ["host"], ["doc_id"], "left")
        exceeds_max_rate = col("host_failure_rate") > rules.max_host_failure_rate
        return materialise(
            joined.select(*checked.columns, "host_failure_rate")
            .withColumn("host_failed", coalesce(exceeds_max_rate, lit(False)))
            .withColumn("kept", ~col("failed") & ~col("host_failed"))
        )


def extract_domain(url: ColumnOrName) -> Column:
    """Return a URL's lower-cased host without a leading ``www.``, or null if it is malformed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"\Awww\.", "")


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the per-host ``n_failed`` and ``n`` counts; return ``(alpha, beta)``.

    Uses Kleinman's method-of-moments estimator (1973): overdispersion of the rates gives the
    intraclass correlation (ICC) within a host, which determines the prior's weight.
    """
    n = col("n").cast("double")
    n_failed = col("n_failed").cast("double")
    sums = host_counts.agg(
        F.count("*"), *map(total, (n, n * n, n_failed, n_failed * n_failed / n))
    )
    n_hosts, n_docs, sum_sq_sizes, total_failed, weighted_sq_rates = sums.first()
    mean = total_failed / n_docs if n_docs else 0.0
    icc_denominator = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1) if n_docs else 0.0
    weight = MIN_PRIOR_WEIGHT
    if 0 < mean < 1 and icc_denominator > 0:
        icc_numerator = (weighted_sq_rates - total_failed * mean) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        weight = (
            icc_denominator / icc_numerator - 1
            if icc_numerator > 0
            else MAX_PRIOR_WEIGHT
        )
        weight = min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return mean * weight, (1 - mean) * weight


def compute_text_stats(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the statistics used by the quality rules.

    ``word_chars`` counts the code points in the ``n_words`` words. ``n_lines`` counts lines that
    contain a word, of which ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a three-word window that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    n_symbols = sum(
        octet_length(text) - octet_length(replace(text, lit(symbol)))
        for symbol in SYMBOLS
    )
    parts = struct(
        words_of(text).alias("words"),
        F.filter(split_lines(text), has_words).alias("lines"),
        n_symbols.alias("n_symbols"),
    )
    words = col("parts.words")
    lines = col("parts.lines")
    passthrough = struct(*texts.drop("text").columns).alias("others")
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": col("parts.n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_lines": size(lines),
    }
    return (
        texts.select(passthrough, prevent_filter_pushdown(parts).alias("parts"))
        .withColumn("windows", prevent_filter_pushdown(_sorted_windows(words)))
        .select(
            "others.*",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each window's 64-bit hash ``key`` and ``start``, sorted so duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        key = xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return struct(key.alias("key"), start.alias("start"))

    last_start = size(words) - WINDOW_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    return sort_array(transform(starts, build_window))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by a repeated window.

    Comparing sorted neighbours instead of searching for each window keeps long texts O(n log n).
    """

    def has_duplicate(window: Column, index: Column) -> Column:
        return window["key"].isin(
            *(get(windows, index + offset)["key"] for offset in (-1, 1))
        )

    covered_positions = transform(
        F.filter(windows, has_duplicate),
        lambda window: sequence(window["start"], window["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered_positions)))


def _with_failure_flags(text_stats: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_percent(count_col: str, total_col: str, percent: int) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    too_short = col("n_words") < rules.min_words
    too_repetitive = exceeds_percent(
        "n_repeat_words", "n_words", rules.max_repeat_word_percent
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", "n_words", rules.max_symbols_per_hundred_words
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", "n_lines", rules.max_duplicate_line_percent
    )
    base_failed = too_short | too_repetitive
    return text_stats.withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed | too_many_symbols | too_many_dup_lines,
        }
    )
