"""Tweet exports: ``Handle,Tweet,Created,Favs,Id,ReplyTo``, where the tweet may hold commas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, greatest, lit, size

from chatterlens.functions.times import utc_day
from chatterlens.functions.values import to_id, to_int, to_utc_time
from chatterlens.sources.handles import (
    field_from_end,
    has_handle,
    is_header,
    with_fields,
)
from chatterlens.sources.tables import read_table

_MIN_FIELDS = 6
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Add ``handle``, ``text``, ``created``, ``favs``, ``tweet_id`` and ``reply_to`` columns.

    The text is everything between the first field and the last four, with commas removed. Lines
    with fewer than six fields get empty text, and invalid values become null. Only null lines are
    dropped, since each job applies its own filters.
    """
    n_fields = size("fields")
    text_fields = F.slice("fields", 2, greatest(n_fields - (_MIN_FIELDS - 1), lit(0)))
    created, favs, tweet_id, reply_to = (
        field_from_end(n, _MIN_FIELDS) for n in (4, 3, 2, 1)
    )
    parsed_columns = {
        "text": array_join(text_fields, ""),
        "created": to_utc_time(created, _TIMESTAMP_PATTERN),
        "favs": to_int(favs),
        "tweet_id": to_id(tweet_id),
        "reply_to": to_id(reply_to),
        "favs_raw": favs,
    }
    return with_fields(lines).withColumns(parsed_columns).drop("fields")


def load_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the tweet lines in ``data_dir``."""
    return parse_tweets(read_table(spark, data_dir, "tweet_lines"))


def is_tweet() -> Column:
    """Return a predicate for parsed lines that have a handle and non-empty text."""
    return has_handle() & (col("text") != "")


def real_tweets(tweets: DataFrame) -> DataFrame:
    """Filter out headers, blank or incomplete lines, and rows without a handle."""
    return tweets.filter(is_tweet())


def dated_tweets(tweets: DataFrame) -> DataFrame:
    """Keep valid tweets with a non-null timestamp and add a UTC ``day`` column."""
    valid_tweets = real_tweets(tweets).filter(col("created").isNotNull())
    return valid_tweets.withColumn("day", utc_day("created"))


def filter_rankable_tweets(tweets: DataFrame) -> DataFrame:
    """Keep rows that are eligible for ranking by favourite count.

    These rankings treat any row with the handle ``handle`` or the text ``Tweet`` as a header.
    """
    return tweets.filter(
        ~col("handle").isin("", "handle")
        & ~col("text").isin("", "Tweet")
        & col("favs").isNotNull()
    )


def tweet_faults() -> dict[str, Column]:
    """Return the validation failure conditions for parsed tweet lines, most basic first."""
    return {
        "blank": col("line") == "",
        "too_few_fields": ~is_header() & col("favs_raw").isNull(),
        "empty_handle": col("handle") == "",
        "bad_favs": ~is_header() & (col("favs_raw") != "") & col("favs").isNull(),
    }
