"""Match counts for a list of search terms, computed in a single scan of the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trunc

from chatterlens.functions.values import sum_columns
from chatterlens.operators.ranking import top_per_group
from chatterlens.operators.terms import TERM_KEY, match_terms
from chatterlens.sources.parameters import load_search_terms
from chatterlens.sources.profiles import homes, load_profiles
from chatterlens.sources.tables import read_table
from chatterlens.sources.tweets import dated_tweets, load_tweets


def count_terms(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the tokens and lines containing each term, omitting terms with no matches."""
    matches = match_terms(lines.select("line_id", "line"), "line", terms)
    return matches.groupBy(*TERM_KEY).agg(
        *sum_columns("n_tokens"), count("*").alias("n_lines")
    )


def top_documents(documents: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per term by number of matching tokens."""
    matches = match_terms(documents.select("doc_id", "text"), "text", terms)
    ranked = top_per_group(matches, TERM_KEY, [desc("n_tokens"), "doc_id"], k)
    return ranked.select(*TERM_KEY, "rank", "doc_id", "n_tokens")


def term_trends(tweets: DataFrame, profiles: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute matching tweet counts and their ``share`` of all tweets per term, location and week.

    Tweets are pre-aggregated by handle, week and term before the join to home locations. Totals
    go through the same aggregation under a null term, so each window has one row per term.
    """
    week = trunc("day", "week").alias("week")
    weekly = dated_tweets(tweets).select("line_id", "handle", week, "text")
    counts = (
        match_terms(weekly, "text", terms)
        .unionByName(weekly, allowMissingColumns=True)
        .groupBy("handle", "week", *TERM_KEY)
        .agg(count("*").alias("n_tweets"))
        .join(homes(profiles), "handle")
        .groupBy(*TERM_KEY, "location", "week")
        .agg(*sum_columns("n_tweets"))
    )
    total_tweets = F.max("n_tweets").over(Window.partitionBy("location", "week"))
    return counts.withColumn("share", col("n_tweets") / total_tweets).dropna(
        subset=["term"]
    )


def keyword_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every search term in the free text, using each term's case sensitivity setting."""
    lines = read_table(spark, data_dir, "text_lines")
    return count_terms(lines, load_search_terms(spark, data_dir))


def keyword_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each search term by term frequency."""
    documents = read_table(spark, data_dir, "documents")
    return top_documents(documents, load_search_terms(spark, data_dir))


def keyword_trends_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each search term is tweeted per location and week."""
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    return term_trends(tweets, profiles, load_search_terms(spark, data_dir))
