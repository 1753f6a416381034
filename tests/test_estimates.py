"""Check that approximate results are within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode

from chatterlens.functions.sketches import estimate_cardinality, build_sketch
from chatterlens.plans.estimates import audiences, texts
from chatterlens.sources.corpus import load_corpus
from tests.support import collect_sorted_rows, query_reference_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_data):
    return str(samples / "sf0.1") if request.param == "sample" else odd_data


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_location_totals(spark, data_dir):
    locations = dict(query_reference_rows(data_dir, "homes", "handle, location"))
    authors = defaultdict(list)
    words = defaultdict(set)
    for handle, tweet_words in query_reference_rows(
        data_dir, "real_tweets", "handle, words"
    ):
        if handle in locations:
            authors[locations[handle]].append(handle)
            words[locations[handle]].update(tweet_words)
    assert collect_sorted_rows(audiences.approx_location_totals(spark, data_dir)) == [
        (
            location,
            len(handles),
            approx_estimate(len(set(handles))),
            approx_estimate(len(words[location])),
        )
        for location, handles in sorted(authors.items())
    ]


def test_rolling_active_handles(spark, data_dir):
    authors_by_day = defaultdict(list)
    for day, handle in query_reference_rows(data_dir, "dated_tweets", "day, handle"):
        authors_by_day[day].append(handle)

    def count_active_handles(day: date, window_days: int) -> int:
        return len(
            {
                h
                for offset in range(window_days)
                for h in authors_by_day.get(day - timedelta(offset), [])
            }
        )

    assert collect_sorted_rows(
        audiences.approx_rolling_active_handles(spark, data_dir)
    ) == [
        (
            day,
            len(handles),
            *(
                approx_estimate(count_active_handles(day, window_days))
                for window_days in (1, 7, 28)
            ),
        )
        for day, handles in sorted(authors_by_day.items())
    ]


def test_audience_overlap(spark, data_dir):
    users, n_tweets = defaultdict(set), Counter()
    for handle, tags in query_reference_rows(
        data_dir, "real_tweets", "handle, list_distinct(hashtags)"
    ):
        n_tweets.update(tags)
        for tag in tags:
            users[tag].add(handle)
    top_tags = sorted(n_tweets, key=lambda tag: (-n_tweets[tag], tag))[:50]
    expected = []
    for a, b in combinations(sorted(top_tags), 2):
        union_size = len(users[a] | users[b])
        intersection_size = len(users[a] & users[b])
        expected.append(
            (
                a,
                b,
                approx_estimate(union_size),
                pytest.approx(intersection_size / union_size, abs=0.05),
            )
        )
    assert (
        collect_sorted_rows(audiences.approx_hashtag_audience_overlap(spark, data_dir))
        == expected
    )


def test_length_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for month, label, length in query_reference_rows(
        data_dir, "real_posts", "month, label, length"
    ):
        if label:
            groups[month, label].append(length)
    rows = collect_sorted_rows(texts.approx_post_length_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for month, label, n_posts, *estimates in rows:
        lengths = groups[month, label]
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            assert estimate in lengths
            assert (
                100 * sum(length <= estimate for length in lengths)
                >= (percentile - 0.5) * n_posts
            )
            assert (
                100 * sum(length < estimate for length in lengths)
                <= (percentile + 0.5) * n_posts
            )


def test_frequent_words(spark, data_dir):
    words_df = load_corpus(spark, data_dir).withColumn("word", explode("words"))
    exact_counts, totals = {}, Counter()
    for source, word, n in collect_sorted_rows(
        words_df.groupBy("source", "word").count()
    ):
        exact_counts[source, word] = n
        totals[source] += n
    rows = collect_sorted_rows(texts.approx_frequent_words(spark, data_dir))
    frequent_words = {
        (source, word)
        for (source, word), n in exact_counts.items()
        if n * 1000 >= totals[source]
    }
    assert {row[:2] for row in rows} >= frequent_words
    for source, word, estimate, total in rows:
        assert total == totals[source]
        assert (
            abs(estimate - exact_counts[source, word])
            <= total / 2000
            <= exact_counts[source, word]
        )


def test_saturated_sketch_ignores_order_and_duplicates(spark):
    values_df = spark.range(300_000).select(col("id").cast("string"))
    shuffled_df = values_df.union(values_df.filter("id like '%7'")).repartition(5)
    expected, actual = (
        df.agg(estimate_cardinality(build_sketch("id"))).first()[0]
        for df in (values_df, shuffled_df)
    )
    assert expected == actual == approx_estimate(300_000)
