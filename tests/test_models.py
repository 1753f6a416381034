"""Check that models meet held-out metric thresholds, avoid test data leakage and can be reloaded."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from chatterlens.plans.models import (
    classifiers,
    contacts,
    popularity,
    recommendations,
    related_words,
    returning,
    segments,
    tag_suggestions,
    topics,
)
from chatterlens.plans.models.fitting import FIRST_TEST_LOAD, METRICS_FILE, load_model
from chatterlens.sources.posts import load_posts, parse_posts
from chatterlens.sources.profiles import load_profiles, parse_profiles
from chatterlens.sources.tables import SCHEMAS
from chatterlens.sources.tweets import load_tweets, parse_tweets
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_lines_df,
    collect_sorted_rows,
    query_reference_rows,
)

TOPIC_WORDS = {
    "sea": "boat sail wave harbour anchor tide".split(),
    "farm": "barn plough wheat sheep tractor hay".split(),
}


@pytest.fixture
def sample(samples):
    return str(samples / "sf0.1")


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample, odd_data):
    if request.param == "sample":
        return sample
    request.getfixturevalue("as_if_large")
    return odd_data


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_same_values(expected_df, actual_df, key, value_col):
    expected = dict(collect_sorted_rows(expected_df.select(key, value_col)))
    actual = dict(collect_sorted_rows(actual_df.select(key, value_col)))
    assert np.allclose(
        [actual[k] for k in expected], list(expected.values()), atol=1e-3
    )


def test_cohort_classifier(spark, data_dir, sample, folder, tmp_path):
    tweets = load_tweets(spark, data_dir)
    result = classifiers.train_cohort_classifier(
        tweets, load_profiles(spark, data_dir), folder
    )
    first_line_ids, labels = {}, {}
    cohort_flags = query_reference_rows(
        data_dir, "real_profiles", "line_id, handle, in_cohort"
    )
    for line_id, handle, in_cohort in cohort_flags:
        first_line_ids.setdefault(handle, line_id)
        labels[handle] = labels.get(handle) or in_cohort
    splits = {
        handle: "train" if line_id % 5 else "test"
        for handle, line_id in first_line_ids.items()
    }
    assert collect_sorted_rows(result.rows.drop("score")) == [
        (handle, splits.get(handle, "unlabelled"), labels.get(handle))
        for (handle,) in query_reference_rows(
            data_dir, "real_tweets", "DISTINCT handle"
        )
    ]
    predictions = result.rows.toPandas()
    assert predictions.score.between(0, 1).all()
    assert json.loads((tmp_path / "model" / METRICS_FILE).read_text()) == result.quality
    rescored_df = classifiers.score_cohort(load_model(folder), tweets)
    assert_same_values(result.rows, rescored_df, "handle", "score")
    if data_dir == sample:
        test = predictions[predictions.split == "test"]
        auc = area_under_roc(test.score, test.in_cohort.astype(bool))
        assert auc >= 0.7 and result.quality["area_under_roc"] == pytest.approx(
            auc, abs=0.005
        )


def test_post_type_classifier(spark, data_dir, sample, folder):
    posts = load_posts(spark, data_dir)
    result = classifiers.train_post_type_classifier(posts, folder)
    parsed_rows = query_reference_rows(
        data_dir, "parsed_posts", "line_id, load_date, type_id, label, text"
    )
    splits = {
        day: "train" if day < date(2023, 10, 1) else "test"
        for _, day, *_ in parsed_rows
    }
    assert collect_sorted_rows(result.rows.drop("score")) == [
        (line_id, splits[day] if label else "unlabelled", label)
        for line_id, day, type_id, label, text in parsed_rows
        if text is not None and type_id not in ("3", "4", "5", "6", "10", "11", "12")
    ]
    predictions = result.rows.toPandas()
    assert predictions.score.between(0, 1).all()
    rescored_df = classifiers.score_post_types(load_model(folder), posts)
    assert_same_values(result.rows, rescored_df, "line_id", "score")
    if data_dir == sample:
        test = predictions[predictions.split == "test"]
        assert area_under_roc(test.score, test.label == "Question") >= 0.85


def test_favourites_model(spark, data_dir, sample, folder):
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    result = popularity.train_favourites_model(tweets, profiles, folder)
    expected = query_reference_rows(data_dir, "real_tweets", "line_id, favs")
    assert collect_sorted_rows(result.rows.select("line_id", "favs")) == expected
    predictions = result.rows.toPandas()
    assert np.isfinite(predictions.prediction).all()
    assert ((predictions.split != "unlabelled") == (predictions.favs >= 0)).all()
    train_profiles = profiles.where(col("load_date") < FIRST_TEST_LOAD)
    rescored_df = popularity.predict_favourites(
        load_model(folder), tweets, train_profiles
    )
    assert_same_values(result.rows, rescored_df, "line_id", "prediction")
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    rmse = np.sqrt(np.mean((test.prediction - np.log1p(test.favs)) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((np.log1p(train.favs).mean() - np.log1p(test.favs)) ** 2)
    )
    assert result.quality["rmse"] == pytest.approx(rmse)
    assert result.quality["baseline_rmse"] == pytest.approx(baseline_rmse)
    assert data_dir != sample or rmse <= 0.75 * baseline_rmse


def test_favourites_model_has_no_data_leakage(spark, odd_data, tmp_path):
    tweets = load_tweets(spark, odd_data)
    profiles = load_profiles(spark, odd_data)
    is_train = col("load_date") < FIRST_TEST_LOAD
    perturbed_tweets = tweets.withColumn(
        "favs", when(is_train, col("favs")).otherwise(1_000)
    )
    original = popularity.train_favourites_model(tweets, profiles, f"{tmp_path}/first")
    perturbed = popularity.train_favourites_model(
        perturbed_tweets, profiles.where(is_train), f"{tmp_path}/second"
    )
    assert_same_values(original.rows, perturbed.rows, "line_id", "prediction")


def test_retention_model(spark, data_dir, sample, folder, tmp_path):
    posts = load_posts(spark, data_dir)
    cutoff = datetime(2023, 10, 1)
    result = returning.train_retention_model(posts, folder)
    post_history = defaultdict(list)
    retained_users = set()
    for user, created in query_reference_rows(
        data_dir, "real_posts", "user_id, created"
    ):
        if created < cutoff:
            post_history[user].append(created)
        elif created < cutoff + timedelta(90):
            retained_users.add(user)
    expected = [
        (user, len(times), max(times), user in retained_users)
        for user, times in post_history.items()
    ]
    assert collect_sorted_rows(result.rows.drop("score")) == sorted(expected)
    predictions = result.rows.select("score", "returned").toPandas()
    assert predictions.score.between(0, 1).all()
    assert (
        data_dir != sample
        or area_under_roc(predictions.score, predictions.returned) >= 0.75
    )

    pre_cutoff_posts = posts.where(col("created") < returning.CUT_OFF)
    pre_cutoff_result = returning.train_retention_model(
        pre_cutoff_posts, str(tmp_path / "blind")
    )
    assert_same_values(result.rows, pre_cutoff_result.rows, "user_id", "score")
    rescored_df = returning.score_retention(
        load_model(folder), posts, returning.CUT_OFF
    )
    assert_same_values(result.rows, rescored_df, "user_id", "score")


def test_segmentation_model(spark, data_dir, sample, folder):
    result = segments.train_segmentation_model(load_tweets(spark, data_dir), folder)
    totals = defaultdict(lambda: np.zeros(4, int))
    columns = "handle, 1, len(words), len(hashtags), len(mentions)"
    for handle, *counts in query_reference_rows(data_dir, "real_tweets", columns):
        totals[handle] += counts
    assert collect_sorted_rows(result.rows.drop("segment")) == sorted(
        (h, *n) for h, n in totals.items()
    )
    rows = result.rows.toPandas()
    assert set(rows.segment) == {0, 1, 2, 3}
    saved_df = spark.read.parquet(f"{folder}/segments").select("segment", "n_handles")
    assert dict(collect_sorted_rows(saved_df)) == Counter(rows.segment)
    features = np.log1p(
        rows[["n_words", "n_hashtags", "n_mentions"]].div(rows.n_tweets, axis=0)
    )
    features["n_tweets"] = np.log(rows.n_tweets)
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(rows.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, np.newaxis] - centroids) ** 2).sum(
        axis=2
    )
    assert np.mean(squared_distances.argmin(axis=1) == rows.segment) >= 0.95
    unexplained_share = (
        squared_distances[rows.index, rows.segment].sum()
        / (features.to_numpy() ** 2).sum()
    )
    assert result.quality["unexplained_share"] == pytest.approx(unexplained_share)
    assert data_dir != sample or unexplained_share <= 0.55


@pytest.mark.parametrize("texts", [["hi"], ["hi", "ho"], ["hi", "ho", "#hi there"]])
def test_segmentation_with_fewer_points_than_clusters(spark, folder, texts):
    lines_df = make_lines_df(
        spark, [f"user{n},{text},,,," for n, text in enumerate(texts)]
    )
    rows = collect_sorted_rows(
        segments.train_segmentation_model(parse_tweets(lines_df), folder).rows
    )
    assert len(rows) == len(texts)
    assert len({row[-1] for row in rows}) == len({row[1:-1] for row in rows})


def test_hashtag_recommender(spark, data_dir, sample, folder):
    result = recommendations.train_hashtag_recommender(
        load_tweets(spark, data_dir), folder
    )
    train_tags = defaultdict(set)
    test_tags = defaultdict(set)
    interactions = query_reference_rows(
        data_dir, "real_tweets", "handle, load_date, unnest(hashtags)"
    )
    for handle, day, tag in interactions:
        (train_tags if day < date(2024, 4, 15) else test_tags)[handle].add(tag)
    n_users = Counter(tag for tags in train_tags.values() for tag in tags)
    recommended = defaultdict(dict)
    for handle, rank, tag, score in collect_sorted_rows(result.rows):
        assert (
            rank == len(recommended[handle]) + 1
            and tag in n_users
            and tag not in train_tags[handle]
        )
        assert score <= min(recommended[handle].values(), default=score) < np.inf
        recommended[handle][tag] = score
    assert set(recommended) <= set(train_tags)
    assert all(
        len(recommended[h]) == min(5, len(n_users) - len(tags))
        for h, tags in train_tags.items()
    )

    popular_tags = sorted(n_users, key=lambda tag: (-n_users[tag], tag))
    adopted_tags = {
        h: test_tags[h] - tags for h, tags in train_tags.items() if test_tags[h] - tags
    }
    hits = sum(
        not new_tags.isdisjoint(recommended[h]) for h, new_tags in adopted_tags.items()
    )
    baseline_hits = sum(
        not new_tags.isdisjoint(
            [tag for tag in popular_tags if tag not in train_tags[h]][:5]
        )
        for h, new_tags in adopted_tags.items()
    )
    assert result.quality == pytest.approx(
        {
            "n_testable": len(adopted_tags),
            "hit_rate": hits / len(adopted_tags),
            "baseline_hit_rate": baseline_hits / len(adopted_tags),
            "converged": True,
        }
    )
    assert data_dir != sample or hits >= 1.5 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_topic_model_recovers_synthetic_topics(spark, folder):
    rng = Random(5)
    author_topics = (
        [("ann", "sea")] * 90 + [("ann", "farm")] * 30 + [("bob", "farm")] * 80
    )
    lines = [
        f"{h},the @cy {' '.join(rng.sample(TOPIC_WORDS[topic], 4))},,,,"
        for h, topic in author_topics
    ]
    tweets = parse_tweets(make_lines_df(spark, [*lines, "ann,short", None]))
    profiles = parse_profiles(make_lines_df(spark, ["ann,Port,,1,1", "bob,Field,,1,1"]))
    result = topics.train_topic_model(tweets, profiles, folder, max_word_share=0.9)
    topic_by_words = {frozenset(words): topic for topic, words in TOPIC_WORDS.items()}
    topic_distribution = {
        (location, topic_by_words[frozenset(top_words.split()[:6])]): (
            round(share, 2),
            n_tweets,
        )
        for location, _, top_words, share, n_tweets in collect_sorted_rows(result.rows)
    }
    assert topic_distribution == {
        ("Port", "sea"): (0.75, 90),
        ("Port", "farm"): (0.25, 30),
        ("Field", "sea"): (0, 0),
        ("Field", "farm"): (1, 80),
    }
    assert result.quality["bits_per_word"] == pytest.approx(0.99, abs=0.01)


def test_topic_model_finds_rare_topic_in_large_vocabulary(spark, folder):
    rng = Random(7)
    vocabulary = ["".join(letters) for letters in product("bcdfgklmn", repeat=4)]
    common_words = vocabulary[:4_200]
    rare_words = vocabulary[4_200:4_500]
    texts = [rng.sample(common_words, 60) for _ in range(3_000)]
    texts += [rng.sample(rare_words, 12) for _ in range(150)]
    word_counts = Counter(word for text in texts for word in text)
    assert max(word_counts[word] for word in rare_words) < min(
        word_counts[word] for word in common_words
    )
    tweets = parse_tweets(
        make_lines_df(spark, [f"ann,{' '.join(text)},,,," for text in texts])
    )
    profiles = parse_profiles(make_lines_df(spark, ["ann,Port,,1,1"]))
    rows = topics.train_topic_model(
        tweets, profiles, folder, max_topics=4
    ).rows.collect()
    (n_rare_tweets,) = (
        row.n_tweets
        for row in rows
        if set(row.leading_words.split()) <= set(rare_words)
    )
    assert n_rare_tweets == 150


def test_topics_are_distinct_and_cover_all_tweets_with_location(spark, sample):
    rows = topics.tweet_topics(spark, sample).toPandas()
    locations = dict(query_reference_rows(sample, "homes", "handle, location"))
    expected = Counter(
        locations[h]
        for (h,) in query_reference_rows(sample, "real_tweets", "handle")
        if h in locations
    )
    assert rows.groupby("location").n_tweets.sum().to_dict() == expected
    assert np.allclose(rows.groupby("location").share.sum(), 1)
    top_words = [
        set(words.split()) for words in rows.groupby("topic").leading_words.first()
    ]
    assert len(top_words) >= 10 and all(
        len(a & b) <= 1 for a, b in combinations(top_words, 2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_related_words_recover_synthetic_topics(spark):
    rng = Random(6)
    vocabularies = [[*TOPIC_WORDS["sea"], "c++"], [*TOPIC_WORDS["farm"], "c"]]
    texts = [
        ["the", *rng.sample(words, 4)] for words in vocabularies for _ in range(150)
    ]
    rare_texts = [["élumi", "quartz"], ["zinc", "quartz"], [], ["alone"]]
    corpus = make_df(spark, zip([*texts, *rare_texts]), "tokens array<string>")
    terms = [(term, False) for term in ("c++", "hay", "élumi", "Boat", "🙂")]
    terms = make_df(spark, terms, SCHEMAS["search_terms"])
    related = defaultdict(set)
    for term, _, _, word, similarity in collect_sorted_rows(
        related_words.find_related_words(corpus, terms, 6)
    ):
        assert 0 < similarity <= 1
        related[term].add(word)
    assert related == {
        "c++": set(TOPIC_WORDS["sea"]),
        "hay": {*TOPIC_WORDS["farm"][:-1], "c"},
        "élumi": {"zinc"},
    }


def test_cohort_classifier_has_no_data_leakage(spark, odd_data, tmp_path):
    tweets = load_tweets(spark, odd_data)
    profiles = load_profiles(spark, odd_data)
    original_df = classifiers.train_cohort_classifier(
        tweets, profiles, f"{tmp_path}/first"
    ).rows
    is_test = col("handle").isin(
        [row.handle for row in original_df.where("split = 'test'").collect()]
    )
    perturbed_df = classifiers.train_cohort_classifier(
        tweets.withColumn("text", when(is_test, "other words").otherwise(col("text"))),
        profiles.withColumn("line", when(is_test, "GA").otherwise(col("line"))),
        f"{tmp_path}/second",
    ).rows
    assert not original_df.where(is_test).isEmpty()
    assert_same_values(original_df.where(~is_test), perturbed_df, "handle", "score")


def test_post_type_classifier_has_no_data_leakage(spark, odd_data, tmp_path):
    posts = load_posts(spark, odd_data)
    is_test = col("load_date") >= classifiers.TEST_START_DATE
    overrides = {
        name: when(is_test, "1").otherwise(col(name)) for name in ("type_id", "text")
    }
    original_df = classifiers.train_post_type_classifier(
        posts, f"{tmp_path}/first"
    ).rows
    perturbed_df = classifiers.train_post_type_classifier(
        posts.withColumns(overrides), f"{tmp_path}/second"
    ).rows
    assert not original_df.where("split = 'test'").isEmpty()
    assert_same_values(
        original_df.where("split = 'train'"), perturbed_df, "line_id", "score"
    )


def test_hashtag_recommender_has_no_data_leakage(spark, odd_data, tmp_path):
    tweets = load_tweets(spark, odd_data)
    train_tweets = tweets.where(col("load_date") < FIRST_TEST_LOAD)
    original = recommendations.train_hashtag_recommender(
        tweets, f"{tmp_path}/first", n_tastes=3
    )
    train_only = recommendations.train_hashtag_recommender(
        train_tweets, f"{tmp_path}/second", n_tastes=3
    )
    assert original.quality["n_testable"] and collect_sorted_rows(
        original.rows
    ) == collect_sorted_rows(train_only.rows)


def collect_ranked_lists(df) -> dict:
    """Collect ranked suggestions per key, asserting consecutive ranks and non-increasing scores."""
    rankings = defaultdict(dict)
    for key, rank, suggestion, score in collect_sorted_rows(df):
        assert rank == len(rankings[key]) + 1 and score <= min(
            rankings[key].values(), default=1e300
        )
        rankings[key][suggestion] = score
    return rankings


def test_contact_recommender(spark, data_dir, sample, folder):
    tweets = load_tweets(spark, data_dir)
    profiles = load_profiles(spark, data_dir)
    result = contacts.train_contact_recommender(tweets, profiles, folder)
    nodes = {
        handle
        for (handle,) in query_reference_rows(data_dir, "real_profiles", "handle")
    }
    train_contacts = defaultdict(set)
    test_contacts = defaultdict(set)
    for *pair, day in query_reference_rows(
        data_dir, "real_tweets", "handle, unnest(mentions), load_date"
    ):
        if nodes.issuperset(pair) and pair[0] != pair[1]:
            for a, b in brute_force.symmetrise_edges([tuple(pair)]):
                (train_contacts if day < FIRST_TEST_LOAD else test_contacts)[a].add(b)
    recommended = collect_ranked_lists(result.rows)
    popular = sorted(train_contacts, key=lambda h: (-len(train_contacts[h]), h))
    assert set(recommended) <= set(train_contacts)
    hits = baseline_hits = 0
    for handle, neighbours in train_contacts.items():
        baseline_recs = [
            h
            for h in popular[: len(neighbours) + 6]
            if h != handle and h not in neighbours
        ][:5]
        assert len(recommended[handle]) == len(baseline_recs)
        assert all(
            h in train_contacts and h != handle and h not in neighbours
            for h in recommended[handle]
        )
        hits += len(test_contacts[handle].intersection(recommended[handle]))
        baseline_hits += len(test_contacts[handle].intersection(baseline_recs))
    assert result.quality == {"hits": hits, "baseline_hits": baseline_hits}
    assert data_dir != sample or hits >= 1.2 * baseline_hits


def test_contact_recommender_counts_all_walks_through_hubs(spark, folder):
    # Synthetic mention graph: overlapping hubs, a star with tied scores, and two nodes that
    # share the same three hubs and rank last among each hub's neighbours.
    rng = Random(1)
    edges = [
        (f"u{n:03}", f"hub{hub}")
        for hub in range(3)
        for n in rng.sample(range(200), 140)
    ]
    edges += [(f"leaf{n:02}", "star") for n in range(60)]
    edges += [(f"{group}{n:02}", f"{group}x") for group in "abc" for n in range(20)]
    for group, n, offset in product("abc", range(20), (1, 2)):
        edges.append((f"{group}{n:02}", f"{group}{(n + offset) % 20:02}"))
    edges += [(node, f"{group}x") for node in ("twin1", "twin2") for group in "abc"]
    neighbours = defaultdict(set)
    for a, b in brute_force.symmetrise_edges(edges):
        neighbours[a].add(b)

    def compute_score(a: str, b: str) -> Fraction:
        walk_prob = sum(
            Fraction(1, len(neighbours[a]) * len(neighbours[via]))
            for via in neighbours[a] & neighbours[b]
        )
        return (walk_prob + 3 * Fraction(len(neighbours[b]), 2 * len(edges))) / 4

    expected = []
    for a in neighbours:
        top_candidates = sorted(
            (-compute_score(a, b), b) for b in neighbours.keys() - neighbours[a] - {a}
        )[:5]
        expected += [
            (a, rank, b, float(-neg_score))
            for rank, (neg_score, b) in enumerate(top_candidates, 1)
        ]
    tweets = parse_tweets(make_lines_df(spark, [f"{a},@{b},,,," for a, b in edges]))
    profiles = parse_profiles(make_lines_df(spark, neighbours))
    assert ("twin1", "twin2") in {(a, b) for a, _, b, _ in expected}
    assert_same_rows(
        collect_sorted_rows(
            contacts.train_contact_recommender(tweets, profiles, folder).rows
        ),
        expected,
    )


def test_tag_recommender(spark, data_dir, sample, folder):
    result = tag_suggestions.train_tag_recommender(load_posts(spark, data_dir), folder)
    columns = "created, line_id, post_id, text, type_id, load_date"
    rows = query_reference_rows(data_dir, "parsed_posts", columns)
    train_ids = set()
    question_ids = set()
    tags = defaultdict(set)
    for _, _, post_id, text, type_id, day in (
        row for row in rows if None not in row[:4]
    ):
        train_ids |= {post_id} if day < classifiers.TEST_START_DATE else set()
        question_ids |= {post_id} if type_id == "1" else set()
        if type_id in ("3", "6"):
            tags[post_id] = set(re.findall("&lt;([^&]+)&gt;", text))
    recommended = collect_ranked_lists(result.rows)
    assert set(recommended) == question_ids - train_ids
    hits = sum(
        len(tags[post_id].intersection(suggestions))
        for post_id, suggestions in recommended.items()
    )
    assert result.quality["hits"] == hits
    if data_dir == sample:
        assert hits >= 2 * result.quality["baseline_hits"]
        assert {len(suggestions) for suggestions in recommended.values()} == {5}


def test_tag_recommender_uses_text_without_label_leakage(spark, folder):
    def make_post_lines(post_id, topic, tag):
        prefix = f'<row PostId="{post_id}" CreationDate="2023-01-01T00:00:00.0" PostHistoryTypeId'
        return (
            f'{prefix}="1" Text="{TOPIC_WORDS[topic][0]}" />',
            f'{prefix}="3" Text="&lt;{tag}&gt;" />',
        )

    train_lines = [
        make_post_lines(n, topic, topic)
        for n, topic in enumerate(["sea"] * 12 + ["farm"] * 14)
    ]
    posts = parse_posts(
        make_lines_df(
            spark, sum([*train_lines, make_post_lines(99, "sea", "secret")], ())
        )
    )
    load_date = when(col("post_id") < 99, date(2023, 1, 1)).otherwise(col("load_date"))
    suggestions_df = tag_suggestions.train_tag_recommender(
        posts.withColumn("load_date", load_date), folder
    ).rows
    assert_same_rows(
        collect_sorted_rows(suggestions_df.drop("score")),
        [(99, 1, "sea"), (99, 2, "farm")],
    )
