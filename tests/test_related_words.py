"""Tests that blockwise counts and tiled cosine similarities are exact. All texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import permutations, product
from random import Random

import pytest

from chatterlens.operators import meetings
from chatterlens.plans.models import related_words
from chatterlens.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

TOKENS = "the The boat Boat, sail sail-sail can't hay/barn barn élumi 42 :) wave tide c++".split()
TERMS = [("boat", False), ("Boat", True), ("4", True), ("a", True), ("absent", True)]


def extract_words(token: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Za-z]+", token.replace("'", ""))]


def compute_cosine_similarities(texts: list[list[str]]) -> list[tuple]:
    cooccurrences = defaultdict(Counter)
    context_counts = Counter()
    for text in texts:
        for (i, token), (j, context_token) in permutations(enumerate(text), 2):
            if abs(i - j) <= 3:
                context_counts.update(extract_words(context_token))
                token_forms = {True: token, False: token.lower()}
                matches = [
                    (term, match_case)
                    for term, match_case in TERMS
                    if term in token_forms[match_case]
                ]
                for key in [*extract_words(token), *matches]:
                    cooccurrences[key].update(extract_words(context_token))
    vectors = {}
    for key, counts in cooccurrences.items():
        key_probability = counts.total() / context_counts.total()
        weights = [
            max(math.log((counts[c] + 5) / (key_probability * n + 5)), 0)
            for c, n in context_counts.items()
        ]
        vectors[key] = [weight / math.hypot(*weights) for weight in weights]
    similarities = [
        (
            *term,
            word,
            sum(a * b for a, b in zip(vectors[term], vectors[word], strict=True)),
        )
        for term, word in product(vectors.keys() & TERMS, context_counts)
        if term[0].lower() not in word
    ]
    return [row for row in similarities if row[-1]]


@pytest.mark.parametrize("portion", [40, 10**6])
def test_similarities_are_independent_of_block_and_tile_size(
    spark, monkeypatch, portion
):
    monkeypatch.setattr(meetings, "TOKENS_PER_BLOCK", portion)
    monkeypatch.setattr(related_words, "ENTRIES_PER_TILE", portion)
    rng = Random(3)
    texts = [rng.choices(TOKENS, k=rng.randrange(12)) for _ in range(200)]
    corpus = make_df(spark, zip([*texts, None]), "tokens array<string>")
    terms = make_df(spark, TERMS, SCHEMAS["search_terms"])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        related = related_words.find_related_words(corpus, terms, k=len(TOKENS))
    assert_same_rows(
        collect_sorted_rows(related.drop("rank")), compute_cosine_similarities(texts)
    )


def test_cooccurrences_are_aggregated_to_one_row_per_key(spark):
    texts = [(block, [0, 1, 2]) for block in (0, 0, 1)]
    texts = make_df(spark, texts, "block long, codes array<int>")
    labels = [
        (block, code, [key]) for block in (0, 1) for code, key in enumerate([-1, 5, 7])
    ]
    labels = make_df(spark, labels, "block long, code int, keys array<long>")
    counts = meetings.count_cooccurrences(texts, labels, window=2)
    assert collect_sorted_rows(counts) == [
        (-1, [5, 2], [3, 3]),
        (5, [7], [3]),
        (7, [5], [3]),
    ]
