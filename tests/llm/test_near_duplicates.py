"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.minhash import CirculantMinHash, shingle_sets
from chatterlens.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from chatterlens.llm.queries import near_duplicate_components
from chatterlens.llm.words import splitmix64
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(texts: list[str | None], width: int) -> list[tuple]:
    doc_shingles = [shingles(text, width) for text in texts]
    edges = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(doc_shingles), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    }
    component = brute_force.components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), component[n], component[n] == n)
        for n, shingle_set in enumerate(doc_shingles)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\xa0", max_size=16), min_size=1, max_size=5))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = shingle_sets(pa.array(texts), 3)
    for left, text in zip(hashed, texts, strict=True):
        overlaps = [len(np.intersect1d(left, right)) for right in hashed]
        assert overlaps == [
            len(shingles(text, 3) & shingles(other, 3)) for other in texts
        ]


def test_signature_values_are_minima_of_circularly_shifted_permutation():
    members = np.arange(1_500, dtype=np.uint64)
    positions = splitmix64(members) >> np.uint64(64 - 16)
    ranks = np.random.default_rng(0).permutation(1 << 16)
    expected = [np.roll(ranks, -shift)[positions].min() for shift in range(12)]
    assert CirculantMinHash(4, 3, ring_bits=16).signature(members).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    members = np.arange(50_000, dtype=np.uint64).reshape(100, 500)
    matches = [
        minhash.signature(row[:450]) == minhash.signature(row[50:]) for row in members
    ]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(matches, (-1, 6)).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.02
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_blocks_handle_sparse_clusters_chains_and_shared_passages(spark):
    rng = Random(1)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 70)
    chain = [generate_words(rng, 100)]
    for _ in range(30):
        chain.append(mutate_words(rng, chain[-1], 2))
    boundary_words = [f"w{n}" for n in range(14)]
    texts = [
        *(mutate_words(rng, base, rng.randrange(8)) for _ in range(150)),
        *(generate_words(rng, rng.randrange(4, 30)) + passage for _ in range(60)),
        *chain,
        *[boundary_words, boundary_words[:12], boundary_words[3:]] * 2,
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    groups_df = near_duplicate_groups(
        documents(spark, texts), NearDuplicateRule(block_documents=16)
    )
    assert collect_sorted_rows(groups_df) == expected_groups(texts, 5)


def test_near_duplicate_components_on_sample_documents(spark, samples):
    texts = pq.read_table(samples / "sf0.01/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    groups_df = near_duplicate_components(spark, str(samples / "sf0.01"))
    assert collect_sorted_rows(groups_df) == expected_groups(texts.to_pylist(), 4)


def test_deduplicates_edge_case_rows_by_id_and_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE\n"),
        (21, f"{LONG_TEXT} and more"),
        (22, ""),
        (23, None),
    ]
    input_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(input_df))
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        *range(len(EDGE_CASE_TEXTS)),
        22,
        23,
    ]
