"""Tests for text quality statistics and host filtering by Bayesian-smoothed failure rate."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatterlens.llm.quality_rules import (
    fit_beta_prior,
    extract_domain,
    apply_quality_rules,
    compute_text_stats,
)
from chatterlens.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_sentences,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
HOSTS_SCHEMA = "n bigint, n_failed bigint"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_stats_match_reference_without_python_udf_or_shuffle(spark):
    rng, characters = Random(1), "aaA🙂#<    \n\n\r\v\xa0"
    texts = ["".join(rng.choices(characters, k=rng.randrange(50))) for _ in range(500)]
    stats_df = compute_text_stats(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert collect_sorted_rows(stats_df) == [
        (n, *expected_counts(text)) for n, text in enumerate(texts)
    ]
    plan = get_physical_plan(stats_df)
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )


def test_quality_verdicts_on_sample_documents(spark, samples):
    rows = collect_sorted_rows(quality_verdicts(spark, str(samples / "sf0.01")))
    records = (
        pq.read_table(samples / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row[:6] for row in rows] == [
        (r["doc_id"], *expected_counts(r["text"])) for r in records
    ]
    for _, n_words, _, _, _, n_repeat_words, base_failed, is_kept, *_ in rows:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (base_failed and is_kept)
    predictions = {row[0]: row[7] for row in rows if not row[6]}
    labels = pq.read_table(samples / "sf0.01/labels.parquet").to_pylist()
    is_correct = [
        predictions[r["doc_id"]] == r["quality"]
        for r in labels
        if r["doc_id"] in predictions
    ]
    assert np.mean(is_correct) > 0.98


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 80, 5_000)
    hosts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(3, 12, 5_000)).tolist(),
        strict=True,
    )
    assert fit_beta_prior(make_df(spark, hosts, HOSTS_SCHEMA)) == pytest.approx(
        (3, 12), rel=0.1
    )


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([], (0, 2)),
        ([(4, 1)], (0.5, 1.5)),
        ([(3, 3), (5, 5)], (2, 0)),
        ([(1, 0), (1, 1)], (1, 1)),
    ],
)
def test_degenerate_host_counts_fall_back_to_weakest_prior(spark, hosts, prior):
    assert fit_beta_prior(make_df(spark, hosts, HOSTS_SCHEMA)) == prior


@pytest.mark.usefixtures("as_if_large")
def test_rejects_high_failure_rate_host_only_with_large_sample(spark):
    valid_text = generate_sentences(Random(2), 12)
    counts_by_host = {f"site{n}.example": (18, 2) for n in range(40)}
    counts_by_host |= {"WWW.Spam.example": (20, 40), "unlucky.example": (1, 2)}
    rows = [
        (None, text, f"https://{host}/page")
        for host, (n_passed, n_failed) in counts_by_host.items()
        for text in [valid_text] * n_passed + ["too short"] * n_failed
    ]
    pages_df = make_df(
        spark, [*rows, (None, valid_text, None)], f"{DOCUMENTS_SCHEMA}, url string"
    )
    result_df = apply_quality_rules(pages_df, extract_domain("url")).filter(
        "NOT failed"
    )
    kept_by_host = dict(
        collect_sorted_rows(result_df.select("host", "kept").distinct())
    )
    assert [host for host, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.example"
    ]
    assert kept_by_host["unlucky.example"] and kept_by_host[None]


def test_text_stats_match_reference_for_edge_case_rows(spark):
    result_df = apply_quality_rules(make_edge_case_documents(spark), "host").select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(n, *expected_counts(text)) for n, text in EDGE_CASE_ROWS],
    )
