"""Tests that the classifiers are accurate on held-out documents, with no leakage into training.

The insults and low-quality text in these tests are synthetic.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatterlens.llm.labelled import sample_labelled_documents
from chatterlens.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    term_weights,
)
from chatterlens.llm.queries import quality_scores, toxicity_scores
from chatterlens.llm.sentences import SentenceBatch
from chatterlens.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from chatterlens.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_words,
    generate_sentences,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["nitwit", "blockhead", "numskull"]
QUERIES = [(quality_scores, "quality", 0, 5), (toxicity_scores, "toxic", 2, 4)]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a toxicity model on a mix of single-sentence and longer labelled documents."""
    rng = Random(1)
    texts = []
    labels = [int(i % 5 == 0) for i in range(900)]
    for label in labels:
        words = generate_words(rng, 8) + [rng.choice(INSULTS)] * label
        texts.append(
            " ".join(
                [
                    generate_sentences(rng, rng.randrange(4)),
                    *rng.sample(words, len(words)),
                ]
            )
        )
    return fit_toxicity_model(
        documents(spark, texts), make_df(spark, enumerate(labels), LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = Random(2)
    labels = [int(i % 4 > 0) for i in range(200)]
    texts = [
        generate_sentences(rng, 9).replace(" ", " " if label else " | ")
        for label in labels
    ]
    return fit_quality_model(
        documents(spark, texts), make_df(spark, enumerate(labels), LABELS_SCHEMA)
    )


@pytest.mark.parametrize(("query", "label", "fold", "n_folds"), QUERIES)
def test_held_out_f1_score(spark, samples, query, label, fold, n_folds):
    scored = query(spark, str(samples / "sf0.1")).toPandas()
    assert len(scored) == pq.read_metadata(samples / "sf0.1/documents.parquet").num_rows
    assert list(scored.held_out) == [
        crc32(b"%d" % doc_id) % n_folds == fold for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    labels = pq.read_table(samples / "sf0.1/labels.parquet").to_pandas()
    test_set = scored[scored.held_out].merge(labels, on="doc_id")
    for class_label in (0, 1):
        predicted = test_set.predicted == class_label
        actual = test_set[label] == class_label
        assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= 0.9


@pytest.mark.parametrize(("query", "label", "fold", "n_folds"), QUERIES)
def test_scores_depend_only_on_text_and_training_labels(
    spark, samples, tmp_path, query, label, fold, n_folds
):
    table = pq.read_table(samples / "sf0.001/documents.parquet").select(
        ["doc_id", "text"]
    )
    labels = pq.read_table(samples / "sf0.001/labels.parquet").to_pandas()[
        ["doc_id", label]
    ]
    labels[label] ^= np.array(
        [crc32(b"%d" % doc_id) % n_folds == fold for doc_id in labels.doc_id]
    )
    pq.write_table(table[::-1], tmp_path / "documents.parquet")
    labels.astype("int64").to_parquet(tmp_path / "labels.parquet")
    expected = collect_sorted_rows(query(spark, str(samples / "sf0.001")))
    assert_same_rows(collect_sorted_rows(query(spark, str(tmp_path))), expected)


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    rows = [(0, 1), (1, None), (2, 7), (3, 0), (3, 1), (4, 0), (None, 1), (99, 1)]
    docs = make_edge_case_documents(spark)
    labels = make_df(spark, rows, LABELS_SCHEMA)
    assert [
        row[:2]
        for row in collect_sorted_rows(sample_labelled_documents(docs, labels, 9))
    ] == [(0, 1), (3, 1), (4, 0)]
    assert sample_labelled_documents(docs, labels, 2).count() == 2


def test_quality_scores_match_brute_force_knn(quality_model):
    rng = Random(3)
    texts = pa.array(
        [generate_sentences(rng, 5).replace(" ", " | ", i % 40) for i in range(300)]
    )
    expected = []
    for weights in term_weights(texts):
        vector = weights @ quality_model.projection
        similarities = quality_model.vectors @ vector / np.linalg.norm(vector)
        neighbours = np.argsort(-similarities)[: quality_model.n_neighbours]
        expected.append(
            np.average(
                quality_model.labels[neighbours], weights=similarities[neighbours]
            )
        )
    assert quality_model.scores(texts)[0] == pytest.approx(expected, abs=1e-4)
    assert any(0.1 < score < 0.9 for score in expected)


def test_kernel_matches_brute_force_subsequence_sum():
    def vectorise(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for a, b, c in combinations(range(len(padded)), 3):
            if c - a - 2 <= 3:
                weights[padded[a] + padded[b] + padded[c]] += 0.5 ** (c - a - 2)
        return weights

    words = ["a", "banana", "bandana", "nitwit", "nitxwit", "漢字é", "aaaaaa"]
    gram_matrix = np.array(
        [
            [sum(w * vectorise(b)[k] for k, w in vectorise(a).items()) for b in words]
            for a in words
        ]
    )
    expected = gram_matrix**2 / np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    landmarks = LandmarkIndex(
        SubsequenceKernel(decay=0.5, max_skipped=3, degree=2), words
    )
    assert landmarks.similarities(words) == pytest.approx(expected, abs=1e-6)
    features = landmarks.similarities(words) @ landmarks.nystrom_map()
    assert features @ features.T == pytest.approx(expected, abs=1e-5)


def test_sentences_are_split_into_normalised_word_sets():
    batch = SentenceBatch.of(
        pa.array(["The, the É.g. no! s p a m\nnext", "", "x" * 50])
    )
    sentence_words = [
        (row, batch.words_of(i))
        for i, row in enumerate(batch.rows)
        if batch.words_of(i)
    ]
    assert set(batch.rows) == {0, 1, 2} and sentence_words == [
        (0, ["the", "ég"]),
        (0, ["no"]),
        (0, ["spam"]),
        (0, ["next"]),
        (2, ["xx", "x" * 48]),
    ]


@pytest.mark.parametrize(
    "insult",
    ["NITWIT!!", "n i t w i t", "n.i.t.w.i.t", "block-head", "numsk7ull", "blockkhead"],
)
def test_detects_obfuscated_insults(toxicity_model, insult):
    clean = generate_sentences(Random(4), 6)
    scores = toxicity_model.scores(pa.array([clean, f"{clean} Bade {insult} kale."]))[0]
    assert scores[0] < 0.3 <= scores[1]


def test_learns_large_vocabulary_of_rare_insults(spark):
    # The insults are random strings. "you" appears in every toxic text and in many clean ones.
    rng = Random(5)
    insults = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(300)]
    suffixes = [f"you {insult}" for insult in insults * 4 + insults[:100]] + [
        "you",
        "",
    ] * 1500
    texts = [" ".join([*generate_words(rng, 6), suffix]) for suffix in suffixes]
    labels = make_df(
        spark, enumerate(int(" " in suffix) for suffix in suffixes), LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    clean = [" ".join([*generate_words(rng, 6), "you"]) for _ in insults]
    toxic = [f"{text} {insult}" for text, insult in zip(clean, insults, strict=True)]
    flagged_counts = [
        np.count_nonzero(model.scores(pa.array(batch))[0] >= 0.3)
        for batch in (clean, toxic)
    ]
    assert flagged_counts == [0, len(insults)]


def test_drops_only_toxic_rows_even_when_insult_is_last_word(spark, toxicity_model):
    clean_docs = make_edge_case_documents(spark)
    toxic_docs = documents(
        spark, [f"{LONG_TEXT} nitwit", f"{LONG_TEXT.replace('.', '')} numskull"]
    )
    docs = clean_docs.unionByName(toxic_docs, allowMissingColumns=True)
    assert collect_sorted_rows(drop_toxic(docs, toxicity_model)) == collect_sorted_rows(
        clean_docs
    )


def test_edge_case_rows_get_quality_scores(spark, quality_model):
    rows = score_quality(make_edge_case_documents(spark), quality_model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0.75}
    assert [row.score for row in rows if row.text == LONG_TEXT] == [1]


@pytest.mark.parametrize(
    ("label", "quality", "toxicity"), [(None, 0.5, 0), (0, 0, 0), (1, 1, 1)]
)
def test_single_class_or_missing_labels_give_constant_scores(
    spark, label, quality, toxicity
):
    docs = make_edge_case_documents(spark)
    labels = make_df(spark, [(doc_id, label) for doc_id in range(9)], LABELS_SCHEMA)
    quality_df = score_quality(docs, fit_quality_model(docs, labels))
    toxicity_df = score_toxicity(docs, fit_toxicity_model(docs, labels))
    assert set(collect_sorted_rows(quality_df.select("score"))) == {(quality,)}
    assert set(collect_sorted_rows(toxicity_df.select("score"))) == {(toxicity,)}
