"""Document quality scoring with k-nearest neighbours in a latent semantic (LSA) space.

Each text is a bag of hashed terms: words, word shapes, shape bigrams and word recurrence distances.
The terms are TF-IDF weighted and projected onto the top singular vectors of the labelled sample,
giving a low-dimensional unit vector. The labelled vectors are broadcast, and documents are compared
against all of them by brute force, one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatterlens.llm.labelled import sample_labelled_documents
from chatterlens.llm.words import WordBatch, splitmix64
from chatterlens.operators.batches import (
    get_string_buffers,
    to_valid_utf8,
    with_batch_columns,
)

# Number of hash buckets in the term vector for each feature group.
WORD_SLOTS = 256
SHAPE_SLOTS = 256
SHAPE_PAIR_SLOTS = 224
RECURRENCE_SLOTS = 32
N_TERMS = WORD_SLOTS + SHAPE_SLOTS + SHAPE_PAIR_SLOTS + RECURRENCE_SLOTS

_DOCUMENTS_PER_BLOCK = 128


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the latent-space projection and the labelled unit vectors."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the mean label of each text's neighbours, weighted by cosine similarity."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        scores = np.full(len(texts), prior)
        k = min(self.n_neighbours, len(self.labels))
        queries = _l2_normalise_rows(term_weights(texts) @ self.projection)
        for start in range(0, len(texts) if k else 0, _DOCUMENTS_PER_BLOCK):
            block = slice(start, start + _DOCUMENTS_PER_BLOCK)
            similarities = queries[block] @ self.vectors.T
            nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
            weights = (
                np.take_along_axis(similarities, nearest, axis=1)
                .clip(min=0)
                .astype(float)
            )
            weighted_sum = (weights * self.labels[nearest]).sum(axis=1)
            total_weight = weights.sum(axis=1)
            np.divide(
                weighted_sum, total_weight, out=scores[block], where=total_weight > 0
            )
        return [scores]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 12_000,
    n_dimensions: int = 64,
    n_neighbours: int = 9,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id`` and ``label``, 1 for good), using text features only.

    At most ``max_labelled`` documents are used, selected by :func:`sample_labelled_documents`. This
    bounds memory: each takes 3 KB during fitting and ``4 * n_dimensions`` bytes in the broadcast.
    """
    sample = sample_labelled_documents(documents, labels, max_labelled)
    features = with_batch_columns(
        sample, col("text"), _serialise_term_weights, "terms binary"
    )
    table = features.select("doc_id", "label", "terms").toArrow().sort_by("doc_id")
    terms = (
        get_string_buffers(table["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_TERMS)
    )
    idf = (np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))) + 1).astype(
        "f4"
    )
    tfidf = _l2_normalise_rows(terms * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = (idf[:, None] * eigenvectors[:, -n_dimensions:]).astype(np.float32)
    vectors = _l2_normalise_rows(terms @ projection)
    return QualityModel(projection, vectors, table["label"].to_numpy(), n_neighbours)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, where higher is better. Only ``text`` is read.

    Rows are scored independently, including duplicates and rows with null ids. Text that is null or
    has no words falls back to the prior: the fraction of good labels, or 0.5 with no labels.
    Ties for the k-th neighbour are broken deterministically, in an unspecified order.
    """
    return with_batch_columns(documents, to_valid_utf8(), model.scores, "score double")


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts, with one row per text."""
    words = WordBatch.of(texts)
    shapes = _hash_word_shapes(words.vocabulary)[words.codes]
    previous_shapes = np.where(
        np.diff(words.rows, prepend=-1) == 0, np.roll(shapes, 1), 0
    )
    feature_groups = (
        (words.hashes(), WORD_SLOTS),
        (shapes, SHAPE_SLOTS),
        (shapes ^ (previous_shapes >> np.uint64(7)), SHAPE_PAIR_SLOTS),
        (_bucket_recurrence_distances(words), RECURRENCE_SLOTS),
    )
    counts = []
    for terms, n_slots in feature_groups:
        flat_indices = words.rows * n_slots + (terms.astype(np.uint32) % n_slots)
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * n_slots).reshape(
                -1, n_slots
            )
        )
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's case, length bucket and any trailing ASCII symbol or digit."""
    data, offsets = get_string_buffers(vocabulary)
    last_byte = np.append(data, np.uint8(0))[offsets[1:] - 1].astype(int)
    is_letter = (last_byte >= 0x80) | (
        ((last_byte | 0x20) >= ord("a")) & ((last_byte | 0x20) <= ord("z"))
    )
    is_digit = (last_byte >= ord("0")) & (last_byte <= ord("9"))
    features = (
        np.select([is_letter, is_digit], [ord("a"), ord("0")], last_byte),
        pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False),
        pc.utf8_is_lower(vocabulary).to_numpy(zero_copy_only=False),
        np.frexp(np.diff(offsets))[1],
    )
    shapes = np.zeros(len(vocabulary), np.uint64)
    for feature in features:
        shapes = shapes << np.uint64(8) | feature.astype(np.uint64)
    return splitmix64(shapes)


def _bucket_recurrence_distances(words: WordBatch) -> np.ndarray:
    """Return the bit length of each word's distance to its last occurrence in the text, or 0."""
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    codes = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(codes) == 0) & (np.diff(words.rows[positions]) == 0)
    return np.frexp(
        np.bincount(positions[1:], np.diff(positions) * is_repeat, len(positions))
    )[1]


def _serialise_term_weights(texts: pa.Array) -> list[list[bytes]]:
    return [[row.tobytes() for row in term_weights(texts)]]


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)
