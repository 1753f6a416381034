"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped
character lowers the weight, so an inserted letter weakens a match but does not break it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

from chatterlens.llm.words import splitmix64
from chatterlens.operators.batches import sizes_to_offsets, run_starts

WORDS_PER_BLOCK = 128

# The word index, subsequence hash and skip count are packed into one 64-bit integer.
_KEY_BITS, _SKIP_BITS = 40, 4
_BUCKET_BITS = 17


class SparseFeatures(NamedTuple):
    """Sparse unit vectors: word ``owners[i]`` has ``values[i]`` for subsequence ``keys[i]``."""

    owners: np.ndarray
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Cosine similarity between words' subsequence vectors, raised to the power ``degree``.

    Words are padded with a space at each end. A subsequence may skip ``max_skipped`` characters
    in total (at most 15), and its weight is multiplied by ``decay`` for each one skipped.
    """

    decay: float = 0.9
    max_skipped: int = 3
    degree: int = 3

    def features(self, words: Sequence[str]) -> SparseFeatures:
        """Compute subsequence vectors, ordered by word. Requires fewer than 500,000 words."""
        padded = "".join(f" {word} " for word in words).encode("utf-32-le")
        first = splitmix64(np.frombuffer(padded, "<u4").astype(np.uint64))
        second = splitmix64(first)
        first, second, third = (
            (hashes >> np.uint64(64 - _KEY_BITS)).astype(np.int64) << _SKIP_BITS
            for hashes in (first, second, splitmix64(second))
        )
        word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
        first |= word_ids << (_KEY_BITS + _SKIP_BITS)
        subsequences = []
        for skipped in range(self.max_skipped + 1):
            span = skipped + 2
            starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
            endpoint_keys = first[starts] ^ third[starts + span] ^ skipped
            subsequences += [
                endpoint_keys ^ second[starts + middle] for middle in range(1, span)
            ]
        packed = np.sort(np.concatenate(subsequences))
        weights = (self.decay ** np.arange(1 << _SKIP_BITS))[
            packed & (1 << _SKIP_BITS) - 1
        ]
        packed >>= _SKIP_BITS
        group_starts = run_starts(packed)
        packed = packed[group_starts]
        values = np.add.reduceat(weights, group_starts)
        word_ids = packed >> _KEY_BITS
        norms = np.sqrt(np.bincount(word_ids, values * values))
        return SparseFeatures(
            word_ids, packed & (1 << _KEY_BITS) - 1, values / norms[word_ids]
        )


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, for batched kernel evaluation."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel = kernel
        self.words = list(words)
        features = kernel.features(self.words)
        key_order = np.argsort(features.keys, kind="stable")
        self._index = SparseFeatures(*(column[key_order] for column in features))
        bucket_sizes = np.bincount(
            _bucket_index(features.keys), minlength=1 << _BUCKET_BITS
        )
        self._bucket_starts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        features = self.kernel.features(words)
        buckets = _bucket_index(features.keys)
        starts = self._bucket_starts.take(buckets)
        sizes = self._bucket_starts[1:].take(buckets) - starts
        non_empty = np.flatnonzero(sizes > 0)
        queries = np.repeat(non_empty, sizes.take(non_empty))
        postings = np.arange(len(queries)) + (
            starts - sizes_to_offsets(sizes)[:-1]
        ).take(queries)
        products = features.values.take(queries) * self._index.values.take(postings)
        products *= features.keys.take(queries) == self._index.keys.take(postings)
        bins = (features.owners * len(self.words)).take(
            queries
        ) + self._index.owners.take(postings)
        cosines = np.bincount(bins, products, len(words) * len(self.words)).astype(
            np.float32
        )
        kernel_values = reduce(np.multiply, [cosines] * self.kernel.degree)
        return kernel_values.reshape(len(words), len(self.words))

    def in_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the rows of :meth:`similarities` in one or more blocks of bounded size."""
        for start in range(0, max(len(words), 1), WORDS_PER_BLOCK):
            yield self.similarities(words[start : start + WORDS_PER_BLOCK])

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection matrix from landmark similarities to features.

        Dot products of the projected features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(float)
        )
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _bucket_index(keys: np.ndarray) -> np.ndarray:
    return keys >> (_KEY_BITS - _BUCKET_BITS)
