"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per coordinate. Here one permutation maps the shingles to
positions on a ring, and a second one ranks those positions. Coordinate ``k`` is the minimum rank
of any shingle after a circular shift of the ranking by ``k`` positions, so all of a shingle's ranks
can be read as one contiguous slice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from chatterlens.llm.words import WordBatch, splitmix64
from chatterlens.operators.batches import run_starts

_SHINGLES_PER_READ = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``width`` words yields a single shingle, and a text without words yields none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = [splitmix64(word_hashes)]
    for offset in range(1, width):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1] + word_hashes[offset:]))
    sets = []
    for start, end in pairwise(words.bounds().tolist()):
        length = max(min(end - start, width), 1)
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        sets.append(shingles[run_starts(shingles)])
    return sets


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with ``bands * band_size`` coordinates on a ring of ``2 ** ring_bits`` positions.

    Sets of similarity ``s`` share no band with probability ``(1 - s ** band_size) ** bands``,
    which by default is three in a million at 0.8 and one in 400 million at 0.85.
    """

    bands: int = 42
    band_size: int = 6
    ring_bits: int = 22
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        positions = splitmix64(shingles) >> np.uint64(64 - self.ring_bits)
        chunk_starts = range(0, len(positions), _SHINGLES_PER_READ)
        minima = [
            self._turned[positions[i : i + _SHINGLES_PER_READ]].min(axis=0)
            for i in chunk_starts
        ]
        return np.min(minima, axis=0)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH key for each band of the signature, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        signature = self.signature(shingles)
        indexed_signature = (
            np.arange(len(signature), dtype=np.uint64) << np.uint64(32) | signature
        )
        return (
            splitmix64(indexed_signature)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    @cached_property
    def _turned(self) -> np.ndarray:
        """A view whose row ``i`` holds the rank of position ``i`` under each circular shift."""
        ring_size = 1 << self.ring_bits
        n_shifts = self.bands * self.band_size
        ranks = np.random.default_rng(self.seed).permutation(
            np.arange(ring_size, dtype=np.uint32)
        )
        return sliding_window_view(np.pad(ranks, (0, n_shifts - 1), "wrap"), n_shifts)
