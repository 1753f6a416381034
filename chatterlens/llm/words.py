"""Dictionary encoding, hashing and caching of the words in a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

T = TypeVar("T")


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        parts = word_lists.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        encoded = parts.dictionary_encode()
        rows = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            rows[is_word],
            len(texts),
        )

    def bounds(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the total word count."""
        return np.searchsorted(self.rows, np.arange(self.n_texts + 1))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the batch."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]


class WordCache(Generic[T]):
    """A bounded cache of the per-word results of an expensive batch function.

    Once full it stops adding entries instead of evicting, as frequent words are cached by then.
    """

    LONGEST_WORD = 64

    def __init__(
        self, compute: Callable[[list[str]], Sequence[T]], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, T] = {}

    def __call__(self, words: list[str]) -> list[T]:
        values = list(map(self._known.get, words))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            misses, self._compute([words[i] for i in misses]), strict=True
        ):
            values[index] = value
            if (
                len(self._known) < self._capacity
                and len(words[index]) <= self.LONGEST_WORD
            ):
                self._known[words[index]] = value
        return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a fixed pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
