"""A wavelet matrix (Claude et al., 2015) for storing one shard of token ids.

Each token is assigned a code, and plane ``k`` stores bit ``k`` of every code, most significant
first. Between planes the tokens are stably partitioned, zeros first, so rank queries map a position
or range from one plane to the next. Frequent tokens get small codes, which keeps the upper planes
sparse so that the file's codec compresses them well.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chatterlens.llm.tokens import ID_TYPE
from chatterlens.operators.batches import sizes_to_offsets

_WORD_BITS = 64


class BitPlane:
    """A packed bit vector with rank and select. The rank directory is built lazily."""

    def __init__(self, packed: bytes, size: int) -> None:
        self.packed = packed
        self._size = size

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a vector of booleans."""
        return cls(np.packbits(bits, bitorder="little").tobytes(), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=self._size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        word, shift = np.divmod(positions, _WORD_BITS)
        return (self._words[word] >> shift.astype(np.uint64) & np.uint64(1)).astype(
            np.int64
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word, shift = np.divmod(positions, _WORD_BITS)
        low_mask = (np.uint64(1) << shift.astype(np.uint64)) - np.uint64(1)
        return self._before[1][word] + np.bitwise_count(self._words[word] & low_mask)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """For each zero-based rank, return the position of that occurrence of ``bit``."""
        word = np.searchsorted(self._before[bit], ranks, side="right") - 1
        bits = np.unpackbits(self._words[word].view(np.uint8), bitorder="little")
        counts = np.cumsum(bits.reshape(-1, _WORD_BITS) == bit, axis=1, dtype=np.uint8)
        return word * _WORD_BITS + (
            counts <= (ranks - self._before[bit][word])[:, None]
        ).sum(axis=1)

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self._n_zeros + ones, positions - ones)

    def ascend(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this one, inverting :meth:`descend`."""
        return self.select(bit, positions - bit * self._n_zeros)

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(
            self.packed.ljust(8 * (self._size // _WORD_BITS + 1), b"\0"), "<u8"
        )

    @cached_property
    def _before(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank directory: cumulative counts of zeros and ones before each 64-bit word."""
        ones = sizes_to_offsets(np.bitwise_count(self._words))
        return np.arange(len(ones)) * _WORD_BITS - ones, ones

    @property
    def _n_zeros(self) -> int:
        return self._size - int(self._before[1][-1])


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` tokens, where code ``c`` represents token ``alphabet[c]``."""

    alphabet: np.ndarray
    planes: Sequence[BitPlane]
    size: int

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(ID_TYPE), planes, len(ids))

    def tokens(self) -> np.ndarray:
        """Decode all tokens in order by undoing the stable partitions, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            zeros = np.flatnonzero(~bits)
            lower_codes = codes
            codes = np.empty_like(codes)
            codes[zeros] = lower_codes[: len(zeros)]
            codes[np.flatnonzero(bits)] = lower_codes[len(zeros) :] | (1 << shift)
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position, in one step per plane."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of a token, in one step per plane."""
        return len(self._final_range(self._bits_of(token)))

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        bits = self._bits_of(token)
        final_range = self._final_range(bits)
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in reversed(list(zip(self.planes, bits or (), strict=False))):
            positions = plane.ascend(bit, positions)
        return positions

    def _bits_of(self, token: int) -> list[int] | None:
        """Return a token's bit in each plane, or None if it does not occur."""
        for code in np.flatnonzero(self.alphabet == token).tolist():
            return [code >> shift & 1 for shift in reversed(range(len(self.planes)))]
        return None

    def _final_range(self, bits: list[int] | None) -> range:
        """Return the contiguous range that a code's occurrences occupy after the last plane."""
        if bits is None:
            return range(0)
        bounds = np.array([0, self.size])
        for plane, bit in zip(self.planes, bits, strict=True):
            bounds = plane.descend(bit, bounds)
        return range(*bounds.tolist())
