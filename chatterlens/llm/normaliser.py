"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "\u2581"

_SPACE = ord(" ")
_MARK_BYTES = SPACE_MARK.encode()

# (start, end, replacement) for a span of source bytes.
Rewrite = tuple[int, int, bytes]


class CharacterMap:
    """A model's compiled rules: a double-array trie over UTF-8, then the replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def longest_rules(self, data: np.ndarray) -> Iterator[Rewrite]:
        """Yield the longest matching rule at each byte offset using a vectorised trie traversal."""
        if not len(self._labels):
            return
        ends, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._children[0])
        depth = 0
        while len(starts):
            byte = data.take(starts + depth, mode="clip")
            nodes = nodes ^ byte
            is_match = (self._labels[nodes] == byte) & (starts + depth < len(data))
            starts = starts[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._children[nodes]
            ends[starts[is_terminal]] = starts[is_terminal] + depth
            values[starts[is_terminal]] = self._values[nodes[is_terminal]]
        for start in np.flatnonzero(ends).tolist():
            value = int(values[start])
            replacement = self._replacements[value : self._replacements.index(0, value)]
            yield start, int(ends[start]), replacement


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation settings. ``protected`` symbols are never rewritten."""

    character_map: CharacterMap
    add_space: bool = True
    space_is_suffix: bool = False
    squeeze_spaces: bool = True
    protected: Sequence[bytes] = ()

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset.

        All bytes produced by one character or rule map to its start offset, and a prepended space
        covers any leading characters that the rules deleted. The result uses plain spaces where
        the model's pieces use ``SPACE_MARK``.
        """
        data = np.frombuffer(source, np.uint8)
        offsets = np.arange(len(source) + 1, dtype=np.int32)
        if not source.isascii():
            offsets[:-1][(data & 0xC0) == 0x80] = 0
            np.maximum.accumulate(offsets, out=offsets)
        rewrites = self._rewrites(source, data)
        text, offsets = _apply_rewrites(source, offsets, rewrites)
        if self.squeeze_spaces:
            text, offsets = _collapse_spaces(text, offsets)
        mark_rewrites = [
            (*match.span(), b" ") for match in re.finditer(_MARK_BYTES, text)
        ]
        text, offsets = _apply_rewrites(text, offsets, mark_rewrites)
        if self.squeeze_spaces:
            text = text.rstrip(b" ")
            offsets = offsets[: len(text) + 1]
        if not self.add_space or not (text if self.squeeze_spaces else source):
            return text, offsets
        if self.space_is_suffix:
            return text + b" ", np.concatenate([offsets, offsets[-1:]])
        deletions = (start for start, _, replacement in rewrites if not replacement)
        return b" " + text, np.insert(
            offsets, 0, min(next(deletions, len(source)), offsets[0])
        )

    def _rewrites(self, source: bytes, data: np.ndarray) -> list[Rewrite]:
        by_start = {rule[0]: rule for rule in self.character_map.longest_rules(data)}
        for symbol in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), source):
                by_start[match.start()] = (
                    match.start(),
                    match.start() + len(symbol),
                    symbol,
                )
        return sorted(by_start.values())


def _apply_rewrites(
    text: bytes, offsets: np.ndarray, rewrites: Sequence[Rewrite]
) -> tuple[bytes, np.ndarray]:
    """Apply rewrites from left to right, skipping any that overlap one already applied."""
    if not rewrites:
        return text, offsets
    parts, part_offsets, cursor = [], [], 0
    for start, end, replacement in rewrites:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            part_offsets += [
                offsets[cursor:start],
                offsets[start].repeat(len(replacement)),
            ]
            cursor = end
    return b"".join([*parts, text[cursor:]]), np.concatenate(
        [*part_offsets, offsets[cursor:]]
    )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces and spaces that extend a run started by an earlier character or rule."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    keep_mask = ~is_space | ((run_start > 0) & (offsets[run_start] == offsets[:-1]))
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
