"""Sentence splitting into sets of normalised words, with common obfuscations removed."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlens.llm.words import WordBatch
from chatterlens.operators.batches import run_starts

# Longer sentences and words are split into chunks rather than truncated.
MAX_SENTENCE_WORDS, MAX_WORD_LENGTH = 24, 48

# Three or more single characters in a row, as in "s p a m", or a word that is too long.
_NEEDS_RESPACING = rf"(^|\s)\S \S \S($|[\s\pP])|\S{{{MAX_WORD_LENGTH + 1}}}"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\w)")
_OVERLONG_WORD_PATTERN = re.compile(rf"(\S{{{MAX_WORD_LENGTH}}})(?=\S)")


@dataclass(frozen=True)
class SentenceBatch:
    """The sentences of a batch of texts, stored as dictionary-encoded word sets.

    Sentence ``s`` belongs to text ``rows[s]``; every text has at least one sentence.
    Entry ``i`` records that sentence ``owners[i]`` contains the word ``vocabulary[codes[i]]``.
    """

    vocabulary: list[str]
    codes: np.ndarray
    owners: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SentenceBatch:
        """Split one or more non-null texts at newlines and after ``.``, ``!`` and ``?``.

        Words are lower-cased and stripped of non-alphanumerics, so ``S.p.a.m`` becomes ``spam``.
        """
        lines = pc.replace_substring(
            _normalise_spacing(pc.utf8_lower(texts)), "\n", " . "
        )
        words = WordBatch.of(pc.utf8_replace_slice(lines, 0, 0, ". "))
        is_end = pc.match_substring_regex(words.vocabulary, r"[.!?]$").to_numpy(False)
        is_start = np.roll(is_end[words.codes], 1)
        is_start[run_starts(words.rows)] = True
        positions = np.arange(len(is_start))
        is_start = (
            positions - np.maximum.accumulate(positions * is_start)
        ) % MAX_SENTENCE_WORDS == 0

        normalised = _strip_non_alphanumeric(words.vocabulary).dictionary_encode()
        codes = normalised.indices.to_numpy()[words.codes]
        is_word = (pc.binary_length(normalised.dictionary).to_numpy() > 0)[codes]
        entries = np.sort(((np.cumsum(is_start) - 1) << 32 | codes)[is_word])
        entries = entries[run_starts(entries)]
        vocabulary = normalised.dictionary.to_numpy(False).tolist()
        return cls(
            vocabulary, entries & 0xFFFFFFFF, entries >> 32, words.rows[is_start]
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one per vocabulary entry, over the words of each sentence."""
        return np.bincount(self.owners, word_values[self.codes], len(self.rows))

    def words_of(self, sentence_index: int) -> list[str]:
        """Return the sorted, distinct words of one sentence."""
        start, end = np.searchsorted(self.owners, [sentence_index, sentence_index + 1])
        return sorted(self.vocabulary[code] for code in self.codes[start:end])


def _normalise_spacing(texts: pa.Array) -> pa.Array:
    """Join spaced-out letters and split overlong words, rewriting only the few affected texts."""
    needs_respacing = pc.match_substring_regex(texts, _NEEDS_RESPACING)
    respaced = [
        _OVERLONG_WORD_PATTERN.sub(
            r"\1 ",
            _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text),
        )
        for text in texts.filter(needs_respacing).to_pylist()
    ]
    return pc.replace_with_mask(texts, needs_respacing, pa.array(respaced, texts.type))


def _strip_non_alphanumeric(words: pa.Array) -> pa.Array:
    needs_stripping = pc.invert(pc.utf8_is_alnum(words))
    stripped = pc.replace_substring_regex(
        words.filter(needs_stripping), r"[^\pL\pN]+", ""
    )
    return pc.replace_with_mask(words, needs_stripping, stripped)
