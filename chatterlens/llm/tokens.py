"""Text tokenisation with a per-word cache, so the tokenizer only runs on cache misses."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from chatterlens.llm.words import splitmix64
from chatterlens.operators.batches import sizes_to_offsets, get_string_buffers

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# The concatenated token ids of several strings, and the offsets that delimit them.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_WORDS_PER_CALL = 32
_PUNCTUATION = ".,:;!?"
_IS_LETTER = np.isin(range(256), list(ascii_letters.encode()))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def flatten_id_lists(lists: Iterable[list[int]]) -> EncodedBatch:
    """Flatten lists of token ids into one array with offsets."""
    lists = list(lists)
    return np.fromiter(chain.from_iterable(lists), ID_TYPE), sizes_to_offsets(
        list(map(len, lists))
    )


class WordwiseEncoder:
    """Encodes non-null texts by concatenating the cached token ids of their words.

    The result matches the tokenizer's own as long as no token spans a word and the following
    space, or an ASCII letter and a word-final ``punctuation`` character.
    """

    def __init__(self, punctuation: str = "") -> None:
        self._is_mark = np.isin(range(256), list(punctuation.encode()))

    def __call__(
        self, texts: pa.Array, encode: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        """Encode texts. ``encode`` handles cache misses and must be the same in every call."""
        data, offsets = get_string_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        spaces = _find_spaces_after_words(data)
        punct = spaces[self._is_mark[data[spaces - 1]]] - 1
        is_split[offsets] = is_split[spaces] = is_split[
            punct[_IS_LETTER[data[punct - 1]]]
        ] = True
        splits = np.flatnonzero(is_split)
        words = _to_string_array(data, splits).dictionary_encode()
        keys = self._cache.keys_of(words.dictionary)
        is_hit, cached = self._cache.get(keys)
        misses = np.flatnonzero(~is_hit)
        encoded = encode(words.dictionary.take(misses))
        self._cache.put(keys[misses], encoded)
        indices = (
            np.where(is_hit, is_hit.cumsum(), is_hit.sum() + (~is_hit).cumsum()) - 1
        )
        arrays = [
            _to_string_array(ids, ends * ID_TYPE.itemsize)
            for ids, ends in (cached, encoded)
        ]
        packed, starts = get_string_buffers(
            pa.concat_arrays(arrays).take(indices[words.indices])
        )
        return (
            packed.view(ID_TYPE),
            starts[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )

    @cached_property
    def _cache(self) -> _IdCache:
        return _IdCache()


class DocumentEncoder:
    """Encodes texts with a ``tokenizers`` file, appending ``end_id`` but no other special token."""

    def __init__(self, path: str, end_id: int = 0) -> None:
        config_json = Path(path).read_text("utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.bincount(
            [*vocabulary.values()], [*map(len, vocabulary)]
        ).astype(int)
        can_split = _splits_at_spaces(json.loads(config_json))
        self._by_word = WordwiseEncoder(_PUNCTUATION) if can_split else None

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        if self._by_word:
            ids, offsets = self._by_word(texts, self._encode_words)
        else:
            ids, offsets = self._encode_each(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts one at a time.

        The library's batch API is faster, but its threads would compete with Spark's tasks, so
        parallelism is disabled by default.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._tokenizer.encode_batch_fast
        strings = texts.cast(pa.large_string()).to_pylist()
        return flatten_id_lists(
            encode([text], add_special_tokens=False)[0].ids for text in strings
        )

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        """Batch words whose tokens cannot merge, then recover word offsets from token lengths."""
        data, offsets = get_string_buffers(words)
        is_batch_start = ~np.isin(offsets, _find_spaces_after_words(data))
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(_to_string_array(data, offsets[is_batch_start]))
        return ids, np.searchsorted(sizes_to_offsets(self._widths[ids]), offsets)


class _IdCache:
    """A 128 MB direct-mapped cache of token ids for short words. Collisions evict the old entry.

    Each slot stores the word's key (its bytes, then its length), its token count and its token ids.
    """

    SLOT_BITS, KEY_BYTES, MAX_IDS = 21, 24, 9

    _KEY_CELLS = KEY_BYTES // ID_TYPE.itemsize
    _MASKS = np.tri(KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF
    _FILLED = np.tri(MAX_IDS + 1, MAX_IDS, -1, dtype=bool)

    def __init__(self) -> None:
        self._table = np.zeros(
            (1 << self.SLOT_BITS, self._KEY_CELLS + 1 + self.MAX_IDS), ID_TYPE
        )

    def keys_of(self, words: pa.Array) -> np.ndarray:
        """Build one cache key row per non-empty word.

        Words that are too long get an all-zero key, which is never stored.
        """
        data, offsets = get_string_buffers(words)
        lengths = np.diff(offsets)
        lengths[lengths >= self.KEY_BYTES] = 0
        keys = sliding_window_view(np.pad(data, (0, self.KEY_BYTES)), self.KEY_BYTES)[
            offsets[:-1]
        ]
        keys &= self._MASKS.take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, EncodedBatch]:
        """Return a mask of cache hits and the token ids for those hits."""
        entries = self._table.take(self._places(keys), axis=0)
        counts = entries[:, self._KEY_CELLS].copy()
        for stored, requested in zip(entries.view(np.uint64).T, keys.T, strict=False):
            counts *= stored == requested
        ids = entries[:, -self.MAX_IDS :][self._FILLED.take(counts, axis=0)]
        return counts > 0, (ids, sizes_to_offsets(counts[counts > 0]))

    def put(self, keys: np.ndarray, encoded: EncodedBatch) -> None:
        """Cache the words whose key and token ids fit in a slot."""
        ids, offsets = encoded
        counts = np.diff(offsets).astype(ID_TYPE)
        cacheable = np.flatnonzero((counts <= self.MAX_IDS) & (keys[:, -1] > 0))
        slots, selected = np.unique(self._places(keys[cacheable]), return_index=True)
        selected = cacheable[selected]
        windows = sliding_window_view(np.pad(ids, (0, self.MAX_IDS)), self.MAX_IDS)
        fields = (
            keys[selected].view(ID_TYPE),
            counts[selected],
            windows[offsets[selected]],
        )
        self._table[slots] = np.column_stack(fields)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = splitmix64(hashes ^ key_part)
        return (hashes >> np.uint64(64 - self.SLOT_BITS)).view(np.int64)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap bytes and their offsets in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _find_spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces in UTF-8 text that are guaranteed not to follow whitespace.

    All non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    """
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    return spaces[
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]


def _splits_at_spaces(config: dict) -> bool:
    """Check whether a tokenizer is byte-level, lossless and splits at every space after a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(
            re.search(f"[^!-~]|[{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        ),
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_all_bytes = sum(len(token) == 1 for token in model["vocab"]) == 256
    return is_byte_level and has_all_bytes and not any(unsupported_options)
