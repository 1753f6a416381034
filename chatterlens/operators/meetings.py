"""Windowed token co-occurrence counts, computed without creating a row per co-occurrence.

Texts are split into blocks, and each block dictionary-encodes its tokens as integer *codes*, so
token attributes are looked up only once per block. Counts are shuffled as *sparse rows*: a
``key``, its sorted, delta-encoded context IDs (``gaps``), and their ``counts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chatterlens.operators.batches import sizes_to_offsets, run_starts, share
from chatterlens.storage.scratch import Scratch

TOKENS_PER_BLOCK = 1_000_000

_ENCODED_SCHEMA = (
    "block bigint, codes array<int>, code int, token string, n_near bigint"
)
_SPARSE_SCHEMA = "key bigint, gaps array<int>, counts array<bigint>"
_LOW_32_BITS_MASK = (1 << 32) - 1

# Label token pairs in slices small enough to fit in the CPU cache.
_PAIRS_PER_SLICE = 8_192


def dictionary_encode_blocks(
    corpus: DataFrame, window: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Encode each row's ``tokens`` and return its ``block`` and ``codes``, plus the dictionary.

    The dictionary has ``block``, ``code``, ``token`` and ``n_near``, the total number of tokens
    within ``window`` positions of the token's occurrences in the block.
    """
    block_size = share(corpus.sparkSession, TOKENS_PER_BLOCK)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_tokens = [], 0
        for batch in batches:
            buffer.append(batch)
            n_tokens += len(batch["tokens"].flatten())
            if n_tokens >= block_size.value:
                yield from _encode_block(
                    pa.Table.from_batches(buffer), window
                ).to_batches()
                buffer, n_tokens = [], 0
        if n_tokens:
            yield from _encode_block(pa.Table.from_batches(buffer), window).to_batches()

    texts = corpus.selectExpr("monotonically_increasing_id() AS row", "tokens")
    encoded = scratch.save(texts.mapInArrow(encode_batches, _ENCODED_SCHEMA))
    is_text = encoded["code"].isNull()
    return encoded.filter(is_text).select("block", "codes"), encoded.filter(
        ~is_text
    ).drop("codes")


def count_cooccurrences(texts: DataFrame, labels: DataFrame, window: int) -> DataFrame:
    """Return one sparse row per key with its co-occurrence count for each context.

    ``labels`` maps each ``block`` and ``code`` to a list of ``keys``, which may contain duplicates.
    Keys must fit in a signed 32-bit integer, and positive keys also serve as contexts.
    """
    window_size = share(texts.sparkSession, window)

    def count_block(texts: pa.Table, labels: pa.Table) -> pa.Table:
        cells, counts = np.unique(
            _cooccurrence_cells(texts, labels, window_size.value), return_counts=True
        )
        return pa.table(_build_sparse_rows(cells, counts))

    labels = labels.withColumnRenamed("block", "labelled_block")
    by_block = texts.groupBy(col("block")).cogroup(labels.groupBy("labelled_block"))
    partial_counts = by_block.applyInArrow(count_block, _SPARSE_SCHEMA)
    by_key = partial_counts.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(_merge_sparse_rows, _SPARSE_SCHEMA)


def unpack_sparse_rows(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode sparse rows into coordinate (COO) format: row indices, context IDs and counts."""
    lengths = pc.list_value_length(rows["gaps"]).to_numpy()
    row_idx = np.repeat(np.arange(len(rows)), lengths)
    gap_sums = sizes_to_offsets(_flatten_to_numpy(rows["gaps"]))
    return (
        row_idx,
        gap_sums[1:] - gap_sums[sizes_to_offsets(lengths)][row_idx],
        _flatten_to_numpy(rows["counts"]),
    )


class InvertedIndex:
    """Maps each integer in an array to its positions. All values must be below ``limit``."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        offsets = sizes_to_offsets(np.bincount(values, minlength=limit))
        self._places = pa.LargeListArray.from_arrays(offsets, np.argsort(values))

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``queries`` and in the indexed array of every matching pair."""
        postings = self._places.take(queries)
        return pc.list_parent_indices(postings).to_numpy(), _flatten_to_numpy(postings)


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _encode_block(texts: pa.Table, window: int) -> pa.Table:
    """Return a block's encoded texts, then its dictionary rows. The block ID is its first row ID."""
    lengths = pc.list_value_length(texts["tokens"]).fill_null(0).to_numpy()
    encoded = (
        pc.list_flatten(texts["tokens"]).combine_chunks().dictionary_encode("encode")
    )
    offsets = sizes_to_offsets(lengths)
    tokens = encoded.dictionary
    n_before = np.arange(len(encoded)) - np.repeat(offsets[:-1], lengths)
    n_after = np.repeat(lengths, lengths) - n_before - 1
    n_near = np.bincount(
        encoded.indices, n_before.clip(max=window) + n_after.clip(max=window)
    )
    codes = np.arange(len(tokens), dtype=np.int32)
    tables = (
        pa.table({"codes": pa.ListArray.from_arrays(offsets, encoded.indices)}),
        pa.table({"code": codes, "token": tokens, "n_near": n_near.astype(np.int64)}),
    )
    rows = pa.concat_tables(tables, promote_options="default")
    return rows.add_column(0, "block", pa.repeat(texts["row"][0], len(rows)))


def _cooccurrence_cells(texts: pa.Table, labels: pa.Table, window: int) -> np.ndarray:
    """Return the matrix cell of each co-occurrence in a block, packed as ``key << 32 | context``."""
    codes = _flatten_to_numpy(texts["codes"])
    text_idx = pc.list_parent_indices(texts["codes"]).to_numpy()
    keys = _flatten_to_numpy(labels["keys"])
    n_codes = codes.max(initial=0) + 1
    key_codes = np.repeat(
        labels["code"].to_numpy(), pc.list_value_length(labels["keys"]).to_numpy()
    )
    contexts = keys[keys > 0]
    key_lookup = InvertedIndex(key_codes, n_codes)
    context_lookup = InvertedIndex(key_codes[keys > 0], n_codes)
    cells = [np.empty(0, np.int64)]
    for distance in range(1, window + 1):
        is_same_text = text_idx[:-distance] == text_idx[distance:]
        code_pairs = codes[:-distance][is_same_text], codes[distance:][is_same_text]
        starts = range(0, len(code_pairs[0]), _PAIRS_PER_SLICE)
        for (target_codes, context_codes), start in product(
            (code_pairs, code_pairs[::-1]), starts
        ):
            pair_idx, key_idx = key_lookup.matches(
                target_codes[start : start + _PAIRS_PER_SLICE]
            )
            pair_idx, context_idx = context_lookup.matches(
                context_codes[start:][pair_idx]
            )
            cells.append(keys[key_idx[pair_idx]] << 32 | contexts[context_idx])
    return np.concatenate(cells)


def _build_sparse_rows(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    keys = cells >> 32
    contexts = cells & _LOW_32_BITS_MASK
    starts = run_starts(keys)
    gaps = np.diff(contexts, prepend=0).astype(np.int32)
    gaps[starts] = contexts[starts]
    lists = (
        pa.ListArray.from_arrays(np.append(starts, len(cells)), v)
        for v in (gaps, counts)
    )
    return pa.record_batch([keys[starts], *lists], ["key", "gaps", "counts"])


def _merge_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum key-sorted sparse rows per key, carrying only the last key's totals between batches."""
    cells = counts = np.empty(0, np.int64)
    for batch in batches:
        row_idx, contexts, batch_counts = unpack_sparse_rows(batch)
        cells = np.append(cells, batch["key"].to_numpy()[row_idx] << 32 | contexts)
        order = np.argsort(cells, kind="stable")
        starts = run_starts(cells[order])
        cells = cells[order[starts]]
        counts = np.add.reduceat(np.append(counts, batch_counts)[order], starts)
        n_complete = np.searchsorted(cells, cells[-1] >> 32 << 32)
        yield _build_sparse_rows(cells[:n_complete], counts[:n_complete])
        cells = cells[n_complete:]
        counts = counts[n_complete:]
    yield _build_sparse_rows(cells, counts)
