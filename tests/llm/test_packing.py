"""Tests that packing preserves all tokens, respects sequence capacity and wastes little space."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from chatterlens.llm.packing_plan import (
    SequenceLayout,
    best_fit_decreasing,
    plan_sequences,
)
from chatterlens.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    packed,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 9))


def packed_lengths(layouts: list[SequenceLayout]) -> list[int]:
    return sorted(
        sum(pieces.elements()) for pieces, copies in layouts for _ in range(copies)
    )


@settings(deadline=None)
@given(COUNTS_STRATEGY)
def test_plan_assigns_each_piece_exactly_once(counts):
    layouts = plan_sequences(counts, 30)
    assigned_counts = Counter(
        n for pieces, copies in layouts for n in [*pieces.elements()] * copies
    )
    assert assigned_counts == counts and all(
        length <= 30 for length in packed_lengths(layouts)
    )


@settings(deadline=None)
@given(COUNTS_STRATEGY)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    bins = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bins if load + length <= 30), default=0)
        if best_load:
            bins.remove(best_load)
        bins.append(best_load + length)
    assert packed_lengths(best_fit_decreasing(counts, 30)) == sorted(bins)


@pytest.mark.parametrize(
    "lengths", [[50, 30, 20, 40, 35, 25], [52, 17, 16, 15, 41, 40, 19]]
)
def test_exact_pairs_and_triples_use_fewer_sequences_than_best_fit(lengths):
    assert packed_lengths(plan_sequences(Counter(lengths), 100)) == [100, 100]
    assert len(packed_lengths(best_fit_decreasing(Counter(lengths), 100))) == 3


def test_trillion_piece_plan_has_few_layouts_and_high_utilisation():
    rng = Random(1)
    sample = Counter(int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(100_000))
    counts = {length: n * 10**7 + rng.randrange(10**7) for length, n in sample.items()}
    layouts = plan_sequences(counts, 2048)
    assert len(layouts) < 3 * 2048
    n_tokens = sum(length * n for length, n in counts.items())
    assert sum(layout.copies for layout in layouts) < 1.002 * n_tokens / 2048


def test_packed_pieces_on_sample_documents(spark, samples, plain_ids):
    records = pq.read_table(samples / "sf0.01/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: plain_ids(row["text"]) for row in records}
    token_counts = Counter()
    sequences = defaultdict(list)
    rows = collect_sorted_rows(packed_pieces(spark, str(samples / "sf0.01")))
    for doc_id, piece, start, length, checksum, sequence_id, offset in rows:
        assert (start, piece) == (token_counts[doc_id], -(-start // 2048)) and (
            length == 2048 or not piece
        )
        assert checksum == crc32(packed(ids_by_doc[doc_id][start : start + length]))
        token_counts[doc_id] += length
        sequences[sequence_id].extend(range(offset, offset + length))
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert all(
        sorted(positions) == [*range(2048)][: len(positions)]
        for positions in sequences.values()
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= token_counts.total() / 2048 + 2


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_packing(spark, encoder, plain_ids):
    packed_df = pack_pieces(
        split_into_pieces(make_edge_case_documents(spark), encoder, 64), 64
    )
    sequences = {
        row[0]: row[1] for row in collect_sorted_rows(assemble_sequences(packed_df))
    }
    unpacked_pieces = Counter(
        (doc_id, start, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for doc_id, _, start, length, _, sequence_id, offset in collect_sorted_rows(
            packed_df
        )
    )
    assert unpacked_pieces == Counter(
        (doc_id, max(end - 64, 0), packed(ids[max(end - 64, 0) : end]))
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [plain_ids(text)]
        for end in range(len(ids), 0, -64)
    )


def test_breaks_ties_by_doc_id_regardless_of_partitioning(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, [(n, 0, 5) for n in range(9)], PIECES_SCHEMA)
    )
    packed_df = pack_pieces(pieces_df.repartition(5), 10)
    expected = [(n, n // 2, n % 2 * 5, "mine") for n in range(9)]
    assert (
        collect_sorted_rows(
            packed_df.select("doc_id", "sequence_id", "offset", "position")
        )
        == expected
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)
