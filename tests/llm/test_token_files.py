"""Tests that token files round-trip token IDs and that lookups match a list-based reference."""

from __future__ import annotations

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatterlens.llm.queries import token_file_index
from chatterlens.llm.token_files import TokenFiles, write_token_files
from chatterlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from chatterlens.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    packed,
    generate_sentences,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"   \n\n\t\x1c\x85\xa0\u2003\u3000aé漢🙂1.,!“",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, offsets = encoder(pa.array(["skipped", *texts])[1:])
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Two  WORDS, é!"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert DocumentEncoder(path, end_id=7)(pa.array([text]))[0].tolist() == [
        *expected,
        7,
    ]


@pytest.mark.parametrize("size", [1, 63, 64, 65, 3_000])
@pytest.mark.parametrize("n_distinct", [1, 2, 256, 257, 70_000])
def test_wavelet_matrix_lookups_match_source_array(size, n_distinct):
    ids = (
        np.random.default_rng(size).integers(n_distinct, size=size, dtype=np.uint32) * 2
    )
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in (1, *ids[:20].tolist()):
        expected = np.flatnonzero(ids == token).tolist()
        assert matrix.positions(token).tolist() == expected and matrix.count(
            token
        ) == len(expected)


@pytest.mark.usefixtures("as_if_large")
def test_lookups_across_many_shards(spark, tmp_path, encoder, plain_ids):
    rng, path = Random(1), str(tmp_path / "tokens")
    texts = [generate_sentences(rng, rng.randrange(6)) for _ in range(200)]
    write_token_files(
        documents(spark, texts).repartition(5), path, encoder, shard_tokens=500
    )
    shards = list((tmp_path / "tokens").glob("*.parquet"))
    assert len(shards) > 16 and all(
        pq.read_metadata(shard).num_rows == 1 for shard in shards
    )

    stream = [
        (n, *indexed_token)
        for n, text in enumerate(texts)
        for indexed_token in enumerate(plain_ids(text))
    ]
    files, (period_id, end_id) = TokenFiles(spark, path), plain_ids(".")
    positions = range(-7, len(stream) + 7, 7)
    assert collect_sorted_rows(files.tokens_at(positions)) == [
        (pos, stream[pos][2]) for pos in positions if 0 <= pos < len(stream)
    ]
    occurrences = [
        (pos, n, offset)
        for pos, (n, offset, token) in enumerate(stream)
        if token == period_id
    ]
    assert collect_sorted_rows(files.occurrences(period_id)) == occurrences
    assert collect_sorted_rows(files.counts([period_id, end_id, 99_999])) == [
        (0, 200),
        (period_id, len(occurrences)),
        (99_999, 0),
    ]


def test_writes_all_edge_case_rows_in_doc_id_order(spark, tmp_path, encoder, plain_ids):
    files = write_token_files(
        make_edge_case_documents(spark), str(tmp_path / "tokens"), encoder, 100
    )
    starts, sizes, doc_ids, ids = zip(
        *collect_sorted_rows(
            files.documents().select("start", "n_tokens", "doc_id", "ids")
        ),
        strict=True,
    )
    assert starts == (0, *np.cumsum(sizes)[:-1]) and doc_ids == (
        None,
        None,
        *sorted(doc_ids[2:]),
    )
    expected = Counter(
        (doc_id, packed(plain_ids(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter(zip(doc_ids, ids, strict=True)) == expected


def test_token_file_index_on_sample_documents(spark, samples, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(samples / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = plain_ids(row["text"])
        expected.append((row["doc_id"], start, len(ids), crc32(packed(ids))))
        start += len(ids)
    assert (
        collect_sorted_rows(token_file_index(spark, str(samples / "sf0.01")))
        == expected
    )
