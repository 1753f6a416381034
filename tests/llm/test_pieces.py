"""Tests that token IDs, spans and decoded text match the SentencePiece library."""

from __future__ import annotations

from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from chatterlens.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from chatterlens.llm.queries import PIECE_MODEL, piece_round_trip
from chatterlens.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *"    \n\t\x00\x01\xa0\u3000▁\u0301\u0323\u200b¨aeAé漢🙂ﬁ㍿ｶﾞ①\U000e0041",
    "the",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture
def model(model_path):
    """Load the model as a protobuf message so that tests can modify its settings."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    return model_pb2.ModelProto.FromString(Path(model_path).read_bytes())


def assert_matches_sentencepiece(model) -> None:
    rng = Random(1)
    serialised = model.SerializeToString()
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1_500)]
    processor = SentencePieceProcessor(model_proto=serialised)
    columns = (
        column.to_pylist() for column in PieceEncoder(serialised)(pa.array(texts))
    )
    for text, *actual in zip(texts, *columns, strict=True):
        pieces = processor.encode_as_proto(text.encode()).pieces
        assert list(zip(*actual, strict=True)) == [
            (p.id, p.begin, p.end) for p in pieces
        ], text


def set_normalisation_rules(model, rule_name: str) -> None:
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    charsmap = type(model.normalizer_spec).FromString(spec).precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = charsmap


@pytest.mark.parametrize(
    ("rules", "squeeze", "add_space"),
    list(product(["identity", "nmt_nfkc_cf"], *[[0, 1]] * 2)),
)
def test_ids_and_spans_match_across_normalisation_settings(
    model, rules, squeeze, add_space
):
    set_normalisation_rules(model, rules)
    model.normalizer_spec.remove_extra_whitespaces = bool(squeeze)
    model.normalizer_spec.add_dummy_prefix = bool(add_space)
    assert_matches_sentencepiece(model)


def test_handles_user_defined_symbols_unknown_pieces_and_whitespace_suffix(model):
    set_normalisation_rules(model, "nfkc")
    model.trainer_spec.byte_fallback = False
    model.trainer_spec.treat_whitespace_as_suffix = True
    for piece in model.pieces:
        piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    model.pieces.add(piece="①a", type="USER_DEFINED")
    assert_matches_sentencepiece(model)


def test_edge_case_rows_round_trip_through_encoding(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rows = decode_pieces(
        encode_pieces(make_edge_case_documents(spark), model_path), model_path
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        source = (row.text or "").encode()
        assert row.ids == processor.encode(source) and row.pieces == "mine"
        assert row.decoded == source.decode().replace("▁", " ")
        assert (
            b"".join(
                source[start:end]
                for start, end in zip(row.starts, row.ends, strict=True)
            )
            == source
        )


def test_null_or_empty_ids_decode_to_empty_string(spark, model_path):
    encoded_df = make_df(spark, [(None,), ([],), ([None],)], "ids array<int>")
    assert (
        collect_sorted_rows(decode_pieces(encoded_df, model_path).select("decoded"))
        == [("",)] * 3
    )


def test_piece_round_trip_on_sample_documents(spark, samples, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in (
        pq.read_table(samples / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = processor.encode(row["text"])
        outputs = ",".join(map(str, ids)), processor.decode(ids)
        digests = (sha256(output.encode()).hexdigest() for output in outputs)
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert (
        collect_sorted_rows(piece_round_trip(spark, str(samples / "sf0.01")))
        == expected
    )
