"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalised here, using the model's precompiled character map, so that every normalised
byte can be aligned with its source offset. The library then only segments the normalised text, and
the piece boundaries are mapped back through that alignment.
"""

from __future__ import annotations

from collections import defaultdict
from io import BytesIO
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from chatterlens.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser
from chatterlens.llm.tokens import EncodedBatch, WordwiseEncoder, flatten_id_lists
from chatterlens.operators.batches import (
    to_list_array,
    sizes_to_offsets,
    to_valid_utf8,
    with_batch_columns,
)

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_SQUEEZE_SPACES = 4
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6

# Appending this to a model disables its character map, dummy prefix and whitespace collapsing.
_IDENTITY_NORMALISER_SPEC = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _ADD_SPACE << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_NO_NORMALISATION = (
    bytes([_NORMALISER << 3 | 2, len(_IDENTITY_NORMALISER_SPEC)])
    + _IDENTITY_NORMALISER_SPEC
)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add each text's piece ``ids`` and their UTF-8 byte offsets, ``starts`` and ``ends``.

    The ids match the library's, without BOS or EOS. A space inserted by the model has an empty
    span, as do all but the last byte-fallback piece of a character. Rows are encoded independently,
    regardless of document id; null or empty text yields empty lists.
    """
    encoder = PieceEncoder(Path(model_path).read_bytes())
    schema = "ids array<int>, starts array<int>, ends array<int>"
    return with_batch_columns(documents, to_valid_utf8(), encoder, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, skipping nulls; a row with no ids yields ``''``."""
    decoder = _PieceDecoder(Path(model_path).read_bytes())
    return with_batch_columns(encoded, col("ids"), decoder, "decoded string")


class PieceEncoder:
    """Encodes a batch of texts into piece ids with start and end offsets."""

    def __init__(self, model_proto: bytes) -> None:
        fields = _parse_protobuf_fields(model_proto)
        trainer_spec, normaliser_spec = (
            _parse_settings(b"".join(fields[n])) for n in (_TRAINER, _NORMALISER)
        )
        pieces = [
            (p[_PIECE_TEXT], p.get(_PIECE_TYPE))
            for p in map(_parse_settings, fields[_PIECES])
        ]
        self._normalise = Normaliser(
            CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b"")),
            add_space=bool(normaliser_spec.get(_ADD_SPACE, True)),
            space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX, False)),
            squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
            protected=[text for text, kind in pieces if kind == _USER_DEFINED],
        )
        piece_bytes = [
            b"?" if kind == _BYTE else _restore_spaces(text.decode())
            for text, kind in pieces
        ]
        self._widths = np.array([len(text) for text in piece_bytes])
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        has_multiword_pieces = any(b" " in text.lstrip(b" ") for text in piece_bytes)
        encode_by_word = (
            trainer_spec.get(_MODEL_TYPE) == _BPE and not has_multiword_pieces
        )
        self._by_word = WordwiseEncoder() if encode_by_word else None

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalised, alignments = zip(*map(self._normalise, raw_texts), strict=True)
        batch = pa.array(normalised, pa.large_binary())
        segment = self._segment
        flat_ids, offsets = (
            self._by_word(batch, segment) if self._by_word else segment(batch)
        )
        ids = np.split(flat_ids.view(np.int32), offsets[1:-1])
        boundaries = [
            alignment[sizes_to_offsets(self._piece_widths(text, piece_ids))]
            for text, alignment, piece_ids in zip(
                normalised, alignments, ids, strict=True
            )
        ]
        starts = [row[:-1] for row in boundaries]
        ends = [row[1:] for row in boundaries]
        return [to_list_array(column) for column in (ids, starts, ends)]

    def _segment(self, texts: pa.Array) -> EncodedBatch:
        return flatten_id_lists(
            self._segmenter.encode(texts.to_numpy(False).tolist(), num_threads=1)
        )

    def _piece_widths(self, text: bytes, ids: np.ndarray) -> np.ndarray | list[int]:
        """Return each piece's normalised byte length, which cannot be looked up for unknown ids."""
        if self._segmenter.unk_id() not in ids:
            return self._widths[ids]
        return [
            len(_restore_spaces(p))
            for p in self._segmenter.encode_as_pieces(text.decode())
        ]


class _PieceDecoder:
    def __init__(self, model_proto: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_proto)

    def __call__(self, id_lists: pa.ListArray) -> list[list[str]]:
        non_null_ids = (
            row.is_valid and row.values.drop_null().to_numpy().tolist()
            for row in id_lists
        )
        return [[self._processor.decode(ids) if ids else "" for ids in non_null_ids]]


def _restore_spaces(piece: str) -> bytes:
    return piece.replace(SPACE_MARK, " ").encode()


def _parse_settings(message: bytes) -> dict[int, Any]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            size = _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(stream.read(size))
    return fields


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
