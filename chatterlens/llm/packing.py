"""Bin packing of tokenised documents into fixed-capacity training sequences.

Spark counts the pieces of each length, :func:`plan_sequences` turns those counts into layouts that
aim to minimise the number of sequences, and the ``n``-th piece of a length is assigned to the
``n``-th slot reserved for that length. Packing is therefore global across the corpus, and the
result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
)

from chatterlens.llm.packing_plan import SequenceLayout, plan_sequences
from chatterlens.llm.tokens import DocumentEncoder
from chatterlens.operators.batches import to_valid_utf8, with_batch_columns
from chatterlens.operators.ordering import with_position
from chatterlens.storage.scratch import Scratch, materialise

CAPACITY = 2048

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_SLOT_COLUMNS = [
    "slot_length",
    "first",
    "last",
    "per_sequence",
    "first_sequence",
    "first_offset",
]
_SLOT = pa.struct([(name, pa.int64()) for name in _SLOT_COLUMNS])


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split: the remainder comes first, followed by
    full-length pieces. ``ids`` holds little-endian uint32 token ids. Duplicate rows and rows with
    a null id are included; null or empty text yields one piece with the end-of-document token.
    """
    split_batch = partial(_split_texts, encoder, capacity)
    texts = documents.select("doc_id", "text")
    return with_batch_columns(
        texts, to_valid_utf8(), split_batch, _PIECES_SCHEMA
    ).select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Pieces of equal length are assigned in ``doc_id`` order, and
    duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    with Scratch(spark) as scratch:
        rows = scratch.save(rows)
        counts = dict(rows.groupBy("length").count().take(capacity + 1))
        if not all(length and 0 < length <= capacity for length in counts):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        slots = pa.array(list(_iter_slots(plan_sequences(counts, capacity))), _SLOT)
        order_by = ["row.doc_id", "row.piece"]
        assigned = with_position(rows, order_by, keys=["length"], scratch=scratch).join(
            broadcast(spark.createDataFrame(pa.table(slots.flatten(), _SLOT_COLUMNS))),
            (col("length") == col("slot_length"))
            & col("position").between(col("first"), col("last")),
        )
        index = col("position") - col("first")
        sequence_id = col("first_sequence") + call_function(
            "div", index, col("per_sequence")
        )
        offset = col("first_offset") + index % col("per_sequence") * col("length")
        return materialise(
            assigned.select(
                "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``offsets``."""
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_texts(
    encoder: DocumentEncoder, capacity: int, texts: pa.Array
) -> list[list]:
    ids, bounds = encoder(texts)

    def split_document(start: int, end: int) -> list[tuple]:
        split_points = [start, *reversed(range(end, start, -capacity))]
        spans = enumerate(pairwise(split_points))
        return [
            (piece, a - start, b - a, ids[a:b].tobytes()) for piece, (a, b) in spans
        ]

    return [[split_document(start, end) for start, end in pairwise(bounds.tolist())]]


def _iter_slots(layouts: Sequence[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield the piece position range and target sequence and offset for each layout and length."""
    assigned_counts: dict[int, int] = {}
    sequence_id = 0
    for pieces, copies in layouts:
        offset = 0
        for length, per_sequence in sorted(pieces.items(), reverse=True):
            prev_count = assigned_counts.get(length, 0)
            assigned_counts[length] = prev_count + per_sequence * copies
            yield length, prev_count + 1, assigned_counts[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += copies
