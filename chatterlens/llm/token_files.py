"""On-disk storage for a tokenised corpus, with random access, token counts and search.

The token ids of all documents are sorted by ``doc_id`` and sharded at document boundaries. Each
shard is one Zstandard-compressed file containing its wavelet matrix and document boundaries. Shards
are single-row Parquet files written through Spark's commit protocol, so they work on any file
system and task retries leave no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlens.llm.tokens import ID_TYPE, DocumentEncoder
from chatterlens.llm.wavelet import BitPlane, WaveletMatrix
from chatterlens.operators.batches import (
    sizes_to_offsets,
    share,
    iter_slices,
    to_valid_utf8,
)
from chatterlens.storage.files import SharedPath

# ``part`` is the writing task's partition id; ``start`` is the shard's token offset within it.
SHARD_SCHEMA = (
    "part int, start bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "alphabet binary, planes array<binary>"
)
MANIFEST_FILE = "_part_starts.json"


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_tokens: int = 1 << 21,
) -> TokenFiles:
    """Tokenise documents into a new directory, closing each shard once it has ``shard_tokens``.

    Every row is written, including duplicates. Null ids sort first, rows with the same id are
    ordered deterministically, and a null or empty text is encoded as just the end token id.
    """
    spark = documents.sparkSession
    shared_encoder = share(spark, encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard in _group_into_shards(
            _encode_batches(batches, shared_encoder.value), shard_tokens
        ):
            doc_ids, tokens = zip(*shard, strict=True)
            matrix = WaveletMatrix.of(np.concatenate(tokens))
            payload = matrix.alphabet.tobytes(), [
                plane.packed for plane in matrix.planes
            ]
            row = (
                partition_id,
                start,
                matrix.size,
                doc_ids,
                [len(ids) for ids in tokens],
                *payload,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)
            start += matrix.size

    texts = documents.select(
        col("doc_id").cast("bigint"), to_valid_utf8().alias("text")
    )
    sorted_texts = texts.orderBy("doc_id", crc32("text"))
    shards = sorted_texts.mapInArrow(build_shards, SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).parquet(path, compression="zstd")
    _write_manifest(spark, path)
    return TokenFiles(spark, path)


class TokenFiles:
    """Reader for :func:`write_token_files` output. Token positions are global and zero-based."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        self._part_starts = share(
            spark, (SharedPath(spark, path) / MANIFEST_FILE).read_json()
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` is packed as little-endian unsigned 32-bit integers.
        """

        def read(shard: _Shard) -> Sequence[Any]:
            tokens = shard.matrix.tokens()
            ids = [tokens[start:end].tobytes() for start, end in pairwise(shard.bounds)]
            return (
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                ids,
            )

        return self._from_shards(
            read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Iterable[int]) -> DataFrame:
        """Look up the ``token`` at each distinct in-range ``position`` without a full decode."""
        requested = np.unique(np.fromiter(positions, np.int64))

        def read(shard: _Shard) -> Sequence[Any]:
            start, end = np.searchsorted(
                requested, [shard.start, shard.start + shard.matrix.size]
            )
            return requested[start:end], shard.matrix.access(
                requested[start:end] - shard.start
            )

        return self._from_shards(read, "position bigint, token bigint")

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Count occurrences (``n``) of each distinct ``token``. An empty corpus gives no rows."""
        requested = sorted(set(tokens))

        def read(shard: _Shard) -> Sequence[Any]:
            return requested, [shard.matrix.count(token) for token in requested]

        shard_counts = self._from_shards(read, "token bigint, n bigint")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def read(shard: _Shard) -> Sequence[Any]:
            hits = shard.matrix.positions(token)
            doc_idx = np.searchsorted(shard.bounds, hits, side="right") - 1
            return (
                shard.start + hits,
                shard.doc_ids.take(doc_idx),
                hits - shard.bounds[doc_idx],
            )

        return self._from_shards(read, "position bigint, doc_id bigint, offset bigint")

    def _from_shards(
        self, read: Callable[[_Shard], Sequence[Any]], schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        part_starts = self._part_starts

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    shard = _Shard.of(row, part_starts.value)
                    columns = zip(read(shard), arrow_schema, strict=True)
                    arrays = [pa.array(values, field.type) for values, field in columns]
                    yield pa.record_batch(arrays, schema=arrow_schema)

        return self._shards.mapInArrow(read_shards, schema)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar, part_starts: Sequence[int]) -> _Shard:
        size = row["n_tokens"].as_py()
        planes = [BitPlane(packed, size) for packed in row["planes"].as_py()]
        return cls(
            part_starts[row["part"].as_py()] + row["start"].as_py(),
            row["doc_ids"].values,
            sizes_to_offsets(row["doc_lengths"].values.to_numpy()),
            WaveletMatrix(
                np.frombuffer(row["alphabet"].as_py(), ID_TYPE), planes, size
            ),
        )


_EncodedDocument = tuple[int | None, np.ndarray]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[_EncodedDocument]:
    for batch in batches:
        for rows in iter_slices(batch.to_struct_array()):
            doc_ids, texts = rows.flatten()
            ids, offsets = encoder(texts)
            yield from zip(
                doc_ids.to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )


def _group_into_shards(
    documents: Iterable[_EncodedDocument], shard_tokens: int
) -> Iterator[list[_EncodedDocument]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_manifest(spark: SparkSession, path: str) -> None:
    """Write each partition's token offset. Written last, the file is also a completion marker."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = dict(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = sizes_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0))]
    )
    (SharedPath(spark, path) / MANIFEST_FILE).write_json(starts.tolist())
