"""Helpers for running NumPy and Arrow code over text columns in bounded-size slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlens.functions.values import ColumnOrName

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value so that each Python worker deserialises it only once.

    Also adds this package to the workers' PYTHONPATH in case it is not installed. If the session
    has no Arrow batch size limit, sets a small one, because each task holds several off-heap
    copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return spark.sparkContext.broadcast(value)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence[Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in the DDL ``schema`` by applying ``batch_fn`` to slices of ``input_col``.

    Only ``input_col`` is sent to Python, and there is no shuffle. ``batch_fn`` processes each row
    once, however many downstream filters reference the new columns.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))
    broadcast_fn = share(df.sparkSession, batch_fn)

    @arrow_udf(output_schema)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = zip(broadcast_fn.value(batch_slice), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return df.drop(*output_schema.names).select(
        "*", inline(array(batch_udf(input_col)))
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of about ``SLICE_BYTES``; a slice's last value may exceed that."""
    offsets = sizes_to_offsets(
        np.maximum(_estimate_byte_sizes(values), SLICE_BYTES // SLICE_ROWS)
    )
    n_slices = max(round(offsets[-1] / SLICE_BYTES), 1)
    starts = run_starts(offsets[:-1] * n_slices // max(offsets[-1], 1))
    for start, end in pairwise([*starts.tolist(), len(values)]):
        yield values.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more 1-D NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(a) for a in arrays]), np.concatenate(arrays)
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string array without nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(_estimate_byte_sizes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy()
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy()
