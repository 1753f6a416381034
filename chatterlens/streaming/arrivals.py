"""Streaming file sources for raw line tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from chatterlens.sources.tables import LINE_SCHEMA, read_table, table_path
from chatterlens.storage.files import SharedPath
from chatterlens.storage.scratch import new_scratch_path

REPLAY_BATCHES = 3
MAX_BYTES_PER_BATCH = 64 << 30
_FILES_PER_BATCH = 4
_MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a line table's Parquet files as they arrive in ``folder``, oldest file first.

    Files are read regardless of modification time; by default Spark skips those over a week old.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored line table as a stream of about ``n_batches`` micro-batches, for backfills.

    For large tables, the batch count is increased to keep each batch near ``MAX_BYTES_PER_BATCH``.
    Batches consist of whole files. The table is read in place unless it has too few files, in which
    case its rows are first copied, unchanged, into smaller files.
    """
    df = read_table(spark, data_dir, table_name)
    folder = table_path(data_dir, table_name)
    n_batches = max(
        n_batches, math.ceil(SharedPath(spark, folder).size() / MAX_BYTES_PER_BATCH)
    )
    if len(df.inputFiles()) < n_batches:
        folder = new_scratch_path(spark, table_name)
        rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(LINE_SCHEMA).parquet(folder)
    return watch_folder(spark, folder, math.ceil(len(df.inputFiles()) / n_batches))
