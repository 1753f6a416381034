"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result and reading it back cuts its lineage, survives the loss of any executor, and
gives Spark its true size when choosing how to join it.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatterlens.storage.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory."""
    return f"{_shared_folder(spark)}/chatterlens/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this application's directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a table that stays readable for the rest of the application."""
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "rows")
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection.

    Shuffle disk usage for a chain of materialised steps then peaks at that of the largest step,
    rather than the sum of all steps.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def joined_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Allow shuffle-free joins when both tables are bucketed by just one of the join keys."""
    previous_value = spark.conf.get(ALL_JOIN_KEYS_SETTING)
    spark.conf.set(ALL_JOIN_KEYS_SETTING, "false")
    try:
        yield
    finally:
        if previous_value != "false":
            spark.conf.set(ALL_JOIN_KEYS_SETTING, previous_value)


class BucketSpec(NamedTuple):
    """Bucketing that matches ``repartition(n, key)`` and is preserved when data is read back."""

    n: int
    key: str


class Scratch(SharedPath):
    """A temporary directory for intermediate results, created on entry and deleted on exit.

    Tables saved here do not outlive the ``with`` block; use :func:`materialise` to keep a result.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._saved: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> Scratch:
        self.make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def save(self, rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
        """Write ``rows`` and return a DataFrame backed by the written files."""
        path = self / uuid.uuid4().hex
        if buckets:
            saved_df = _write_and_read_buckets(self._spark, rows, str(path), buckets)
        else:
            saved_df = _write_and_read(self._spark, rows, str(path))
        self._saved[saved_df] = path
        return saved_df

    def save_measured(
        self, rows: DataFrame, buckets: BucketSpec | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also return the named metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = rows.observe(observation, *metric_columns)
        saved_df = (
            self.save(observed_df, buckets) if buckets else self.save(observed_df)
        )
        return saved_df, observation.get

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`save`; ignore other DataFrames.

        Call this only when no later step reads them.
        """
        for df in dfs:
            if path := self._saved.pop(df, None):
                self._fs.delete(path._path, True)


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _write_and_read_buckets(
    spark: SparkSession, rows: DataFrame, path: str, buckets: BucketSpec
) -> DataFrame:
    """Write ``rows`` as a bucketed table and read it back.

    Bucketing requires a catalog table. The table is external, so dropping it keeps its files.
    """
    table_name = f"chatterlens_{uuid.uuid4().hex}"
    rows.write.bucketBy(*buckets).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless Spark is in local mode.

    Local mode falls back to a temporary directory that is deleted on exit.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="chatterlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()
