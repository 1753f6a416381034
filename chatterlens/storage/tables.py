"""Helpers for write-once Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chatterlens.storage.files import SharedPath

METADATA_FILE = "_findings.json"

_log = logging.getLogger(__name__)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL ``schema``."""
    return df.to(StructType.fromDDL(schema))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def write_table(
    df: DataFrame, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table with the given schema and return a DataFrame backed by its files."""
    conformed_df = conform_to_schema(df, schema)
    conformed_df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return (
        df.sparkSession.read.schema(schema).parquet(path).select(*conformed_df.columns)
    )


def write_table_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write ``metadata`` to a JSON sidecar file in the table directory and log it."""
    (SharedPath(spark, path) / METADATA_FILE).write_json(metadata)
    _log.info("%s: %s", path, metadata)
