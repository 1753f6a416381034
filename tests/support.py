"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatterlens.definitions import get_definition_sql
from chatterlens.operators.joins import ROWS_PER_SALT_SETTING
from chatterlens.operators.terms import MAX_BROADCAST_TERMS_SETTING
from chatterlens.sources.tables import LINE_SCHEMA, SCHEMAS, table_path
from chatterlens.storage.scratch import application_folder

# Spark settings that force small inputs through the code paths for large datasets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_SETTING: "3",
    MAX_BROADCAST_TERMS_SETTING: "3",
}

# Maps each streaming query to the SQL definition of the result it maintains.
STREAM_RESULTS = {
    "stream_tweet_ingest": "landed_tweets",
    "stream_keyword_windows": "keyword_windows",
    "stream_post_type_counts": "daily_post_types",
    "stream_user_post_summary": "user_post_summary",
    "stream_cohort_activity": "daily_cohort_activity",
    "stream_top_locations": "daily_top_locations",
    "stream_top_favourited": "favourites_board",
    "stream_activity_alerts": "activity_alerts",
    "stream_tweet_sessions": "tweet_sessions",
    "stream_quick_replies": "quick_replies",
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a line table for a single file, with line IDs starting at 1."""
    rows = [(i, "input.txt", date(2024, 3, 4), line) for i, line in enumerate(lines, 1)]
    return make_df(spark, rows, LINE_SCHEMA)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    columns = [
        map(_to_naive_utc, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def query_reference_rows(data_dir: str, name: str, select: str = "*") -> list[tuple]:
    """Run a SQL definition over ``data_dir`` and sort the rows like :func:`collect_sorted_rows`."""
    with _connect_duckdb(data_dir) as conn:
        rows = conn.execute(
            f"SELECT {select} FROM ({get_definition_sql(name)})"
        ).fetchall()
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and floating-point rounding errors."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a DataFrame's columns, value types and rows match its SQL definition."""
    with _connect_duckdb(data_dir) as conn:
        cursor = conn.execute(get_definition_sql(name))
        assert df.columns == [column[0] for column in cursor.description]
        actual = collect_sorted_rows(df)
        expected = cursor.fetchall()
        assert _value_types(actual) == _value_types(expected)
        assert_same_rows(actual, expected)


def assert_result(df: DataFrame, schema: str, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has the DDL schema's columns and types, and the expected rows."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_same_rows(collect_sorted_rows(df), expected)


def list_stored_tables(spark: SparkSession) -> set[Path]:
    """Return this application's directories in shared scratch storage that contain part files."""
    root = Path(urlparse(application_folder(spark)).path)
    return {part.parent for part in root.rglob("part-*")}


def read_report_text(report_dir: Path) -> str:
    """Read a text output by concatenating its part files in filename order."""
    return "".join(
        part.read_text("utf-8") for part in sorted(report_dir.glob("part-*"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
    return conn


def _value_types(rows: Sequence[tuple]) -> list[set[type]]:
    return [set(map(type, column)) for column in zip(*rows, strict=True)]


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
