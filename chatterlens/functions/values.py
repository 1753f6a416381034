"""Strict parsers for string fields, and general-purpose column helpers.

Spark's casts accept padding and partial dates, so each parser validates the field's format before
casting. Invalid values become null regardless of ANSI mode.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column in ``df`` (case-insensitive)."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single constant from a list or dict, much faster than one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def to_int(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))


def to_id(field: Column) -> Column:
    """Parse an ID of 1 to 18 ASCII digits as a bigint."""
    return when(field.rlike(r"\A[0-9]{1,18}\z"), field.try_cast("bigint"))


def to_utc_time(field: Column, pattern: str) -> Column:
    """Parse ``field`` as a UTC timestamp if it is valid and fully matches the regex ``pattern``."""
    timestamp = concat(field, lit("Z")).try_cast("timestamp_ltz")
    return when(field.rlike(rf"\A(?!0000){pattern}\z"), timestamp)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def concat_in_order(text: ColumnOrName, order: ColumnOrName) -> Column:
    """Concatenate a group's ``text`` values into one string, sorted by ``order``."""
    item = struct(as_column(order).alias("order"), as_column(text).alias("text"))
    return array_join(sort_array(collect_list(item))["text"], "")


def integer_mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute ``amount / count`` with exact, truncating integer division; null for a zero count."""
    return call_function("div", as_column(amount), nullif(as_column(count), lit(0)))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the 32-byte SHA-256 digest, used as a compact deduplication key for long lines."""
    return unhex(sha2(text, 256))


def prevent_filter_pushdown(value: Column) -> Column:
    """Return ``value`` unchanged, but evaluated once per row regardless of downstream filters.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection.
    Spark cannot do this with the output of a generator.
    """
    return explode(array(value))
