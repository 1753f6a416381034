"""Table definitions and partitioning schemes for stores, which are updated per partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit, trunc

from chatterlens.functions.times import SECONDS_PER_DAY, utc_day, utc_month

IDS_PER_PARTITION = 10**15

Partitioner = Callable[[], Column]
CombineFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and an optional partitioner to localise updates.

    A table with ``combine`` is merge-on-read: changes are appended, and that associative function
    reduces them to the current rows on read or compaction. The cost of an update then depends only
    on the changed rows. The partitioner must not change once the table exists in a store.
    """

    name: str
    schema: str
    divided_by: Partitioner | None = None
    combine: CombineFunction | None = None

    def part(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.divided_by is None:
            return lit("all")
        return coalesce(self.divided_by().cast("string"), lit("none"))


def by_column(column: str) -> Partitioner:
    """Partition by the value of a date or numeric column."""
    return lambda: col(column)


def by_month(date_col: str) -> Partitioner:
    """Partition by the month of a date column, for tables with few rows per day."""
    return lambda: trunc(date_col, "month")


def by_utc_day(timestamp_col: str) -> Partitioner:
    """Partition by the UTC day of a timestamp column."""
    return lambda: utc_day(timestamp_col)


def by_utc_month(timestamp_col: str) -> Partitioner:
    """Partition by the UTC month of a timestamp column."""
    return lambda: utc_month(timestamp_col)


def by_id_range(id_col: str) -> Partitioner:
    """Partition 18-digit IDs into at most 1,000 ranges.

    If IDs increase over time, each load affects only a few partitions.
    """
    return lambda: call_function("div", col(id_col), lit(IDS_PER_PARTITION))


def by_first_non_null(*partitioners: Partitioner) -> Partitioner:
    """Partition by the first non-null value produced by ``partitioners``."""
    return lambda: coalesce(
        *(partitioner().cast("string") for partitioner in partitioners)
    )


def day_partitions_within(days: Iterable[str], seconds: int) -> set[str]:
    """Return the daily partitions that cover any time within ``seconds`` of the given days."""
    max_offset = math.ceil(seconds / SECONDS_PER_DAY)
    offsets = range(-max_offset, max_offset + 1)
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in offsets
    }
    return {
        str(date.fromordinal(n)) for n in ordinals if 1 <= n <= date.max.toordinal()
    }
