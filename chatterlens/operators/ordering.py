"""Row numbers and running totals over groups of any size, or over a whole table.

A plain window would sort each group in a single task. These operators range-partition and sort the
rows in parallel, then compute each partition's offset with a window over the partition subtotals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from chatterlens.functions.values import ColumnOrName
from chatterlens.storage.scratch import Scratch, materialise

POSITIONS_PER_BLOCK = 1_000


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group of non-null ``keys``, breaking ties arbitrarily.

    The sorted rows are materialised in ``scratch`` if given, otherwise for the application's lifetime.
    """
    ranges = _materialise_sorted_ranges(df, keys, order, scratch)
    range_stats = ranges.groupBy(*keys, "_range").agg(
        count("*").alias("n"), F.min("_row").alias("row")
    )
    offset = _sum_preceding_ranges("n", keys) - col("row") + 1
    with_offsets = ranges.join(
        range_stats.select(*keys, "_range", offset.alias("_shift")), [*keys, "_range"]
    )
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias("position")
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running and group totals for each measure within each group of non-null ``keys``.

    ``<name>_so_far`` is the sum up to and including the current row, and ``<name>_total`` is the
    sum over the whole group. ``order`` must define a total ordering.
    """
    ranges = _materialise_sorted_ranges(df, keys, order)
    subtotals = ranges.groupBy(*keys, "_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            _sum_preceding_ranges(name, keys).alias(f"{name}_so_far")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in measures
        ),
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy("_row")
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(measure).over(range_window)
        for name, measure in measures.items()
    }
    return (
        ranges.join(offsets, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range", "_row")
    )


def explode_positions(df: DataFrame, max_position: Column) -> DataFrame:
    """Explode each row into one row per ``position`` from 1 to ``max_position``, which must be positive.

    Positions are repartitioned in blocks because a single row can have a very large fan-out. Spark
    estimates the result to be as small as ``df``, so a merge hint stops the next join broadcasting it.
    """
    start = col("_start")
    block = sequence(start, least(start + POSITIONS_PER_BLOCK - 1, max_position))
    return (
        df.withColumn(
            "_start", explode(sequence(lit(1), max_position, lit(POSITIONS_PER_BLOCK)))
        )
        .repartition(*df.columns, "_start")
        .select(*df.columns, explode(block).alias("position"))
        .hint("merge")
    )


def _materialise_sorted_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Sort and materialise the rows, since range partition boundaries can vary between evaluations."""
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    save = scratch.save if scratch else materialise
    return save(df.orderBy(*keys, *order).withColumns(id_cols))


def _sum_preceding_ranges(measure: str, keys: Sequence[str]) -> Column:
    """Sum a measure over a group's preceding ranges; the window has one row per shuffle partition."""
    return F.sum(measure).over(Window.partitionBy(*keys).orderBy("_range")) - col(
        measure
    )
