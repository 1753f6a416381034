"""Exact order statistics per group, computed from a histogram instead of sorting every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from chatterlens.operators.ordering import with_running_totals


def describe(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int] = ()
) -> DataFrame:
    """Compute ``n``, ``min``, ``max``, ``mean``, ``stddev``, ``median`` and ``p<percentile>`` per group.

    Nulls are ignored. Percentiles use the nearest rank, ``ceil(p * n / 100)``. The median averages
    the two middle values when the count is even, and ``stddev`` is the sample standard deviation.
    """
    value, count = col(column), col("count")
    histogram = df.dropna(subset=[column]).groupBy(*keys, column).count()
    measures = {"rows": count, "amount": value.cast("double") * count}
    cumulative = with_running_totals(histogram, [column], measures, keys)
    running_count = col("rows_so_far")
    n = col("rows_total")
    mean = col("amount_total") / n

    def min_where(condition: Column) -> Column:
        return F.min(when(condition, value))

    middle_sum = min_where(2 * running_count >= n).cast("double") + min_where(
        2 * running_count > n
    )
    variance = try_divide(F.sum(count * (value - mean) ** 2), F.sum(count) - 1)
    return cumulative.groupBy(*keys).agg(
        F.sum(count).alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.max(mean).alias("mean"),
        sqrt(variance).alias("stddev"),
        (middle_sum / 2).alias("median"),
        *(min_where(100 * running_count >= p * n).alias(f"p{p}") for p in percentiles),
    )
