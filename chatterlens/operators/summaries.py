"""Two-stage aggregation for large summaries, such as sketches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

MERGE_GROUPS = 256

Summary = tuple[Column, Callable[[str], Column]]


def summarise(df: DataFrame, keys: Sequence[str], **summaries: Summary) -> DataFrame:
    """Aggregate by ``keys`` in two stages; each summary is an (aggregate, merge function) pair.

    With one stage, a single task would receive a hot key's partial aggregates from every scan task.
    These are first merged in up to ``MERGE_GROUPS`` tasks; the grouping does not affect the result.
    """
    salted = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)
    partial_aggs = [aggregate.alias(name) for name, (aggregate, _) in summaries.items()]
    final_aggs = [merge(name).alias(name) for name, (_, merge) in summaries.items()]
    return (
        salted.groupBy(*keys, "_group")
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )
