"""Sessionisation of events based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from chatterlens.functions.times import time_slot
from chatterlens.functions.values import sum_columns


def aggregate_slot_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    measures: Sequence[str],
) -> DataFrame:
    """Pre-aggregate events into one span per key and time slot, as input for :func:`join_spans`.

    Each slot is ``gap_seconds`` long, so its events always belong to the same session. Even a hot
    key produces at most one row per slot.
    """
    event_spans = events.withColumns(
        {"session_start": col(time_col), "session_end": col(time_col)}
    )
    return _merge_session_spans(
        event_spans, key, time_slot(time_col, gap_seconds), measures
    )


def join_spans(
    spans: DataFrame, key: str, gap_seconds: int, measures: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing ``measures``.

    Input spans and output sessions both have ``session_start`` and ``session_end`` columns, so
    sessions can be merged again with late-arriving spans.
    """
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(latest_end)
    flagged = spans.withColumn("_opens", gap_micros > gap_seconds * 1_000_000)
    sessionised = flagged.withColumn("_number", count_if("_opens").over(window))
    return _merge_session_spans(sessionised, key, col("_number"), measures)


def _merge_session_spans(
    spans: DataFrame, key: str, session_id: Column, measures: Sequence[str]
) -> DataFrame:
    return (
        spans.groupBy(key, session_id.alias("_session"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*measures),
        )
        .drop("_session")
    )
