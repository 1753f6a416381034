"""Deduplication by key and top-k selection, globally or per group.

Each operator prunes rows within each task before the shuffle, so a task shuffles at most one row,
or ``k`` rows, per group regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from chatterlens.functions.values import ColumnOrName

TieStrategy = Literal["collapse", "keep"]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    For small ``k``, Spark applies the limit in each task before the shuffle (``WindowGroupLimit``).
    Above that optimisation's threshold, groups are salted and each salt bucket is limited first.
    """
    conf = rows.sparkSession.conf
    if k > int(conf.get(_GROUP_LIMIT_SETTING)):
        n_salt_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        salt = pmod(xxhash64(*rows.columns), lit(n_salt_buckets))
        rows = _limit_per_group(rows, [*keys, salt], order, k)
    return _limit_per_group(rows, keys, order, k)


def top_scores(
    rows: DataFrame,
    score_col: str,
    tie_breaker: str,
    k: int,
    ties: TieStrategy = "collapse",
    keys: Sequence[str] = (),
    floor: float | None = None,
) -> DataFrame:
    """Return the top ``k`` rows by score, globally or grouped by ``keys``, with a 1-based ``rank``.

    With ``ties="collapse"``, only the row with the highest ``tie_breaker`` is kept for each score.
    With ``"keep"``, tied rows get consecutive ranks in descending ``tie_breaker`` order.

    To avoid sorting wide rows that cannot reach the top ``k``, a first pass over just the scores
    finds the cutoff. That pass is skipped if the caller provides a known lower bound as ``floor``.
    """
    if ties not in ("collapse", "keep"):
        raise ValueError(f"ties must be 'collapse' or 'keep', not {ties!r}")
    ranking = [*keys, score_col]
    if floor is not None:
        rows = rows.filter(col(score_col) >= floor)
    if ties == "collapse" and not rows.drop(*ranking, tie_breaker).columns:
        rows = rows.groupBy(*ranking).agg(F.max(tie_breaker).alias(tie_breaker))
    elif ties == "collapse":
        rows = (
            _filter_by_top_k_cutoff(rows, score_col, k, keys) if floor is None else rows
        )
        rows = last_per_key(rows, ranking, [tie_breaker])
    order = [desc(score_col), desc(tie_breaker)]
    if keys:
        return top_per_group(rows, keys, order, k)
    row_struct = struct(
        score_col, tie_breaker, *rows.drop(score_col, tie_breaker).columns
    )
    top_k = rows.orderBy(*order).limit(k).agg(collect_list(row_struct).alias("winners"))
    ranking = top_k.select(
        posexplode(sort_array("winners", asc=False)).alias("place", "row")
    )
    return ranking.select("row.*", (col("place") + 1).alias("rank"))


def _filter_by_top_k_cutoff(
    rows: DataFrame, score_col: str, k: int, keys: Sequence[str]
) -> DataFrame:
    scores = rows.select(*keys, score_col).distinct()
    if keys:
        return rows.join(
            top_per_group(scores, keys, [desc(score_col)], k), scores.columns, "semi"
        )
    cutoff = scores.orderBy(desc(score_col)).limit(k).agg(F.min(score_col))
    return rows.filter(col(score_col) >= cutoff.scalar())


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    selected_row = agg_func(struct(*rows.drop(*keys).columns), struct(*order))
    return rows.groupBy(*keys).agg(selected_row.alias("kept")).select(*keys, "kept.*")


def _limit_per_group(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)
