"""Apply incremental loads to a store with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_xor, col, count, xxhash64

from chatterlens.storage.store import Store, Update, updating

DEFAULT_BACKFILL_LOADS = 3
MAX_LINES_PER_LOAD = 10**9

MergeFunction = Callable[[Update, DataFrame], None]

_log = logging.getLogger(__name__)


def apply_load(lines: DataFrame, store_path: str, merge_func: MergeFunction) -> Store:
    """Merge the unprocessed load dates in ``lines`` into the store in a single transaction.

    The dates are committed with the data, so loads are idempotent and an interrupted load can be
    safely retried. The first load creates the store at ``store_path``.
    """
    return backfill(lines, store_path, merge_func, n_loads=1)


def backfill(
    lines: DataFrame,
    store_path: str,
    merge_func: MergeFunction,
    n_loads: int = DEFAULT_BACKFILL_LOADS,
) -> Store:
    """Apply pending load dates oldest first in ``n_loads`` batches, or more for a very large backlog.

    Each load date is applied atomically, and a failure loses only the current batch. If an applied
    date's rows have changed, e.g. due to a late-arriving file, raise ``ValueError`` instead of skipping it.
    """
    spark = lines.sparkSession
    store = Store(spark, store_path)
    store.require_job(merge_func.__name__)
    checksum = array(count("*"), bit_xor(xxhash64("file_name", "line_id")))
    incoming = dict(
        lines.groupBy(col("load_date").cast("string")).agg(checksum).collect()
    )
    applied = store.progress.get("loads", {})
    if changed := [
        day for day in applied if incoming.get(day, applied[day]) != applied[day]
    ]:
        raise ValueError(
            f"the rows loaded on {', '.join(changed)} differ from those in {store_path}"
        )
    pending = {
        day: incoming[day][0]
        for day in sorted(incoming.keys() - applied.keys() - {None})
    }
    for days in _batch_load_dates(pending, n_loads):
        with updating(spark, store_path, merge_func.__name__) as txn:
            merge_func(
                txn, lines.filter(col("load_date").isin(*map(date.fromisoformat, days)))
            )
            applied = txn.progress["loads"] = applied | {
                day: incoming[day] for day in days
            }
        _log.info("applied the load of %s to %s in %s", days[0], days[-1], store_path)
    return Store(spark, store_path)


def get_applied_dates(store: Store) -> list[date]:
    """Return the load dates already applied to the store, in ascending order."""
    return [date.fromisoformat(day) for day in sorted(store.progress.get("loads", {}))]


def _batch_load_dates(
    line_counts: Mapping[str, int], n_loads: int
) -> Iterator[list[str]]:
    """Batch consecutive dates, flushing at ``1 / n_loads`` of the dates or ``MAX_LINES_PER_LOAD`` lines."""
    batch: list[str] = []
    for day in line_counts:
        batch.append(day)
        if (
            len(batch) * n_loads >= len(line_counts)
            or sum(map(line_counts.get, batch)) >= MAX_LINES_PER_LOAD
        ):
            yield batch
            batch = []
    if batch:
        yield batch
