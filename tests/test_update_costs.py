"""Tests that incremental load cost scales with the load, not the store. All lines are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatterlens.cli import MERGES, STREAMS
from chatterlens.plans.incremental.loads import apply_load
from chatterlens.sources.tables import LINE_SCHEMA
from chatterlens.streaming.arrivals import watch_folder
from tests.support import make_arrow_table

STORED = range(40_000)
ADDED = range(40_000, 40_020)


def tweet(n: int) -> str:
    """Build a same-day reply to the previous tweet, so new loads overlap the stored date."""
    created_at = datetime(2024, 3, 4) + timedelta(seconds=2 * n)
    return f"user{n % 3_001},text {n},{created_at},1,{n + 1},{n}"


def profile(n: int) -> str:
    return f"user{n % 30_011},Name,{'AB'[n % 2]},{n},1"


def post(n: int) -> str:
    return (
        f'<row UserId="{n % 30_011}" CreationDate="2023-01-01T00:00:00.0" Text="{n}" />'
    )


LINE_FACTORIES = {
    "current_profiles": profile,
    "location_history": profile,
    "user_totals": post,
    "user_summaries": post,
    "tweets": tweet,
    "alerts": tweet,
    "sessions": tweet,
    "quick_replies": tweet,
}


@pytest.mark.parametrize("name", LINE_FACTORIES)
def test_rows_written_and_bytes_shuffled_scale_with_load_size(spark, tmp_path, name):
    input_dir = tmp_path / "arrivals"
    store_dir = tmp_path / "store"
    shuffle_dir = Path(
        os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    )
    input_dir.mkdir()

    def measure_load(line_ids: range, day: int) -> tuple[int, int]:
        rows = [
            (n, f"{day}.txt", date(2024, 3, day), LINE_FACTORIES[name](n))
            for n in line_ids
        ]
        pq.write_table(
            make_arrow_table(rows, LINE_SCHEMA), input_dir / f"{day}.parquet"
        )
        get_data_files = track_new_files(store_dir, "*.parquet")
        get_shuffle_files = track_new_files(shuffle_dir, "shuffle_*.data")
        if name in MERGES:
            apply_load(spark.read.parquet(str(input_dir)), str(store_dir), MERGES[name])
        else:
            STREAMS[name][0](watch_folder(spark, str(input_dir))).drain(str(store_dir))
        n_bytes = sum(get_shuffle_files().values())
        return (
            sum(pq.read_metadata(file).num_rows for file in get_data_files()),
            n_bytes,
        )

    rows_stored, _ = measure_load(STORED, day=5)
    rows_added, bytes_shuffled = measure_load(ADDED, day=6)
    assert rows_stored > 6_000 and 0 < rows_added <= 2 * len(ADDED)
    assert bytes_shuffled <= 1_500 * len(ADDED)


def track_new_files(directory: Path, pattern: str) -> Callable[[], dict[Path, int]]:
    """Return a function that reports the size of each matching file created since this call."""
    before = set(directory.rglob(pattern))
    return lambda: {
        f: f.stat().st_size
        for f in set(directory.rglob(pattern)) - before
        if f.exists()
    }
