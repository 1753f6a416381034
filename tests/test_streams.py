"""Tests that streaming results are consistent across restarts, failures and out-of-order data."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chatterlens.cli import STREAMS
from chatterlens.sources.tables import read_table, table_path
from chatterlens.storage.store import Store, Update
from chatterlens.streaming import activity, boards, landing
from chatterlens.streaming.arrivals import replay_table, watch_folder
from tests.support import (
    assert_matches_reference_sql,
    make_lines_df,
    collect_sorted_rows,
    query_reference_rows,
)

# (source table, reference query) for each stream.
EXPECTED = {
    "tweets": ("tweet_lines", "landed_tweets"),
    "keyword_windows": ("tweet_lines", "keyword_windows"),
    "post_types": ("post_lines", "daily_post_types"),
    "user_summaries": ("post_lines", "user_post_summary"),
    "cohort_days": ("tweet_lines", "daily_cohort_activity"),
    "location_board": ("tweet_lines", "daily_top_locations"),
    "favourites_board": ("tweet_lines", "favourites_board"),
    "alerts": ("tweet_lines", "activity_alerts"),
    "sessions": ("tweet_lines", "tweet_sessions"),
    "quick_replies": ("tweet_lines", "quick_replies"),
}


@pytest.fixture
def arrivals(tmp_path) -> Path:
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def tweet_at(spark, arrivals):
    """Return a function that writes a file with one tweet per hour offset from 2024-03-04 00:00."""

    def write_tweets(*hours: float) -> None:
        timestamps = [datetime(2024, 3, 4) + timedelta(hours=hour) for hour in hours]
        lines = make_lines_df(
            spark, [f"ann,hi,{timestamp},1,," for timestamp in timestamps]
        )
        pq.write_table(
            lines.toArrow(), arrivals / f"{len(list(arrivals.iterdir()))}.parquet"
        )

    return write_tweets


@pytest.mark.parametrize("name", STREAMS)
def test_failures_before_and_after_publishing(
    spark, odd_data, arrivals, store, monkeypatch, name
):
    source, query_name = EXPECTED[name]
    build_job, load_side_input = STREAMS[name]
    side_inputs = [load_side_input(spark, odd_data)] if load_side_input else []
    lines = pq.read_table(table_path(odd_data, source))
    for part in range(3):
        pq.write_table(lines[part::3], arrivals / f"{part}.parquet")
    original_publish, attempts = Update.publish, []

    def flaky_publish(transaction: Update) -> None:
        attempts.append(transaction.progress["batch"])
        if len(attempts) != 2:
            original_publish(transaction)
        if len(attempts) in (2, 3):
            raise InterruptedError

    def run_stream():
        return build_job(watch_folder(spark, str(arrivals), 1), *side_inputs).drain(
            store
        )

    monkeypatch.setattr(Update, "publish", flaky_publish)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run_stream()
    assert_matches_reference_sql(run_stream(), odd_data, query_name)
    assert attempts == [0, 1, 1, 2]


def test_late_tweet_in_backdated_file_merges_two_sessions(
    spark, arrivals, store, tweet_at
):
    def compute_session_sizes():
        sessions = activity.sessions_job(watch_folder(spark, str(arrivals))).drain(
            store
        )
        return [row[3] for row in collect_sorted_rows(sessions)]

    tweet_at(10, 11, 11.5 + 1 / 3600)
    assert compute_session_sizes() == [1, 1, 1]
    tweet_at(10.5)
    os.utime(arrivals / "1.parquet", (1_000, 1_000))
    assert compute_session_sizes() == [3, 1]


def test_extending_long_session_does_not_rewrite_files(
    spark, arrivals, store, tweet_at
):
    def run_sessions_job():
        return activity.sessions_job(watch_folder(spark, str(arrivals))).drain(store)

    tweet_at(*(n / 2 for n in range(240) if n not in (20, 200)), 900)
    before = run_sessions_job()
    assert [row[3] for row in collect_sorted_rows(before)] == [20, 179, 39, 1]
    tweet_at(10)
    assert [row[3] for row in collect_sorted_rows(run_sessions_job())] == [200, 39, 1]
    tweet_at(100, 120)
    after = run_sessions_job()
    assert [row[3] for row in collect_sorted_rows(after)] == [241, 1]
    assert set(before.inputFiles()) < set(after.inputFiles())


def test_alert_fires_on_eleventh_tweet_and_updates_on_late_data(
    spark, arrivals, store, tweet_at
):
    def compute_alerts():
        alerts = activity.alerts_job(watch_folder(spark, str(arrivals))).drain(store)
        return [
            (f"{crossed_at:%H:%M}", n_tweets)
            for _, _, crossed_at, n_tweets in collect_sorted_rows(alerts)
        ]

    tweet_at(*[12] * 10)
    assert compute_alerts() == []
    tweet_at(15)
    assert compute_alerts() == [("15:00", 11)]
    tweet_at(9)
    assert compute_alerts() == [("12:00", 12)]


def test_replay_runs_multiple_batches_and_quarantines_invalid_lines(
    spark, odd_data, store
):
    landing.landing_job(replay_table(spark, odd_data, "tweet_lines")).drain(store)
    line_ids = pq.read_table(table_path(odd_data, "tweet_lines"))["line_id"].to_pylist()
    expected = set(zip(line_ids)) - set(
        query_reference_rows(odd_data, "real_tweets", "line_id")
    )
    landing_store = Store(spark, store)
    assert landing_store.version == 3
    assert collect_sorted_rows(
        landing_store.read(landing.QUARANTINE).select("line_id")
    ) == sorted(expected)


def test_partitioned_table_is_replayed_in_place(spark, odd_data, tmp_path):
    lines = read_table(spark, odd_data, "tweet_lines")
    lines.write.partitionBy("load_date").parquet(
        table_path(str(tmp_path), "tweet_lines")
    )
    leaderboard = boards.stream_top_favourited(spark, str(tmp_path))
    assert_matches_reference_sql(leaderboard, odd_data, "favourites_board")
