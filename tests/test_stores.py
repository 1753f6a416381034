"""Tests that merges are idempotent, independent of load batching and safe to interrupt."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chatterlens.cli import MERGES
from chatterlens.plans.incremental import post_merges, profile_merges, tweet_merges
from chatterlens.plans.incremental.loads import apply_load
from chatterlens.plans.ingest.quarantine import quarantine
from chatterlens.sources.tables import LINE_SCHEMA, read_table
from chatterlens.storage.layout import Table
from chatterlens.storage.scratch import Scratch
from chatterlens.storage.store import Store, Update, updating
from chatterlens.storage.tables import METADATA_FILE
from tests.support import (
    make_df,
    make_lines_df,
    collect_sorted_rows,
    query_reference_rows,
)

# (source table, target table, reference query) for each merge.
EXPECTED = [
    ("profile_lines", profile_merges.CURRENT_PROFILES, "profile_upsert"),
    ("profile_lines", profile_merges.LOCATION_HISTORY, "profile_location_history"),
    ("tweet_lines", tweet_merges.CURRENT_TWEETS, "tweet_upsert"),
    ("tweet_lines", tweet_merges.DAILY_ACTIVITY, "daily_activity_backfill"),
    ("post_lines", post_merges.USER_TOTALS, "user_post_summary_merge"),
]


def stop(update: Update) -> None:
    raise InterruptedError


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case[1].name)
def test_loads_can_be_rebatched_rerun_and_interrupted(
    spark, odd_data, tmp_path, monkeypatch, case
):
    source, table, query_name = case
    merge = MERGES[table.name]
    lines = read_table(spark, odd_data, source)
    store_dir = str(tmp_path)
    dates = [
        day for (day,) in collect_sorted_rows(lines.select("load_date").distinct())
    ]
    first_dates = dates[:1] if query_name == "profile_location_history" else dates[1::2]
    first_load = lines.filter(col("load_date").isin(first_dates))
    before = collect_sorted_rows(apply_load(first_load, store_dir, merge).read(table))

    assert apply_load(first_load, store_dir, merge).version == 1
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Update, "publish", stop)
        apply_load(lines, store_dir, merge)
    assert collect_sorted_rows(Store(spark, store_dir).read(table)) == before

    final = (
        apply_load(lines, store_dir, merge).read(table).drop("first_copy", "favs_copy")
    )
    assert collect_sorted_rows(final) == query_reference_rows(
        odd_data, query_name, ", ".join(final.columns)
    )


def test_late_tweet_rewrites_only_its_date_partition(spark, tmp_path):
    def merge_tweets(load_day: int, *event_days: int) -> Store:
        lines = [f"ann,hi,2024-03-0{day} 12:00:00,1,1," for day in event_days]
        rows = [
            (i, "tweets.csv", date(2024, 3, load_day), line)
            for i, line in enumerate(lines)
        ]
        load_df = make_df(spark, rows, LINE_SCHEMA)
        return apply_load(load_df, str(tmp_path), tweet_merges.merge_daily_activity)

    before = merge_tweets(2, 1, 2).read(tweet_merges.DAILY_ACTIVITY)
    after = merge_tweets(5, 1).read(tweet_merges.DAILY_ACTIVITY)
    unchanged_files = set(before.inputFiles()) & set(after.inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"part=2024-03-02"}
    superseded = [
        Path(folder) for folder in Store(spark, str(tmp_path)).superseded_folders()
    ]
    assert {folder.name for folder in superseded} == {"part=2024-03-01"}
    (rewritten_file,) = set(after.inputFiles()) - unchanged_files
    assert all(folder.parent.name not in rewritten_file for folder in superseded)
    assert [row[2:5] for row in collect_sorted_rows(after)] == [(2, 2, 2), (1, 1, 0)]
    assert [row[2:5] for row in collect_sorted_rows(before)] == [(1, 1, 1), (1, 1, 0)]


def test_repeated_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chatterlens.storage.store.WRITES_PER_TIER", 2)
    table = Table(
        "numbers", "id bigint", combine=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for n_appends, n_files in enumerate([1, 1, 2, 1, 2], 1):
        with updating(spark, str(tmp_path), "counting") as transaction:
            transaction.append(table, spark.range(1, 2))
        stored = Store(spark, str(tmp_path)).read(table)
        assert (
            collect_sorted_rows(stored) == [(n_appends,)]
            and len(stored.inputFiles()) == n_files
        )


def test_new_file_for_already_loaded_date_is_rejected(spark, tmp_path):
    first_load = make_lines_df(spark, ["ann,Ann,Port,1,1"])
    merge = MERGES["current_profiles"]
    second_load = first_load.withColumn("file_name", lit("second.txt"))
    apply_load(first_load, str(tmp_path), merge)
    for lines in (second_load, first_load.union(second_load)):
        with pytest.raises(ValueError, match="2024-03-04 differ"):
            apply_load(lines, str(tmp_path), merge)


def test_tweets_without_id_are_stored_separately(spark, odd_data, tmp_path):
    lines = read_table(spark, odd_data, "tweet_lines")
    store = apply_load(lines, str(tmp_path), tweet_merges.merge_current_tweets)
    ids = query_reference_rows(odd_data, "real_tweets", "line_id, tweet_id")
    null_id_rows = collect_sorted_rows(
        store.read(tweet_merges.UNIDENTIFIED_TWEETS).select("line_id")
    )
    assert (
        null_id_rows
        == [(line_id,) for line_id, tweet_id in ids if tweet_id is None]
        != []
    )


def test_location_history_rejects_out_of_order_load(spark, odd_data, tmp_path):
    lines = read_table(spark, odd_data, "profile_lines")
    merge = MERGES["location_history"]
    apply_load(lines.filter("load_date >= '2024-04-01'"), str(tmp_path), merge)
    with pytest.raises(ValueError, match="earlier load"):
        apply_load(lines, str(tmp_path), merge)


def test_quarantine_writes_counts_to_metadata(spark, tmp_path):
    lines = make_lines_df(spark, ["ann,short", "bob,short", None, "cy,sound,,1,,"])
    quarantine({"tweet_lines": lines}, str(tmp_path / "quarantine"))
    assert json.loads((tmp_path / "quarantine" / METADATA_FILE).read_text()) == [
        {"source": "tweet_lines", "reason": "null_line", "count": 1},
        {"source": "tweet_lines", "reason": "too_few_fields", "count": 2},
    ]


def test_scratch_tables_use_checkpoint_directory_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert all(
            checkpoint_dir in file for file in scratch.save(spark.range(3)).inputFiles()
        )
    assert not scratch.exists()
