"""Tests that the CLI runs each job type and exits with status 2 on usage errors."""

from __future__ import annotations

import shutil

import pytest

from chatterlens import cli
from chatterlens.catalog import ANALYSES
from chatterlens.plans.incremental.tweet_merges import DAILY_ACTIVITY
from chatterlens.sources.tables import table_path
from chatterlens.storage.store import Store
from chatterlens.streaming.boards import COHORT_DAYS
from tests.support import assert_matches_reference_sql, read_report_text


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list(run, capsys):
    assert run("list") == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(ANALYSES)


def test_report(run, tmp_path):
    (tmp_path / "in.txt").write_text("The other\n")
    command = [
        "report",
        "keyword_count",
        "--text",
        tmp_path / "in.txt",
        "--output",
        tmp_path,
    ]
    assert run(*command) == cli.USAGE_ERROR
    assert run(*command, "--word", "the", "--ignore-case") == 0
    assert run(*command, "--word", "other") == cli.USAGE_ERROR
    assert run(*command, "--word", "the", "--ignore-case", "--resume") == 0
    assert read_report_text(tmp_path / "keyword_count") == "the\t2\n"


def test_analyse(spark, run, odd_data, tmp_path):
    command = [
        "analyse",
        "user_retention",
        "--data",
        odd_data,
        "--output",
        tmp_path / "out",
    ]
    assert run(*command) == 0
    assert run(*command) == cli.USAGE_ERROR
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "out")), odd_data, "user_retention"
    )


def test_merge(spark, run, odd_data, tmp_path):
    lines_path = table_path(odd_data, "tweet_lines")
    assert (
        run("merge", "daily_activity", "--lines", lines_path, "--store", tmp_path) == 0
    )
    assert (
        run("merge", "current_tweets", "--lines", lines_path, "--store", tmp_path)
        == cli.USAGE_ERROR
    )
    stored_df = Store(spark, str(tmp_path)).read(DAILY_ACTIVITY)
    assert_matches_reference_sql(stored_df, odd_data, "daily_activity_backfill")


def test_stream(spark, run, odd_data, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(table_path(odd_data, "tweet_lines"), tmp_path / "in")
    command = [
        "stream",
        "cohort_days",
        "--lines",
        tmp_path / "in",
        "--store",
        tmp_path / "store",
    ]
    assert run(*command) == cli.USAGE_ERROR
    assert run(*command, "--data", odd_data) == 0
    stored_df = Store(spark, str(tmp_path / "store")).read(COHORT_DAYS)
    assert_matches_reference_sql(stored_df, odd_data, "daily_cohort_activity")
