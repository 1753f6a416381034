"""Tests that the hashtag recommender never broadcasts author tables. All tweets are synthetic."""

from __future__ import annotations

import re

from pyspark.sql.functions import lit

from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ordering import explode_positions
from chatterlens.plans.models.recommendations import train_hashtag_recommender
from chatterlens.sources.tweets import parse_tweets
from chatterlens.storage.scratch import Scratch
from tests.support import make_lines_df, get_physical_plan, collect_sorted_rows


def test_positions_exploded_from_small_table_are_not_broadcast(spark):
    positions = explode_positions(spark.range(10), lit(10**8))
    joined = lookup_join(
        positions, spark.range(10**8).toDF("position"), ["position"], ["id"]
    )
    assert "Broadcast" not in get_physical_plan(joined)


def test_author_joins_are_not_broadcast(spark, tmp_path, monkeypatch):
    plans, original_save = [], Scratch.save

    def capture_plan_and_save(scratch, df, *args):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df, *args)

    monkeypatch.setattr(Scratch, "save", capture_plan_and_save)
    tweets = parse_tweets(make_lines_df(spark, ["ann,#sea,,,,", "bob,#farm,,,,"]))
    recommendations = train_hashtag_recommender(
        tweets, f"{tmp_path}/model", n_tastes=2
    ).rows
    assert collect_sorted_rows(recommendations.drop("score")) == [
        ("ann", 1, "farm"),
        ("bob", 1, "sea"),
    ]
    assert set(re.findall(r"(\w+Join) \[handle", "".join(plans))) == {"SortMergeJoin"}
