"""Tests that contact recommendation scales linearly with edge count. All mentions are synthetic."""

from __future__ import annotations

from chatterlens.operators.joins import lookup_join
from chatterlens.plans.models import contacts
from chatterlens.sources.profiles import parse_profiles
from chatterlens.sources.tweets import parse_tweets
from tests.support import make_lines_df, collect_sorted_rows


def test_handle_linked_to_many_hubs_does_not_cause_join_explosion(
    spark, tmp_path, monkeypatch
):
    hubs = [f"hub{n:03}" for n in range(200)]
    edges = [("wire", hub) for hub in hubs]
    edges += [(f"{hub}_fan{n:02}", hub) for hub in hubs for n in range(66)]
    join_row_counts = []

    def lookup_join_spy(*args):
        joined_df = lookup_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(contacts, "lookup_join", lookup_join_spy)
    tweets_df = parse_tweets(
        make_lines_df(spark, [f"{src},@{dst},,,," for src, dst in edges])
    )
    profiles_df = parse_profiles(
        make_lines_df(spark, {handle for edge in edges for handle in edge})
    )
    result_df = contacts.train_contact_recommender(
        tweets_df, profiles_df, f"{tmp_path}/model"
    ).rows
    recommendations = collect_sorted_rows(
        result_df.filter("handle = 'wire'").select("rank", "suggested")
    )
    assert recommendations == [(n + 1, f"hub000_fan{n:02}") for n in range(5)]
    assert max(join_row_counts) < 20 * len(edges)
