"""Tests that physical plans are suitable for large inputs."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from chatterlens.catalog import ANALYSES
from chatterlens.operators.terms import MAX_BROADCAST_TERMS_SETTING, match_terms
from chatterlens.plans.reports.favourites import rank_by_favourites, join_with_profiles
from chatterlens.plans.reports.keyword import count_keyword
from chatterlens.plans.reports.locations import rank_locations
from chatterlens.plans.reports.post_summary import summarise_users
from chatterlens.plans.search.vocabulary import (
    find_lines_with_word,
    write_inverted_index,
)
from chatterlens.sources.handles import load_handles
from chatterlens.sources.parameters import load_search_terms
from chatterlens.sources.posts import load_posts
from chatterlens.sources.profiles import load_profiles
from chatterlens.sources.tables import read_table
from chatterlens.sources.tweets import dated_tweets, load_tweets
from tests.support import (
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    list_stored_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.mark.parametrize(
    "name",
    [
        "keyword_list_counts",
        "keyword_top_documents",
        "keyword_trends_by_location",
        "handle_occurrences",
        "cohort_comparison",
        "location_counts_as_of",
        "approx_hashtag_audience_overlap",
    ],
)
def test_matching_avoids_cross_joins_and_python_udfs(spark, odd_data, name):
    assert not SLOW_OPERATORS.search(get_physical_plan(ANALYSES[name](spark, odd_data)))


def test_keyword_count_pushes_down_filter_and_prunes_columns(spark, odd_data, capsys):
    count_keyword(read_table(spark, odd_data, "text_lines"), "the").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "StringContains(line,the)" in plan and "ReadSchema: struct<line:string>" in plan
    )


def test_lines_are_parsed_once_despite_downstream_filters(spark, odd_data):
    assert (
        get_physical_plan(dated_tweets(load_tweets(spark, odd_data))).count(
            "split(line"
        )
        == 1
    )
    plan = get_physical_plan(summarise_users(load_posts(spark, odd_data)))
    assert plan.count("regexp_extract_all(line") == plan.count("Exchange") == 1


def test_top_tweets_match_profiles_without_shuffle(spark, odd_data):
    top_tweets = rank_by_favourites(load_tweets(spark, odd_data))
    assert "TakeOrderedAndProject" in get_physical_plan(top_tweets)
    plan = get_physical_plan(
        join_with_profiles(top_tweets, load_profiles(spark, odd_data))
    )
    assert "Join" not in plan and not SLOW_OPERATORS.search(plan)


def test_location_ranking_preaggregates_and_does_not_broadcast_profiles(
    spark, odd_data
):
    tweets = load_handles(spark, odd_data, "tweet_lines")
    plan = get_physical_plan(rank_locations(tweets, load_profiles(spark, odd_data)))
    assert "partial_count" in plan.partition("Join")[2] and "Broadcast" not in plan


def test_inverted_index_search_pushes_down_filter(spark, tmp_path, capsys):
    lines = make_lines_df(spark, ["I can't", "cant CANT", "scant", None])
    matches = find_lines_with_word(
        write_inverted_index(lines, str(tmp_path / "index")), "Can't"
    )
    assert collect_sorted_rows(matches) == [("input.txt", 1), ("input.txt", 2)]
    matches.explain("formatted")
    assert "EqualTo(word,cant)" in capsys.readouterr().out


def test_broadcast_terms_match_in_one_pass_without_shuffle_or_regex(spark, odd_data):
    lines = read_table(spark, odd_data, "text_lines")
    terms = load_search_terms(spark, odd_data)
    with settings(spark, {MAX_BROADCAST_TERMS_SETTING: "100"}):
        plan = get_physical_plan(match_terms(lines, "line", terms))
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|regexp", plan)


@pytest.fixture
def written_steps(monkeypatch):
    """Record (operator name, input columns, child plan) for each operator in every written plan."""
    operators = []

    def visit(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            operators.append(
                (node.nodeName(), set(child.schema().fieldNames()), child.toString())
            )
            visit(child)

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan()
            visit(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return operators


@pytest.mark.parametrize("name", ["top_favourited", "stream_top_favourited"])
def test_tweets_are_filtered_by_score_before_sorting(
    spark, odd_data, written_steps, name
):
    ANALYSES[name](spark, odd_data)
    sorts = [plan for operator, _, plan in written_steps if operator == "Sort"]
    tweet_sorts = [
        plan for plan in sorts if re.search(r"split\(line|ExistingRDD", plan)
    ]
    assert tweet_sorts and all(
        re.search(r"(favs#\d+|END) >= ", plan) for plan in tweet_sorts
    )


def test_top_tweets_per_location_are_ranked_without_text_column(
    spark, odd_data, written_steps
):
    ANALYSES["top_tweets_per_location"](spark, odd_data)
    nodes = [(op, columns) for op, columns, _ in written_steps if "favs" in columns]
    assert nodes and not any(
        "text" in columns or op == "SortAggregate" for op, columns in nodes
    )


@pytest.mark.parametrize(
    "name", ["location_bins", "location_bin_texts", "location_report"]
)
def test_binned_text_is_shuffled_only_for_join_and_sort(
    spark, odd_data, written_steps, name
):
    ANALYSES[name](spark, odd_data)
    shuffles = [
        columns for operator, columns, _ in written_steps if operator == "Exchange"
    ]
    assert (
        sum(bool(columns & {"text", "line", "bin_text", "buf"}) for columns in shuffles)
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "mention_edges",
        "mention_influence",
        "mention_components",
        "mention_triangles",
        "mention_communities",
        "cohort_reach",
        "location_inference",
        "handle_occurrences",
    ],
)
def test_job_cleans_up_tables_not_read_by_its_result(spark, odd_data, name):
    before = list_stored_tables(spark)
    input_files = ANALYSES[name](spark, odd_data).inputFiles()
    assert list_stored_tables(spark) - before <= {
        Path(urlparse(file).path).parent for file in input_files
    }
