"""Test analyses on small synthetic inputs against hand-computed expected rows and schemas."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from chatterlens.catalog import ANALYSES
from tests.support import assert_result, write_data_folder


def march_date(day: int) -> date:
    return date(2024, 3, day)


def make_tweet_line(
    handle, text="hi", at="04 12:00:00", favs=0, tweet_id="", reply_to=""
):
    return f"{handle},{text},2024-03-{at},{favs},{tweet_id},{reply_to}"


def make_profile_row(handle, location, day=4, followers=1, name="Name"):
    return march_date(day), f"{handle},{name},{location},,{followers},1"


def make_post_line(post_id, type_id, user_id, at, text="text"):
    user_attr = f' UserId="{user_id}"' if user_id else ""
    return (
        f'<row PostId="{post_id}" PostHistoryTypeId="{type_id}"{user_attr} '
        f'CreationDate="{at if "T" in at else f"2023-01-01T00:00:{at}"}" Text="{text}" />'
    )


def tags(*names: str) -> str:
    return "".join(f"&lt;{name}&gt;" for name in names)


THREADS = [
    make_post_line(1, 1, "ann", "10.0", "first"),
    make_post_line(1, 3, "ann", "10.0", tags("old")),
    make_post_line(1, 2, "bob", "05.0"),
    make_post_line(1, 2, "ann", "11.0"),
    make_post_line(1, 2, None, "12.5"),
    *[make_post_line(1, 2, "bob", "20.0")] * 2,
    make_post_line(1, 6, "cy", "30.0", tags("sql", "Py", "sql")),
    make_post_line(1, 4, "cy", "31.0", "edited"),
    make_post_line(1, 11, "cy", "41.0"),
    make_post_line(1, 10, "cy", "40.0"),
    make_post_line(2, 1, "bob", "00.0", "second"),
    make_post_line(2, 3, "bob", "00.0", tags("sql")),
    make_post_line(2, 10, "cy", "01.0"),
    make_post_line(3, 2, "dee", "00.0"),
    make_post_line(3, 12, "dee", "02.0"),
]


def second(n: int) -> datetime:
    return datetime(2023, 1, 1, second=n)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables and runs the named analysis.

    Tables named ``*_lines`` take raw lines or (load date, line) tuples; others take full rows.
    """

    def lines_to_rows(lines):
        dated_lines = (
            line if isinstance(line, tuple) else (march_date(4), line) for line in lines
        )
        return [(n, "input.txt", *line) for n, line in enumerate(dated_lines)]

    def run_analysis(name, **tables):
        tables = {
            t: lines_to_rows(rows) if t.endswith("_lines") else rows
            for t, rows in tables.items()
        }
        return ANALYSES[name](spark, write_data_folder(tmp_path, tables))

    return run_analysis


def test_thread_current_state(run):
    assert_result(
        run("thread_current_state", post_lines=THREADS),
        "post_id bigint, asker string, question_text string, tags_text string, "
        "n_responses bigint, n_edits bigint, status string, last_activity timestamp",
        [
            (1, "ann", "edited", tags("sql", "Py", "sql"), 4, 2, "open", second(41)),
            (2, "bob", "second", tags("sql"), 0, 0, "closed", second(1)),
            (3, None, None, None, 1, 0, "deleted", second(2)),
        ],
    )


def test_question_response_times(run):
    assert_result(
        run("question_response_times", post_lines=THREADS),
        "post_id bigint, asker string, asked_at timestamp, n_responses bigint, "
        "first_responder string, wait_ms bigint",
        [(1, "ann", second(10), 2, None, 2_500), (2, "bob", second(0), 0, None, None)],
    )


def test_tag_top_responders(run):
    assert_result(
        run("tag_top_responders", post_lines=THREADS),
        "tag string, rank int, user_id string, n_responses bigint, tag_responses bigint",
        [
            (tag, *responder, 3)
            for tag in ("Py", "sql")
            for responder in [(1, "bob", 2), (2, "ann", 1)]
        ],
    )


def test_tag_answer_rates(run):
    assert_result(
        run("tag_answer_rates", post_lines=THREADS),
        "tag string, n_questions bigint, n_answered bigint, answered_share double, "
        "median_wait_ms double",
        [("Py", 1, 1, 1.0, 2_500.0), ("sql", 2, 1, 0.5, 2_500.0)],
    )


def test_user_retention(run):
    user_months = [
        ("ann", "2023-02"),
        ("ann", "2022-12"),
        ("bob", "2022-12"),
        *[("cy", "2023-02")] * 2,
    ]
    lines = [
        make_post_line(1, 5, user_id, f"{month}-01T00:00:00.0")
        for user_id, month in user_months
    ]
    december = date(2022, 12, 1)
    february = date(2023, 2, 1)
    assert_result(
        run("user_retention", post_lines=lines),
        "cohort_month date, month_offset int, n_users bigint, cohort_size bigint, retention double",
        [(december, 0, 2, 2, 1.0), (december, 2, 1, 2, 0.5), (february, 0, 1, 1, 1.0)],
    )


def test_location_counts_as_of(run):
    profiles = [
        make_profile_row("ann", "Port", 5),
        *(make_profile_row("ann", location, 8) for location in ("Hill", "Bay")),
    ]
    tweets = [
        make_tweet_line("ann", at=f"0{day} 00:00:00") for day in (4, 5, 7, 8, 9)
    ] + [make_tweet_line("bob")]
    profiles.append(make_profile_row("bob", "Bay"))
    assert_result(
        run("location_counts_as_of", tweet_lines=tweets, profile_lines=profiles),
        "location string, n_tweets bigint, n_handles bigint, n_moved bigint",
        [("Bay", 3, 2, 2), ("Port", 2, 1, 0)],
    )


def test_favourite_percentiles(run):
    tweets = [
        make_tweet_line("ann", favs=favs)
        for favs in (-1, 0, 0, 0, 0, 3, 4, 5, 6, 9, 51, "many")
    ]
    assert_result(
        run(
            "favourite_percentiles",
            tweet_lines=tweets,
            profile_lines=[make_profile_row("ann", "Port")],
        ),
        "location string, n_tweets bigint, mean_favs double, p50 int, p90 int, p99 int, "
        "max_favs int",
        [("Port", 11, 7.0, 3, 9, 51, 51)],
    )


def test_trending_hashtags(run):
    hashtag_uses = [
        ("ann", "#A #b", 4),
        ("ann", "#a", 4),
        ("ann", "#a #b", 5),
        ("bob", "#b", 5),
    ]
    hashtag_uses.append(("cy", "#b", 7))
    tweets = [
        make_tweet_line(handle, text, f"0{day} 23:59:59")
        for handle, text, day in hashtag_uses
    ]
    assert_result(
        run("trending_hashtags", tweet_lines=tweets),
        "day date, rank int, hashtag string, n_handles bigint, previous_handles bigint, "
        "growth bigint",
        [
            (march_date(4), 1, "a", 1, 0, 1),
            (march_date(4), 2, "b", 1, 0, 1),
            (march_date(5), 1, "b", 2, 1, 1),
            (march_date(7), 1, "b", 1, 0, 1),
        ],
    )


REPLIES = [
    make_tweet_line("bob", at="05 00:30:00", tweet_id=2, reply_to=1),
    make_tweet_line("bob", at="05 00:30:00", favs=9, tweet_id=2, reply_to=1),
    make_tweet_line("cy", at="05 00:30:01", tweet_id=3, reply_to=1),
    make_tweet_line("ann", at="04 23:31:00", tweet_id=4, reply_to=1),
    make_tweet_line("ann", at="05 00:30:00", tweet_id=5, reply_to=2),
    make_tweet_line("dee", tweet_id=7, reply_to=6),
    make_tweet_line("ann", at="04 23:30:00", tweet_id=1),
]


def test_stream_quick_replies(run):
    assert_result(
        run("stream_quick_replies", tweet_lines=REPLIES),
        "reply_id bigint, parent_id bigint, reply_handle string, parent_handle string, "
        "delay_seconds int",
        [(2, 1, "bob", "ann", 3_600), (5, 2, "ann", "bob", 0)],
    )


def test_conversation_summaries(run):
    assert_result(
        run("conversation_summaries", tweet_lines=REPLIES),
        "root_id bigint, starter string, n_tweets bigint, n_handles bigint, max_depth int, "
        "first_at timestamp, last_at timestamp",
        [
            (
                1,
                "ann",
                5,
                3,
                2,
                datetime(2024, 3, 4, 23, 30),
                datetime(2024, 3, 5, 0, 30, 1),
            )
        ],
    )


def test_handle_repairs(run):
    tweets = [
        make_tweet_line(handle) for handle in ('"ann"', '"ann"', " BOB", "bob", "ghost")
    ]
    profiles = [make_profile_row(handle, "Port") for handle in ("ann", "Ann", "bob")]
    assert_result(
        run("handle_repairs", tweet_lines=tweets, profile_lines=profiles),
        "handle string, n_tweets bigint, profile_handle string, n_candidates bigint",
        [('"ann"', 2, "Ann", 2), (" BOB", 1, "bob", 1)],
    )


def test_cohort_rule_comparison(run):
    profiles = [
        *[make_profile_row("ann", "GA")] * 2,
        make_profile_row("bob", "Port", name="MEGA"),
    ]
    tweets = [make_tweet_line("ann", "one two three"), make_tweet_line("bob", "one")]
    assert_result(
        run("cohort_rule_comparison", tweet_lines=tweets, profile_lines=profiles),
        "searched string, counted_once boolean, n_users bigint, n_tweets bigint, n_words bigint, "
        "avg_tweets bigint, avg_words bigint",
        [
            ("line", False, 2, 3, 7, 1, 2),
            ("line", True, 2, 2, 4, 1, 2),
            ("location_raw", False, 1, 2, 6, 2, 3),
            ("location_raw", True, 1, 1, 3, 1, 3),
        ],
    )


def test_follower_growth(run):
    follower_counts = [
        ("ann", 5, 1),
        ("ann", 5, 10),
        ("ann", 8, 7),
        ("ann", 9, -1),
        ("bob", 5, 3),
    ]
    profiles = [
        make_profile_row(handle, "Port", day, followers)
        for handle, day, followers in follower_counts
    ]
    tweets = [make_tweet_line("ann", at=f"0{day} 12:00:00") for day in (4, 5, 7, 8)]
    assert_result(
        run("follower_growth", tweet_lines=tweets, profile_lines=profiles),
        "handle string, first_load date, last_load date, first_followers int, last_followers int, "
        "growth int, n_tweets bigint",
        [("ann", march_date(5), march_date(8), 10, 7, -3, 2)],
    )


def test_keyword_list_counts_with_over_ten_thousand_terms(run):
    terms = [(f"w{n}x", None) for n in range(10_001)]
    lines = ["aw7xw10000x w7x", "W7X", "w7x"]
    assert_result(
        run("keyword_list_counts", text_lines=lines, search_terms=terms),
        "term string, case_sensitive boolean, n_tokens bigint, n_lines bigint",
        [("w7x", True, 3, 2), ("w10000x", True, 1, 1)],
    )


def test_cohort_comparison_with_over_ten_thousand_markers(run):
    markers = [*((f"group{n % 2}", f"w{n}x") for n in range(10_001)), ("nobody", "")]
    profiles = [
        make_profile_row("ann", "w2xw10000x"),
        make_profile_row("bob", "w4x w5x"),
    ]
    tables = {"tweet_lines": [make_tweet_line("ann")], "profile_lines": profiles}
    assert_result(
        run("cohort_comparison", **tables, cohort_markers=markers),
        "cohort string, n_members bigint, n_users bigint, n_tweets bigint, n_words bigint, "
        "avg_tweets bigint, avg_words bigint",
        [
            ("group0", 2, 1, 1, 1, 1, 1),
            ("group1", 1, 0, 0, 0, None, None),
            ("nobody", 0, 0, 0, 0, None, None),
        ],
    )
