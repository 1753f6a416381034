"""Test column expressions and parsers against hand-computed results. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from chatterlens.functions import decoding, text, times, values
from chatterlens.sources.posts import parse_posts
from chatterlens.sources.tweets import parse_tweets
from tests.support import make_df, make_lines_df, collect_sorted_rows, settings

CASES = {
    text.tokens: {" a\tb\x0cc\x0bd\xa0e ": ["a", "b", "c\x0bd\xa0e"], "": []},
    text.words: {"Can't a_b 4x caf\xe9 \u212ag": ["cant", "a", "b", "x", "caf", "g"]},
    text.word_count: {"'tis o''clock ' a1b": 4, "42 _": 0},
    text.alnum_word_count: {"snake_case is 42 x[0] can't `^\\ {a}": 7},
    text.hashtags: {"#A#b_1 ## #\xe9 x#y": ["a", "b_1", "y"]},
    text.mentions: {"@Ann @ann, a@b @": ["Ann", "ann", "b"]},
    text.sanitise: {'bob,"at 10:30" \xe9!': "bob,at 1030 "},
    values.to_int: {
        "+7": 7,
        "007": 7,
        "-1": -1,
        " 5": None,
        "5\n": None,
        "2147483648": None,
    },
    values.to_id: {"0": 0, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None, "": None},
    decoding.decode_entities: {
        "&amp;lt;&apos;&amp": "&lt;&apos;&amp",
        "&Eacute;&#233;&#xE9;&#x1f642;": "\xc9\xe9\xe9&#x1f642;",
        "&#55357;&#56898;": "\ufffd",
    },
    decoding.clean_post_text: {
        "Can't &amp; won't": "cant   wont",
        "&lt;P&gt;It&#39;s&#xA;": " p its ",
        "&#65;\U0001f642İ": "A i ",
        "a&#64976;&#64977;b": "a  b",
        "a\ufdd0\ufdd1b": "a  b",
        "a&#xD83D;&#0056898;&#56898;&#55357;&#55357;b": "a    b",
        None: None,
    },
    decoding.decode_escapes: {
        r"a\tb\\n\/\"": 'a\tb\\n/"',
        "\\u0047\\ud83c\\udf33": "G\U0001f333",
        "x\\u00": "x",
        "\\uptown": None,
        "\\\\uptown": "\\uptown",
    },
    decoding.normalise_location: {
        '"St. Louis MO"': "St__Louis_MO",
        "1 2": "",
        " a-b. ": "a_b",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression(spark, function, ansi):
    input_df = make_df(spark, zip(CASES[function]), "value string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(collect_sorted_rows(input_df.select("value", function(col("value")))))
            == CASES[function]
        )


def test_time_functions_use_utc_during_dst_transition(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 9, 999000, timezone.utc)
    input_df = make_df(spark, [(timestamp,)], "t timestamp")
    result_df = input_df.select(
        times.utc_day("t"), times.utc_month("t"), times.format_report_time("t")
    )
    assert collect_sorted_rows(result_df) == [
        (date(2024, 3, 10), date(2024, 3, 1), "Sun Mar 10 02:30:09 UTC 2024")
    ]


def test_tweet_fields_are_parsed_from_both_ends_of_line(spark):
    lines = [
        'ann,"a, b",2024-02-29 23:59:59,+7,12,',
        "bob,short,row",
        None,
        "cy,x,2023-02-29 00:00:00,,,3",
    ]
    parsed_df = parse_tweets(make_lines_df(spark, lines))
    assert collect_sorted_rows(
        parsed_df.select("handle", "text", "created", "favs", "tweet_id", "reply_to")
    ) == [
        ("ann", '"a b"', datetime(2024, 2, 29, 23, 59, 59), 7, 12, None),
        ("bob", "", None, None, None, None),
        ("cy", "x", None, None, None, 3),
    ]


def test_post_attributes_are_parsed_left_to_right(spark):
    expected = {
        '<row OwnerUserId="1" Text="a" />': (None, "a"),
        '<row UserId="1" UserId="2" Text="" />': ("2", None),
        '<row Text="" UserId="" Id="1"/>': ("", ""),
        '<row Text="a" Text=""/>': (None, "a"),
        '<row Text="ends with UserId=" Id="1" />': (None, "ends with UserId="),
        '<row UserId="1" Text="cut o': ("1", None),
    }
    parsed_df = parse_posts(make_lines_df(spark, expected)).select(
        "line", "user_id", "text"
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == expected
