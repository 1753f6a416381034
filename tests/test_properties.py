"""Property tests comparing regex-based expressions with character-level reference parsers."""

from __future__ import annotations

from html.entities import name2codepoint
from itertools import groupby
from string import ascii_letters, digits, hexdigits, whitespace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, reverse

from chatterlens.functions.decoding import clean_post_text, normalise_location
from chatterlens.functions.text import (
    TOKEN_DELIMITERS,
    alnum_word_count,
    word_count,
    words,
)
from chatterlens.operators.terms import match_terms
from chatterlens.sources.posts import with_attributes
from chatterlens.sources.tables import SCHEMAS
from tests.support import LARGE_DATA_CONF, make_df, make_lines_df, collect_sorted_rows
from tests.support import settings as session_settings

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def text_sets(*fragments: str) -> st.SearchStrategy[set[str]]:
    """Generate thousands of random texts per example, since each example runs a Spark job."""
    return st.randoms(use_true_random=True).map(
        lambda rng: {
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
        }
    )


def extract_matching_runs(text: str, predicate) -> list[str]:
    return ["".join(run) for is_match, run in groupby(text, predicate) if is_match]


def replace_non_letters(text: str, deleting: str) -> str:
    normalised = text.encode("utf-16", "surrogatepass").decode(
        "utf-16", "surrogatepass"
    )
    return "".join(
        c if c in ascii_letters else " " for c in normalised if c != deleting
    )


def reference_location(raw: str) -> str | None:
    decoded = ""
    while "\\" in raw:
        literal, _, raw = raw.partition("\\")
        decoded += literal
        if not raw.startswith("u"):
            decoded += " " if raw[:1] in list("btnfr") else raw[:1]
            raw = raw[1:]
            continue
        hex_code, raw = raw[1:5], raw[5:]
        if len(hex_code) == 4:
            if not set(hex_code) <= set(hexdigits):
                return None
            decoded += chr(int(hex_code, 16))
    return replace_non_letters(decoded + raw, deleting='"').strip().replace(" ", "_")


def get_entity_codepoint(name: str) -> int | None:
    for prefix, valid_digits, base in (("#x", hexdigits, 16), ("#", digits, 10)):
        number = name.removeprefix(prefix)
        if name.startswith(prefix) and number and set(number) <= set(valid_digits):
            return int(number, base) if int(number, base) <= 0xFFFF else None
    return name2codepoint.get(name)


def reference_clean_text(text: str) -> str:
    decoded, *segments = text.lower().split("&")
    for segment in segments:
        name, semicolon, rest = segment.partition(";")
        codepoint = get_entity_codepoint(name) if semicolon else None
        decoded += f"&{segment}" if codepoint is None else chr(codepoint) + rest
    return replace_non_letters(decoded, deleting="'")


def reference_attributes(line: str) -> list[dict[str, str]]:
    attrs, start = [], 0
    while (
        0
        <= (opening := line.find('="', start))
        < (closing := line.find('"', opening + 2))
    ):
        delimiter_pos = max(line.rfind(c, start, opening) for c in whitespace + '="')
        if (
            delimiter_pos < 0
            or line[delimiter_pos] not in whitespace
            or delimiter_pos + 1 == opening
        ):
            start = opening + 2
            continue
        if closing > opening + 2 or line[closing + 1 :].rstrip(whitespace) not in (
            "/>",
            " />",
        ):
            attrs.append(
                {
                    "name": line[delimiter_pos + 1 : opening],
                    "value": line[opening + 2 : closing],
                }
            )
        start = closing + 1
    return attrs


@few_large_examples
@given(
    text_sets(*'\\\\\\utnZ" é🙂', "\\u", "0047", "0022", "00g9", "\\ud83c", "\\uDF33")
)
def test_normalise_location_matches_reference(spark, texts):
    normalised = make_lines_df(spark, texts).select(
        "line", normalise_location(col("line"))
    )
    assert dict(collect_sorted_rows(normalised)) == {
        text: reference_location(text) for text in texts
    }


@few_large_examples
@given(
    text_sets(
        *"&&;;#X' Σ🙂", "&#", "amp;", "LT", "apos;", "39;", "65", "0", "535;", "d83c;"
    )
)
def test_clean_post_text_matches_reference(spark, texts):
    cleaned = make_lines_df(spark, texts).select("line", clean_post_text("line"))
    assert dict(collect_sorted_rows(cleaned)) == {
        text: reference_clean_text(text) for text in texts
    }


@few_large_examples
@given(text_sets(*' \t\x0b\xa0=""a', '="', ' Id="', ' b=""', "/>", " />"))
def test_attribute_parsing_matches_reference(spark, texts):
    parsed = with_attributes(make_lines_df(spark, texts)).select(
        "line", reverse("attributes")
    )
    assert dict(collect_sorted_rows(parsed)) == {
        text: reference_attributes(text) for text in texts
    }


@few_large_examples
@given(text_sets(*"aZ''9_[`@{ é\u212aİ"))
def test_words_and_word_counts_match_reference(spark, texts):
    def expected_row(text: str) -> tuple:
        alpha_runs = extract_matching_runs(
            text.replace("'", ""), ascii_letters.__contains__
        )
        alnum_runs = extract_matching_runs(
            text.replace("'", ""), lambda c: c in digits or "A" <= c <= "z"
        )
        return (
            text,
            [run.lower() for run in alpha_runs],
            len(alpha_runs),
            len(alnum_runs),
        )

    columns = [func("line") for func in (words, word_count, alnum_word_count)]
    actual = make_lines_df(spark, texts).select("line", *columns)
    assert collect_sorted_rows(actual) == sorted(map(expected_row, texts))


@few_large_examples
@given(text_sets(*"aaAb.\\ \t\r\f\x0b\xa0🙂"))
def test_term_counts_match_reference(spark, texts):
    literals = ["", "a", "aa", "aba", "A", ".", "\\", "a b", "\x0b", "🙂a"]
    terms = [
        (literal, case_sensitive)
        for literal in literals
        for case_sensitive in (True, False)
    ]
    expected = []
    for text in texts:
        for term, case_sensitive in terms:
            tokens = extract_matching_runs(
                text if case_sensitive else text.lower(),
                lambda c: c not in TOKEN_DELIMITERS,
            )
            if n_tokens := sum(term in token for token in tokens):
                expected.append((text, term, case_sensitive, n_tokens))
    lines = make_lines_df(spark, texts).selectExpr("line AS name", "line")
    terms = make_df(spark, terms, SCHEMAS["search_terms"])
    assert collect_sorted_rows(match_terms(lines, "line", terms)) == sorted(expected)
    with session_settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(match_terms(lines, "line", terms)) == sorted(
            expected
        )
