"""Tests that line deduplication removes exactly the near-duplicates of earlier lines."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import pyarrow.parquet as pq
import pytest

from chatterlens.llm.line_dedup import remove_repeated_lines
from chatterlens.llm.queries import texts_without_repeated_lines
from chatterlens.storage.scratch import Scratch
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    mutate_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def expected_rows(texts: list[str], similarity: str = "0.8") -> list[tuple]:
    numerator, denominator = Fraction(similarity).as_integer_ratio()
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = frozenset(re.findall(r"[^ \t-\r]+", line.lower()))
            if not words or all(
                denominator * len(words & other) < numerator * len(words | other)
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(words)
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("similarity", ["0.8", "0.55"])
def test_matches_brute_force_on_dense_clusters_and_small_vocabularies(
    spark, similarity
):
    rng = Random(1)
    short_line = generate_words(rng, 30)
    long_line = generate_words(rng, 600)
    lines = [
        *(mutate_words(rng, short_line, rng.randrange(1, 6)) for _ in range(300)),
        *(mutate_words(rng, long_line, rng.randrange(25, 70)) for _ in range(60)),
        *(rng.choices("abcdefghijkLl", k=rng.randrange(14)) for _ in range(600)),
    ]
    lines = [" ".join(words) for words in rng.sample(lines, len(lines))]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    cleaned = remove_repeated_lines(documents(spark, texts), float(similarity))
    assert collect_sorted_rows(cleaned) == expected_rows(texts, similarity)


def test_query_deduplicates_sample_documents_without_python_udfs(
    spark, samples, monkeypatch
):
    plans, original_save = [], Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_save(scratch, df),
    )
    cleaned = texts_without_repeated_lines(spark, str(samples / "sf0.001"))
    texts = pq.read_table(samples / "sf0.001/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    assert collect_sorted_rows(cleaned) == expected_rows(texts.to_pylist())
    all_plans = "".join([*plans, get_physical_plan(cleaned)])
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", all_plans)
    assert (
        "AS commonness" not in all_plans
    ), "the word counts must not be copied into each row"


@pytest.mark.usefixtures("as_if_large")
def test_prefix_self_join_reuses_shuffle_exchange(spark, monkeypatch):
    plans, original_save = [], Scratch.save

    def capture_executed_plan(scratch, df):
        if "posexplode(prefix" in get_physical_plan(df):
            df.collect()
            plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", capture_executed_plan)
    remove_repeated_lines(documents(spark, ["a b c d e", "a b c d e f"]))
    assert len(plans) == 1 and "ReusedExchange" in plans[0]


def test_postings_for_shared_word_are_bucketed_by_line_size(spark, monkeypatch):
    sizes_by_word = defaultdict(set)
    original_save = Scratch.save

    def capture_postings(scratch, df):
        saved_df = original_save(scratch, df)
        if "posexplode(prefix" in get_physical_plan(df):
            for posting in saved_df.collect():
                sizes_by_word[posting["word"]].add(posting["size"])
        return saved_df

    monkeypatch.setattr(Scratch, "save", capture_postings)
    texts = [
        " ".join(["rare", *50 * [f"w{i}" for i in range(size)]])
        for size in (9, 10, 99, 100)
    ]
    assert collect_sorted_rows(
        remove_repeated_lines(documents(spark, texts))
    ) == expected_rows(texts)
    assert {tuple(sorted(sizes)) for sizes in sizes_by_word.values()} == {
        (10, 11),
        (100, 101),
    }


def test_sets_and_bitmaps_are_built_outside_interpreted_lambdas(spark, monkeypatch):
    plans, original_save = [], Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_save(scratch, df),
    )
    remove_repeated_lines(documents(spark, ["a b c d e"]))
    (plan,) = (plan for plan in plans if "AS digest" in plan)
    assert "array_distinct" in plan
    assert not re.search(
        r"(transform\(|Generate .*)array_distinct|aggregate\(keys", plan
    )


@pytest.mark.parametrize("similarity", ["0.8", "0.2"])
def test_detects_pairs_at_similarity_threshold_across_line_lengths(spark, similarity):
    texts = []
    for size in [*range(1, 170), 255, 256, 257, 319, 320, 512]:
        min_overlap = ceil(size * Fraction(similarity))
        for lengths in (
            (size, min_overlap),
            (min_overlap, size),
            (size, min_overlap - 1),
        ):
            words = [f"p{len(texts)}w{i}" for i in range(size)]
            texts.append(
                "\n".join(" " + " \t".join(words[:length]) for length in lengths)
            )
    cleaned = remove_repeated_lines(documents(spark, texts), float(similarity))
    expected = [
        (doc_id, *expected_rows([text], similarity)[0][1:])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(cleaned) == expected


def test_handles_edge_case_rows(spark):
    duplicates = [(20, "ONE\n\nfresh\n"), (21, f"{LONG_TEXT} and more"), (None, "one")]
    docs = with_conflicting_columns(
        make_df(spark, [*EDGE_CASE_ROWS, *duplicates], DOCUMENTS_SCHEMA)
    )
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    cleaned_duplicates = [(20, "\nfresh\n", 1), (21, "", 1), (None, "one", 0)]
    expected = make_df(
        spark,
        [(*row, 0) for row in EDGE_CASE_ROWS] + cleaned_duplicates,
        f"{DOCUMENTS_SCHEMA}, n bigint",
    )
    assert collect_sorted_rows(
        cleaned.select("doc_id", "text", "n_removed")
    ) == collect_sorted_rows(expected)
    assert set(collect_sorted_rows(cleaned.select("found", "lines", "kept"))) == {
        ("mine",) * 3
    }


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        remove_repeated_lines(documents(spark, []), 0)
