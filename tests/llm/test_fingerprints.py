"""Tests that Merkle root hashes distinguish texts and that tree diffs locate edits."""

from __future__ import annotations

from collections import Counter
from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chatterlens.llm.fingerprints import (
    compare_trees,
    compare_versions,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.corpus import LONG_TEXT, make_edge_case_documents, generate_sentences
from tests.support import make_df, collect_sorted_rows

TEXT_STRATEGY = st.text("ab. \n🙂", max_size=12)


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_root_hashes_match_iff_texts_are_equal(old, new):
    assert (build_merkle_tree(old).digest == build_merkle_tree(new).digest) == (
        old == new
    )


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_characters_outside_edit_spans_are_common_to_both_texts(old, new):
    def count_unchanged_chars(text, spans):
        return Counter(text) - Counter("".join(text[start:end] for start, end in spans))

    comparison = compare_trees(build_merkle_tree(old), build_merkle_tree(new))
    common_chars = count_unchanged_chars(old, comparison.removed)
    assert common_chars == count_unchanged_chars(new, comparison.added)
    assert round(comparison.likeness * len(old + new)) == 2 * common_chars.total()


def test_inserted_paragraph_changes_only_its_own_section():
    paragraphs = generate_sentences(Random(1), 200, "\n").splitlines(keepends=True)
    head = "".join(paragraphs[:70])
    tail = "".join(paragraphs[70:])
    old = build_merkle_tree(head + tail)
    new = build_merkle_tree(f"{head}New.\n{tail}")
    section_digests = [
        {section.digest for section in tree.children} for tree in (old, new)
    ]
    assert (
        len(section_digests[0]) > 10
        and len(section_digests[0] - section_digests[1]) <= 1
    )
    assert compare_trees(old, new)[2:] == ([], [(len(head), len(head) + 5)])


def test_compares_versions_at_sentence_level(spark):
    rows = [
        (1, "Öne. Two. Three.", "Öne. Ten. Three."),
        (2, None, ""),
        (3, "a", None),
        (4, f"{LONG_TEXT} End", f"{LONG_TEXT} Fin"),
    ]
    comparisons = compare_versions(
        make_df(spark, rows, "id int, text string, new string"), ["new"]
    )
    results = {row.id: row.versus_new for row in comparisons.collect()}
    assert results[1][1:] == (11 / 16, [(5, 10)], [(5, 10)])
    assert results[2][1:] == (1, [], [])
    assert results[3][1:] == (0, [(0, 1)], [])
    assert results[4].removed == [(len(LONG_TEXT) + 1, len(LONG_TEXT) + 4)]


def test_node_spans_reconstruct_text_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    for row in with_fingerprints(docs).collect():
        text = row.text or ""
        assert (
            row.fingerprint == build_merkle_tree(text).digest.hex()
            and row.score == "mine"
        )
        paragraphs = [
            paragraph for section in row.sections for paragraph in section.paragraphs
        ]
        for nodes in (row.sections, paragraphs):
            assert "".join(text[node.start : node.end] for node in nodes) == text
    self_comparisons = compare_versions(docs.withColumn("copy", col("text")), ["copy"])
    assert set(
        collect_sorted_rows(self_comparisons.select("versus_copy.likeness"))
    ) == {(1,)}
    assert collect_sorted_rows(with_fingerprints(docs.limit(0))) == []
