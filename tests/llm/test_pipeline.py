"""Tests for each corpus pipeline stage. The toxic text and the password are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chatterlens.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_words,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_data_folder(data_dir, texts, labels) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    pq.write_table(make_arrow_table(rows, SCHEMA), data_dir / "documents.parquet")
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


def test_removes_injected_defects_and_keeps_clean_and_edge_case_documents(
    spark, tmp_path, scratch, plain_ids
):
    rng = Random(1)
    clean = {n: generate_sentences(rng, 4, "\n") for n in range(100, 200)}
    toxic = {
        n: f"{generate_sentences(rng, 3)} Nitwit {generate_sentences(rng, 1)}"
        for n in range(200, 230)
    }
    words = generate_words(rng, 90)
    injected = {
        300: clean[100],
        301: f"{clean[101].splitlines()[0]}\nA line of its own.",
        302: " ".join(words),
        303: "\n".join(" ".join(words[i : i + 30]) for i in (0, 30, 60)),
        304: "Log in with password=hunter2hunter2 today.",
    }
    labels = [(n, 1, int(n in toxic)) for n in range(100, 225)]
    data_dir = write_data_folder(
        tmp_path, [*EDGE_CASE_ROWS, *(clean | toxic | injected).items()], labels
    )

    docs_df = input_df = with_conflicting_columns(
        queries.read_documents(spark, data_dir)
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [set(toxic), {300}, {303, None}, set()], strict=True
    ):
        previous_df, docs_df = docs_df, scratch.save(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in previous_df.collect()} - {
            r.doc_id for r in docs_df.collect()
        } == dropped_ids

    rows = {row.doc_id: row for row in docs_df.collect()}
    assert all(row[5:] == ("mine",) * (len(row) - 5) for row in rows.values())
    assert all(
        rows[n].text == text
        for n, text in (*clean.items(), (9, EDGE_CASE_TEXTS[9]), (0, None))
    )
    assert (rows[301].text, rows[301].n_chars) == ("A line of its own.", 18)
    assert rows[304].text == "Log in with password=[SECRET] today."
    lengths = dict(
        collect_sorted_rows(
            pack(spark, docs_df, data_dir).groupBy("doc_id").sum("length")
        )
    )
    assert lengths == {doc_id: len(plain_ids(row.text)) for doc_id, row in rows.items()}


def test_pipeline_packs_most_sample_documents(spark, samples):
    packed_df = corpus_pipeline.run(spark, str(samples / "sf0.001"))
    assert 140 < packed_df.select("doc_id").distinct().count() < 190


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secret_spans,
        queries.quality_scores,
        queries.token_file_index,
        queries.piece_round_trip,
        queries.quality_verdicts,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_data_folder(tmp_path, [], []))) == []
