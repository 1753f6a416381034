"""Tests that reading text files preserves file names and line order."""

from __future__ import annotations

import gzip

import pytest

from chatterlens.plans.ingest.text_folders import export_text_files, scan_text_folder
from chatterlens.sources.tables import read_lines
from chatterlens.sources.text_files import number_lines, read_text_files
from tests.support import make_df, make_lines_df, collect_sorted_rows, settings


@pytest.mark.parametrize("split_bytes", ["97", "1000000"])
def test_line_order_is_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        "a b+.txt": [f"é{n}" * (n % 7) for n in range(150)],
        "b.txt": ["x" * 300, "", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = read_text_files(spark, str(tmp_path))
        assert collect_sorted_rows(number_lines(lines)) == expected
        assert [row.line for row in lines.orderBy("line_id").collect()] == [
            e[2] for e in expected
        ]


def test_reads_multiple_paths_and_compressed_files(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "a.txt").write_bytes(b"one\rtwo\xff\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"three\n"))
    lines = read_lines(spark, [str(tmp_path / "b.txt.gz"), str(tmp_path / "folder")])
    assert [row.line for row in lines.orderBy("line_id").collect()] == [
        "one",
        "two\ufffd",
        "three",
    ]


def test_mixed_parquet_and_text_inputs_are_rejected(spark):
    with pytest.raises(ValueError, match="either line tables or text files"):
        read_lines(spark, ["lines.parquet", "lines.txt"])


def test_export_writes_one_file_per_name_and_rejects_existing_output(spark, tmp_path):
    lines = make_lines_df(spark, ["b", None, "", "a"]).repartition(3)
    output_dir = tmp_path / "files"
    export_text_files(lines, str(output_dir))
    assert [file.read_text() for file in output_dir.rglob("part-*.txt")] == ["b\n\na\n"]
    with pytest.raises(FileExistsError):
        export_text_files(lines, str(output_dir))


def test_round_trip_preserves_arbitrary_file_names(spark, tmp_path):
    names = [
        "b.txt._COPYING_",
        "a long name " * 30,
        "_hidden",
        ".x",
        "a/b",
        "*.gz",
        "",
        "é%41",
    ]
    rows = [(n, name, f"line {n}") for n, name in enumerate(names)]
    lines = make_df(spark, rows, "line_id bigint, file_name string, line string")
    export_text_files(lines, f"{tmp_path}/export")
    expected = sorted((name, 1, line) for _, name, line in rows)
    assert (
        collect_sorted_rows(scan_text_folder(spark, f"{tmp_path}/export")) == expected
    )
