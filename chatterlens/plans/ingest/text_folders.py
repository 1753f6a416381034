"""Export a line table to a folder of text files, and read it back.

File systems reject some names, and Spark treats others as hidden files, globs or compressed files.
Each file is therefore written to a partition directory with a short hashed name, and a lookup table
maps that back to the original name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, md5, substring_index

from chatterlens.operators.joins import lookup_join
from chatterlens.sources.tables import read_table
from chatterlens.sources.text_files import number_lines, read_text_files
from chatterlens.storage.files import SharedPath
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.tables import write_table

FILES, NAMES = "files", "names"
NAMES_SCHEMA = "file string, file_name string"


def export_text_files(lines: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per ``file_name``, containing its non-null lines in ``line_id`` order.

    ``folder`` must not exist. Files are written in parallel, but each by a single task, which
    streams its lines through a sort that can spill to disk.
    """
    SharedPath(lines.sparkSession, folder).require_absent()
    file_key = concat(lit("x"), md5("file_name")).alias("file")
    non_null_lines = lines.dropna(subset=["line"])
    partitioned = non_null_lines.select(file_key, "line_id", "line").repartition("file")
    ordered = partitioned.sortWithinPartitions("file", "line_id").drop("line_id")
    ordered.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
        f"{folder}/{FILES}"
    )
    name_lookup = (
        non_null_lines.select("file_name").distinct().select(file_key, "file_name")
    )
    write_table(name_lookup, f"{folder}/{NAMES}", NAMES_SCHEMA)


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`export_text_files` output as ``file_name``, ``line_number`` and ``line``."""
    numbered_lines = number_lines(
        read_text_files(spark, f"{folder}/{FILES}"), by="file_path"
    )
    file_key = substring_index(substring_index("file_path", "/file=", -1), "/", 1)
    name_lookup = spark.read.schema(NAMES_SCHEMA).parquet(f"{folder}/{NAMES}")
    joined = lookup_join(
        numbered_lines.withColumn("file", file_key),
        name_lookup,
        ["file"],
        ["line_number"],
    )
    return joined.select("file_name", "line_number", "line")


def text_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the free text to files and read them back as numbered lines."""
    folder = new_scratch_path(spark, "text_files")
    export_text_files(read_table(spark, data_dir, "text_lines"), folder)
    return scan_text_folder(spark, folder)
