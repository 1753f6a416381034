"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns, so
extra columns pass through. If present, ``n_chars`` is recomputed when the text changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from chatterlens.llm.line_dedup import remove_repeated_lines
from chatterlens.llm.near_duplicates import drop_near_duplicates
from chatterlens.llm.queries import (
    train_toxicity_model,
    piece_placements,
    read_documents,
)
from chatterlens.llm.secret_scan import redact_secrets
from chatterlens.llm.text_columns import has_words
from chatterlens.llm.toxicity import drop_toxic
from chatterlens.storage.scratch import Scratch


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Documents with null or empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Documents whose text was already null or had no words are kept, as are rows with a null id.
    """
    passthrough = struct(docs.drop("text")["*"]).alias("others")
    cleaned = remove_repeated_lines(docs.select("doc_id", "text", passthrough))
    filtered = cleaned.filter((col("n_removed") == 0) | has_words(col("text")))
    return _recompute_n_chars(
        filtered.select("others.*", "text").to(docs.schema.toNullable())
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the first.

    Documents with null text or no words are kept. Duplicate ids are reduced to one row, and rows
    with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder without dropping any rows."""
    return _recompute_n_chars(redact_secrets(docs))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each document chunk a position in a packed sequence.

    Null or empty text is encoded as a single end-of-text token.
    """
    return piece_placements(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each intermediate result."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs, previous_docs = scratch.save(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        return packing_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
