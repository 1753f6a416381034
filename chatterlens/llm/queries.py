"""Queries that run each operator on the full ``documents`` table of a data directory.

Results are kept compact: large outputs such as token ids are reduced to counts and checksums, which
can be compared across runs or systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from chatterlens.llm.labelled import HeldOutFold
from chatterlens.llm.line_dedup import remove_repeated_lines
from chatterlens.llm.near_duplicates import NearDuplicateRule, near_duplicate_groups
from chatterlens.llm.packing import split_into_pieces, pack_pieces
from chatterlens.llm.pieces import decode_pieces, encode_pieces
from chatterlens.llm.quality_classifier import fit_quality_model, score_quality
from chatterlens.llm.quality_rules import apply_quality_rules
from chatterlens.llm.secret_scan import KNOWN_SECRET_PATTERNS, NOVEL, with_secrets
from chatterlens.llm.token_files import write_token_files
from chatterlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from chatterlens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from chatterlens.sources.tables import table_path
from chatterlens.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_TEST_FOLD = HeldOutFold(0, n_folds=5)
TOXICITY_TEST_FOLD = HeldOutFold(2, n_folds=4)
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's full matches as ``kind:start:end``, by start and kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        kind_rank = array_position(lit([*KNOWN_SECRET_PATTERNS, NOVEL]), kind)
        return struct(
            start, kind_rank, concat_ws(":", kind, start, secret["end"]).alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    def count_matches(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, KNOWN_SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_matches(NOVEL),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles overlap by 80% or more."""
    rule = NearDuplicateRule(shingle_words=4)
    return near_duplicate_groups(read_documents(spark, data_dir), rule)


def piece_placements(documents: DataFrame) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    pieces = split_into_pieces(
        documents, DocumentEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return piece_placements(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    labels = QUALITY_TEST_FOLD.training_labels(_read_labels(spark, data_dir), "quality")
    scored = score_quality(documents, fit_quality_model(documents, labels))
    return _build_predictions(scored, QUALITY_TEST_FOLD, QUALITY_THRESHOLD)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files and return a per-document index of their contents."""
    encoder = DocumentEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    path = new_scratch_path(spark, "tokens")
    stored = write_token_files(
        read_documents(spark, data_dir), path, encoder
    ).documents()
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it again."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(read_documents(spark, data_dir), model_path)
    span_length = zeroifnull(try_element_at("ends", lit(-1)) - get("starts", 0))
    with_span_length = encoded.select(
        "doc_id", "ids", span_length.cast("bigint").alias("n_bytes_spanned")
    )
    return decode_pieces(with_span_length, model_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes_spanned",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    results = apply_quality_rules(read_documents(spark, data_dir), host="source")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on 75% of the labels in a data directory."""
    labels = TOXICITY_TEST_FOLD.training_labels(_read_labels(spark, data_dir), "toxic")
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _build_predictions(scored, TOXICITY_TEST_FOLD, THRESHOLD)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def _build_predictions(
    scored: DataFrame, test_fold: HeldOutFold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", test_fold.holds().alias("held_out"), "score", predicted
    )
