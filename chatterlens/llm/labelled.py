"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from chatterlens.operators.batches import to_valid_utf8


@dataclass(frozen=True)
class HeldOutFold:
    """A holdout fold of the documents where ``crc32(str(doc_id)) % n_folds == fold``."""

    fold: int
    n_folds: int

    def holds(self) -> Column:
        """Check whether a row's ``doc_id`` is in this fold; false for a null ID."""
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.fold
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows outside this fold."""
        return labels.filter(~self.holds()).select(
            "doc_id", col(label_col).alias("label")
        )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` rows of ``doc_id``, ``label`` (0 or 1) and the full ``text``.

    Sampling is deterministic because it orders by a hash of the ID. Null IDs, labels other than
    0 and 1, and labels with no matching document are ignored. Duplicate IDs in either table are
    deduplicated, keeping the maximum label and the lexicographically smallest text.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.min(to_valid_utf8()).alias("text")
    )
