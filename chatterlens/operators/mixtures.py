"""A mixture-of-unigrams topic model, fitted by expectation maximisation (Nigam et al., 2000).

The model assumes one topic per document, which suits short texts. Documents are hash-partitioned
into blocks once, and word-topic counts are stored in a distributed table from which each block reads
only the words it uses. The vocabulary is never collected, so its size is not limited.

Each block is scored using only the other blocks' counts (Shinozaki and Ostendorf, 2008), so a rare
word cannot lock a document into its initial topic.

Blocks are grouped into bundles, and each block's counts are co-located with its bundle. An iteration
therefore shuffles one partial sum per word and bundle, regardless of how many blocks use the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    explode,
    expr,
    lit,
    log,
    pmod,
    rand,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from chatterlens.functions.values import collection_literal, total
from chatterlens.operators.batches import share
from chatterlens.operators.joins import with_group_aggregates
from chatterlens.storage.scratch import BucketSpec, Scratch, joined_within_buckets

MIN_BLOCKS, WORDS_PER_BLOCK = 8, 1_000_000
MAX_BLOCKS_PER_BUNDLE = 16

_SMOOTHING = 0.1
_KEY = ["bundle", "word", "block"]


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture model, backed by tables in the scratch directory used for fitting.

    ``words`` holds each ``word`` and its expected ``counts`` per topic, and ``sizes`` holds the topic
    totals. ``documents`` has topic probabilities in ``weights`` instead of a ``words`` column.
    """

    words: DataFrame
    documents: DataFrame
    sizes: list[float]
    converged: bool


def fit_mixture(
    documents: DataFrame,
    n_topics: int,
    seed: int,
    scratch: Scratch,
    stop_words: DataFrame | None = None,
    merge_threshold: float | None = None,
    max_passes: int = 40,
    tolerance: float = 0.005,
) -> Mixture:
    """Fit a randomly initialised mixture model to documents with a ``words`` array column.

    The fit converges when the per-word log-likelihood changes by less than ``tolerance``. Topics with
    a correlation of at least ``merge_threshold`` are then merged and fitting resumes, so ``n_topics``
    can be an overestimate. Documents containing only ``stop_words`` get the overall topic
    proportions. The result does not depend on the order or partitioning of ``documents``.
    """
    n_occurrences = documents.agg(total(F.size("words"))).first()[0]
    n_blocks = max(MIN_BLOCKS, math.ceil(n_occurrences / WORDS_PER_BLOCK))
    bundle_ids = _choose_bundle_ids(documents.sparkSession, n_blocks)
    buckets = BucketSpec(len(bundle_ids), "bundle")
    blocks = documents.withColumn(
        "block", pmod(xxhash64(*documents.columns), lit(n_blocks))
    )
    blocks = blocks.withColumn(
        "bundle",
        collection_literal(bundle_ids, "array<long>")[col("block") % buckets.n],
    )
    blocks = blocks.repartition(*buckets).sortWithinPartitions("bundle").persist()
    try:
        with joined_within_buckets(documents.sparkSession):
            counts = _ExpectedCounts.at_random(
                blocks, buckets, stop_words, n_topics, seed, scratch
            )
            likelihood, converged = -math.inf, not counts.n_words
            for _ in range(max_passes):
                if converged:
                    break
                counts, new_likelihood = counts.improved(blocks, scratch)
                converged, likelihood = (
                    abs(new_likelihood - likelihood) < tolerance,
                    new_likelihood,
                )
                if converged and merge_threshold is not None:
                    prev_n_topics, counts = len(counts.sizes), counts.merged(
                        merge_threshold
                    )
                    converged = len(counts.sizes) == prev_n_topics
            document_weights = scratch.save(counts.weights_of(blocks))
        return Mixture(counts.by_word(), document_weights, counts.sizes, converged)
    finally:
        blocks.unpersist()


def dominant_topic(weights: Column) -> Column:
    """Return the zero-based index of the topic with the highest weight."""
    return (array_position(weights, array_max(weights)) - 1).cast("int")


@dataclass(frozen=True)
class _ExpectedCounts:
    """Expected topic ``counts`` per ``word`` and ``block``, with per-topic totals."""

    rows: DataFrame
    sizes: list[float]
    n_words: int
    buckets: BucketSpec

    @classmethod
    def at_random(
        cls,
        blocks: DataFrame,
        buckets: BucketSpec,
        stop_words: DataFrame | None,
        n_topics: int,
        seed: int,
        scratch: Scratch,
    ) -> _ExpectedCounts:
        def sample_exponential(topic: Column) -> Column:
            hash_value = pmod(xxhash64("word", topic, lit(seed)), lit(2**30))
            return -log((hash_value + 1) / 2**30)

        vocab = blocks.select(
            "bundle", "block", explode("words").alias("word")
        ).distinct()
        vocab = (
            vocab if stop_words is None else vocab.join(stop_words, "word", "left_anti")
        )
        counts = transform(sequence(lit(1), lit(n_topics)), sample_exponential).cast(
            "array<float>"
        )
        counts_df = vocab.repartition(*buckets).select(
            "bundle", "block", "word", counts.alias("counts")
        )
        counts_df, metrics = scratch.save_measured(
            counts_df, buckets, sizes=_sum_topic_counts(n_topics)
        )
        return cls(
            counts_df,
            list(metrics["sizes"]),
            counts_df.select("word").distinct().count(),
            buckets,
        )

    def by_word(self) -> DataFrame:
        return self.rows.groupBy("word").agg(
            _sum_topic_counts(len(self.sizes)).alias("counts")
        )

    def improved(
        self, blocks: DataFrame, scratch: Scratch
    ) -> tuple[_ExpectedCounts, float]:
        """Run one EM iteration and return the updated counts and the per-word log-likelihood.

        A uniform topic prior prevents topics from collapsing before they have specialised.
        """
        shared_params = share(blocks.sparkSession, (np.array(self.sizes), self.n_words))

        def count_block(documents: pa.Table, words: pa.Table) -> pa.Table:
            block = _Block(documents, words, *shared_params.value)
            posteriors, likelihood = block.posterior(np.ones(len(block.fits)))
            counts = [
                np.bincount(block.words, probs[block.owners], len(words))
                for probs in posteriors
            ]
            likelihood_per_row = np.full(len(words), likelihood / max(len(words), 1))
            columns = [
                *words.select(_KEY).columns,
                _to_topic_lists(np.float32(counts)),
                likelihood_per_row,
            ]
            return pa.table(columns, [*_KEY, "counts", "fit"])

        def count_bundle(documents: pa.Table, words: pa.Table) -> pa.Table:
            return pa.concat_tables(
                starmap(count_block, _split_bundle(documents, words))
            )

        schema = self.rows.select(*_KEY, "counts", rand().alias("fit")).schema
        counts_df, metrics = scratch.save_measured(
            self._with_blocks(blocks).applyInArrow(count_bundle, schema.toNullable()),
            self.buckets,
            sizes=_sum_topic_counts(len(self.sizes)),
            fit=total("fit"),
        )
        scratch.release(self.rows)
        sizes = list(metrics["sizes"])
        return _ExpectedCounts(counts_df, sizes, self.n_words, self.buckets), metrics[
            "fit"
        ] / sum(sizes)

    def weights_of(self, blocks: DataFrame) -> DataFrame:
        shared_params = share(blocks.sparkSession, (np.array(self.sizes), self.n_words))

        def infer_block(documents: pa.Table, words: pa.Table) -> pa.Table:
            sizes, n_words = shared_params.value
            posteriors, _ = _Block(documents, words, sizes, n_words).posterior(
                sizes + _SMOOTHING
            )
            return documents.drop(drop_cols).append_column(
                "weights", _to_topic_lists(posteriors)
            )

        def infer_bundle(documents: pa.Table, words: pa.Table) -> pa.Table:
            return pa.concat_tables(
                starmap(infer_block, _split_bundle(documents, words))
            )

        drop_cols = ["words", "block", "bundle"]
        weights = lit(None).cast("array<double>")
        schema = blocks.drop(*drop_cols).withColumn("weights", weights).schema
        return self._with_blocks(blocks).applyInArrow(infer_bundle, schema)

    def merged(self, min_correlation: float) -> _ExpectedCounts:
        """Merge topics into larger ones with correlated residuals from the overall word frequencies."""
        word_total = aggregate("counts", lit(0.0), lambda acc, x: acc + x)
        proportions = collection_literal(
            [size / sum(self.sizes) for size in self.sizes], "array<double>"
        )
        n = col("overall")
        residuals = zip_with(
            "counts", proportions, lambda count, p: (count - n * p) / sqrt(n + 1)
        )
        vectors = (
            self.by_word()
            .withColumn("overall", word_total)
            .select(array_to_vector(residuals))
        )
        corr_matrix = (
            Correlation.corr(vectors.toDF("excess"), "excess").first()[0].toArray()
        )
        groups: list[list[int]] = []
        for topic in np.argsort(self.sizes)[::-1].tolist():
            similarities = [
                np.nan_to_num(corr_matrix[topic, group], nan=1).max()
                for group in groups
            ]
            if max(similarities, default=-1) >= min_correlation:
                groups[np.argmax(similarities)].append(topic)
            else:
                groups.append([topic])
        merged_counts = array(
            *(sum(col("counts")[topic] for topic in group) for group in groups)
        )
        sizes = [sum(self.sizes[topic] for topic in group) for group in groups]
        counts_df = self.rows.withColumn("counts", merged_counts.cast("array<float>"))
        return _ExpectedCounts(counts_df, sizes, self.n_words, self.buckets)

    def _with_blocks(self, blocks: DataFrame) -> PandasCogroupedOps:
        """Cogroup documents and counts by bundle, with ``overall`` on each word's first row per bundle."""
        topic_sums = _sum_topic_counts(len(self.sizes))
        first_block = F.min("block").alias("block")
        bundle_counts = self.rows.groupBy("bundle", "word").agg(
            topic_sums.alias("counts"), first_block
        )
        totals = with_group_aggregates(
            bundle_counts, ["word"], ["bundle"], overall=topic_sums
        ).drop("counts")
        words = self.rows.join(
            totals.repartition(*self.buckets).hint("merge"), _KEY, "left"
        )
        return blocks.groupBy("bundle").cogroup(words.groupBy("bundle"))


def _choose_bundle_ids(spark: SparkSession, n_blocks: int) -> list[int]:
    """Return bundle IDs that each hash to a different bucket."""
    n_cores = spark.sparkContext.defaultParallelism
    n_bundles = min(
        n_cores * math.ceil(n_blocks / (n_cores * MAX_BLOCKS_PER_BUNDLE)), n_blocks
    )
    by_bucket = spark.range(32 * n_bundles).groupBy(pmod(F.hash("id"), lit(n_bundles)))
    return sorted(bundle_id for _, bundle_id in by_bucket.agg(F.min("id")).collect())


def _split_bundle(
    documents: pa.Table, words: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each block's documents and words, with per-block ``counts`` and ``overall`` totals."""
    totals = words.select(["word", "overall"]).drop_null().combine_chunks()
    for block in pc.unique(documents["block"]):
        block_mask = pc.and_(pc.equal(words["block"], block), words["word"].is_valid())
        block_words = words.drop("overall").filter(block_mask)
        global_counts = totals["overall"].take(
            pc.index_in(block_words["word"], totals["word"])
        )
        block_documents = documents.filter(pc.equal(documents["block"], block))
        yield block_documents, block_words.append_column("overall", global_counts)


class _Block:
    """A block of documents, where token ``i`` is word ``words[i]`` in document ``owners[i]``.

    ``fits[topic, document]`` is the document's log-likelihood given the other blocks' counts.
    """

    def __init__(
        self, documents: pa.Table, words: pa.Table, sizes: np.ndarray, n_words: int
    ):
        word_lists = documents["words"].combine_chunks()
        word_indices = pc.index_in(word_lists.flatten(), words["word"].combine_chunks())
        self.words = word_indices.drop_null().to_numpy()
        self.owners = (
            pc.list_parent_indices(word_lists)
            .filter(word_indices.is_valid())
            .to_numpy()
        )
        block_counts, global_counts = (
            pc.list_flatten(words[name])
            .to_numpy()
            .astype(float)
            .reshape(-1, len(sizes))
            for name in ("counts", "overall")
        )
        other_sizes = (sizes - block_counts.sum(axis=0)).clip(min=0) + _SMOOTHING * max(
            n_words, 1
        )
        log_probs = np.log(
            ((global_counts - block_counts).clip(min=0) + _SMOOTHING) / other_sizes
        )
        log_likelihoods = [
            np.bincount(self.owners, log_p[self.words], len(word_lists))
            for log_p in log_probs.T
        ]
        self.fits = np.array(log_likelihoods)

    def posterior(self, prior: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the posteriors, indexed by ``[topic, document]``, and the total log-likelihood."""
        log_joint = self.fits + np.log(prior / prior.sum())[:, np.newaxis]
        log_evidence = np.logaddexp.reduce(log_joint, axis=0)
        return np.exp(log_joint - log_evidence), log_evidence.sum()


def _to_topic_lists(topic_matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix column to an Arrow list with one value per topic."""
    offsets = np.arange(topic_matrix.shape[1] + 1) * len(topic_matrix)
    return pa.ListArray.from_arrays(offsets, topic_matrix.T.ravel())


def _sum_topic_counts(n_topics: int) -> Column:
    return expr(
        f"array({', '.join(f'nvl(sum(counts[{k}]), 0d)' for k in range(n_topics))})"
    )
