"""Words related to a search term by distributional similarity.

Each word is represented by a vector of its positive pointwise mutual information (PPMI) with its
context words (Levy, Goldberg and Dagan, 2015). A term's vector is built from the contexts of the
tokens it matches. Vectors are compared by cosine similarity. They are stored as sparse tables, so
unlike an embedding they need not fit on one machine, and no rare words or word pairs are pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    size,
    when,
)

from chatterlens.functions.text import remove_literal, words
from chatterlens.functions.values import sum_columns, total
from chatterlens.operators.batches import run_starts, share
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.meetings import (
    InvertedIndex,
    dictionary_encode_blocks,
    count_cooccurrences,
    unpack_sparse_rows,
)
from chatterlens.operators.ordering import with_position
from chatterlens.operators.ranking import top_per_group
from chatterlens.operators.terms import TERM_KEY, match_terms
from chatterlens.sources.corpus import load_corpus
from chatterlens.sources.parameters import load_search_terms
from chatterlens.storage.scratch import Scratch, materialise, shuffles_released

ENTRIES_PER_TILE = 4_000_000

_SIMILARITY_SCHEMA = "word_key bigint, term_key bigint, similarity double"


def find_related_words(
    corpus: DataFrame,
    terms: DataFrame,
    k: int = 10,
    window: int = 3,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Return the ``k`` most similar words for each term, excluding words it already matches.

    A token's context is the words of the tokens within ``window`` positions. Terms that match no
    token produce no rows. ``shrinkage`` is added to both the observed and expected co-occurrence
    counts, which preserves every positive association but down-weights rare ones.
    """
    spark = corpus.sparkSession
    with Scratch(spark) as scratch, shuffles_released(spark):
        texts, tokens = dictionary_encode_blocks(corpus, window, scratch)
        distinct_tokens = scratch.save(
            tokens.groupBy("token").agg(*sum_columns("n_near"))
        )
        token_words = distinct_tokens.withColumn("word", explode(words("token")))
        term_matches = match_terms(
            distinct_tokens.selectExpr("token", "token AS text"), "text", terms
        )

        # Word keys count up from 1, most frequent context first; term keys count down from -1.
        contexts = token_words.groupBy("word").agg(*sum_columns("n_near"))
        contexts = with_position(contexts, [desc("n_near"), "word"], scratch=scratch)
        vocabulary = scratch.save(contexts.withColumnRenamed("position", "key"))
        indexed_terms = with_position(
            terms.select(*TERM_KEY).distinct(), TERM_KEY, scratch=scratch
        )
        key = (-col("position")).alias("key")
        term_words = words("term").alias("parts")
        indexed_terms = scratch.save(indexed_terms.select(*TERM_KEY, key, term_words))

        word_keys = lookup_join(token_words, vocabulary, ["word"], ["token"]).select(
            "token", "key"
        )
        term_keys = lookup_join(
            term_matches, indexed_terms, TERM_KEY, ["token"]
        ).select("token", "key")
        keys_by_token = (
            word_keys.union(term_keys)
            .groupBy("token")
            .agg(collect_list("key").alias("keys"))
        )
        labels = lookup_join(tokens, keys_by_token, ["token"], ["block"]).select(
            "block", "code", "keys"
        )
        cooccurrences = count_cooccurrences(texts, labels, window)
        similarities = _compute_cosine_similarities(
            cooccurrences, _ContextWeighting.of(vocabulary, shrinkage), scratch
        )
        for lookup, join_key, other_key in (
            (vocabulary, "word_key", "term_key"),
            (indexed_terms, "term_key", "word_key"),
        ):
            similarities = lookup_join(
                similarities,
                lookup.withColumnRenamed("key", join_key),
                [join_key],
                [other_key],
            )
        matches_term = col("word").contains(remove_literal(lower("term"), "'"))
        candidates = similarities.filter(
            ~matches_term & ~array_contains("parts", col("word"))
        )
        top_words = top_per_group(candidates, TERM_KEY, [desc("similarity"), "word"], k)
        return materialise(top_words.select(*TERM_KEY, "rank", "word", "similarity"))


def related_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words used in similar contexts to each search term in tweets, posts and free text."""
    return find_related_words(
        load_corpus(spark, data_dir), load_search_terms(spark, data_dir)
    )


@dataclass(frozen=True)
class _ContextWeighting:
    """Converts co-occurrence counts to smoothed PPMI vectors.

    Context totals are run-length encoded: each context in the run starting at key ``firsts[i]``
    has total ``totals[i]``. The distinct totals sum to at most ``n_meetings``, so there are fewer
    than ``sqrt(2 * n_meetings)`` of them and this object stays small for any vocabulary size.
    """

    firsts: np.ndarray
    totals: np.ndarray
    n_meetings: int
    shrinkage: float

    @classmethod
    def of(cls, vocabulary: DataFrame, shrinkage: float) -> _ContextWeighting:
        runs = vocabulary.groupBy("n_near").agg(
            F.min("key").alias("key"), F.sum("n_near")
        )
        totals, start_keys, run_sums = (
            c.to_numpy() for c in runs.toArrow().sort_by("key").columns
        )
        return cls(start_keys, totals, max(run_sums.sum(), 1), shrinkage)

    def describe(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, contexts and weights of positive entries, L2-normalised per row."""
        row_indices, contexts, observed = unpack_sparse_rows(rows)
        context_totals = self.totals[
            np.searchsorted(self.firsts, contexts, "right") - 1
        ]
        expected = (
            np.bincount(row_indices, observed)[row_indices]
            / self.n_meetings
            * context_totals
        )
        weights = np.log((observed + self.shrinkage) / (expected + self.shrinkage))
        row_indices, contexts, weights = (
            values[weights > 0] for values in (row_indices, contexts, weights)
        )
        return (
            row_indices,
            contexts,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )


def _compute_cosine_similarities(
    cooccurrences: DataFrame, weighting: _ContextWeighting, scratch: Scratch
) -> DataFrame:
    """Compute the cosine ``similarity`` of every word-term pair that shares a context.

    Words and terms are each hash-partitioned into groups of bounded size, and each task compares
    a word group with a term group.
    """
    broadcast_weighting = share(cooccurrences.sparkSession, weighting)

    def compare_groups(word_table: pa.Table, term_table: pa.Table) -> pa.Table:
        word_indices, word_contexts, word_weights = broadcast_weighting.value.describe(
            word_table
        )
        term_indices, term_contexts, term_weights = broadcast_weighting.value.describe(
            term_table
        )
        postings = InvertedIndex(
            word_contexts,
            max(c.max(initial=0) for c in (word_contexts, term_contexts)) + 1,
        )
        word_keys = word_table["key"].to_numpy()
        term_keys = term_table["key"].to_numpy()
        tables = []
        for entries in np.split(
            np.arange(len(term_indices)), run_starts(term_indices)[1:]
        ):
            term_matches, word_matches = postings.matches(term_contexts[entries])
            dot_products = np.bincount(
                word_indices[word_matches],
                term_weights[entries][term_matches] * word_weights[word_matches],
            )
            nonzero_indices = np.flatnonzero(dot_products)
            columns = {
                "word_key": word_keys[nonzero_indices],
                "term_key": np.repeat(
                    term_keys[term_indices[entries[:1]]], len(nonzero_indices)
                ),
                "similarity": np.minimum(dot_products[nonzero_indices], 1.0),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    side_filters = {"word_group": col("key") > 0, "term_group": col("key") < 0}
    cooccurrences, n_entries = scratch.save_measured(
        cooccurrences,
        **{
            side: total(when(predicate, size("gaps")))
            for side, predicate in side_filters.items()
        },
    )

    def assign_group(side: str, row_side: str) -> Column:
        max_group_id = n_entries[side] // ENTRIES_PER_TILE
        all_group_ids = explode(sequence(lit(0), lit(max_group_id)))
        return (
            pmod(F.hash("key"), lit(max_group_id + 1))
            if side == row_side
            else all_group_ids
        ).alias(side)

    word_groups, term_groups = (
        cooccurrences.filter(predicate)
        .select("*", *(assign_group(side, row_side) for side in side_filters))
        .groupBy(*side_filters)
        for row_side, predicate in side_filters.items()
    )
    return scratch.save(
        word_groups.cogroup(term_groups).applyInArrow(
            compare_groups, _SIMILARITY_SCHEMA
        )
    )
