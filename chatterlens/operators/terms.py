"""Match a table of search terms against tokenised text.

Terms are matched as literal substrings of tokens. When ``case_sensitive`` is false, the text is
lower-cased but the term is not, so the term must already be lower case. Texts are never scanned
once per term, so the cost does not grow with the number of terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from chatterlens.functions.text import TOKEN_DELIMITERS, tokens
from chatterlens.operators.batches import to_valid_utf8, with_batch_columns
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.substrings import find_substrings
from chatterlens.storage.scratch import materialise

TERM_KEY = ["term", "case_sensitive"]

MAX_BROADCAST_TERMS_SETTING = "spark.chatterlens.maxBroadcastTerms"
DEFAULT_MAX_BROADCAST_TERMS = 50_000
MAX_BROADCAST_TERM_LENGTH = 100

Matcher = Callable[[DataFrame, str], DataFrame]

_MATCHES = (
    "_matches array<struct<term: string, case_sensitive: boolean, n_tokens: bigint>>"
)


def match_terms(rows: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """Return one row per input row and matched term, with the matching token count as ``n_tokens``.

    ``terms`` must contain distinct, non-null ``term`` and ``case_sensitive`` pairs. The ``text``
    column is dropped, and the remaining columns must uniquely identify each row, e.g. by a row ID.
    """
    return term_matcher(terms)(rows, text)


def term_matcher(terms: DataFrame) -> Matcher:
    """Build a :func:`match_terms` function for a fixed table of terms, reusable across batches.

    Terms within the count and length limits are broadcast as an automaton, which avoids a shuffle.
    Otherwise the table stays distributed and is joined to the tokens.
    """
    conf = terms.sparkSession.conf
    max_terms = int(
        conf.get(MAX_BROADCAST_TERMS_SETTING, str(DEFAULT_MAX_BROADCAST_TERMS))
    )
    broadcastable_term = when(length("term") <= MAX_BROADCAST_TERM_LENGTH, col("term"))
    term_rows = terms.select(broadcastable_term.alias("term"), "case_sensitive").take(
        max_terms + 1
    )
    if len(term_rows) > max_terms or any(row.term is None for row in term_rows):
        return partial(_match_by_join, materialise(terms))
    return partial(_match_by_broadcast, _AhoCorasickMatcher(term_rows))


def _match_by_broadcast(
    search: _AhoCorasickMatcher, rows: DataFrame, text: str
) -> DataFrame:
    case_variants = struct(
        to_valid_utf8(text).alias("exact"), lower(to_valid_utf8(text)).alias("lowered")
    )
    matched = with_batch_columns(rows, case_variants, search, _MATCHES)
    return matched.select(*rows.drop(text).columns, inline("_matches"))


def _match_by_join(terms: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    search_text = when(col("case_sensitive"), col(text)).otherwise(lower(text))
    tokens_df = rows.withColumn("case_sensitive", explode(lit([True, False]))).select(
        struct(*rows.drop(text).columns).alias("row"),
        "case_sensitive",
        posexplode(tokens(search_text)).alias("place", "token"),
    )
    needles = (
        terms.select(col("term").alias("needle")).filter("needle != ''").distinct()
    )
    with_empty_term = tokens_df.drop("token").withColumn("needle", lit(""))
    candidates = find_substrings(tokens_df, "token", "row", needles).unionByName(
        with_empty_term
    )
    matches = lookup_join(
        candidates.withColumnRenamed("needle", "term"), terms, TERM_KEY, ["row"]
    )
    counts = matches.groupBy("row", *TERM_KEY).agg(count("*").alias("n_tokens"))
    return counts.select("row.*", *TERM_KEY, "n_tokens")


class _AhoCorasickMatcher:
    """Match terms with an Aho-Corasick automaton, scanning each distinct token once per batch."""

    def __init__(self, terms: Sequence[Row]) -> None:
        self._terms = pa.array([row.term for row in terms], pa.string())
        self._is_exact = pa.array([row.case_sensitive for row in terms], pa.bool_())
        self._automata = {True: Automaton(), False: Automaton()}
        self._in_every_token: dict[bool, list[int]] = {True: [], False: []}
        for term_id, (term, case_sensitive) in enumerate(terms):
            if term:
                self._automata[case_sensitive].add_word(term, term_id)
            else:
                self._in_every_token[case_sensitive].append(term_id)
        for automaton in self._automata.values():
            automaton.make_automaton()

    def __call__(self, texts: pa.StructArray) -> list[pa.ListArray]:
        hits = np.concatenate(list(map(self._hits, texts.flatten(), (True, False))))
        packed_keys, n_tokens = np.unique(hits, return_counts=True)
        row_indices = packed_keys >> 32
        term_ids = packed_keys & 0xFFFFFFFF
        columns = self._terms.take(term_ids), self._is_exact.take(term_ids), n_tokens
        matches = pa.StructArray.from_arrays(columns, [*TERM_KEY, "n_tokens"])
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(row_indices, range(len(texts) + 1)), matches
            )
        ]

    def _hits(self, texts: pa.Array, case_sensitive: bool) -> np.ndarray:
        """Return the row index and term ID of each token-term match, packed into a 64-bit integer."""
        for delimiter in TOKEN_DELIMITERS.lstrip(" "):
            texts = pc.replace_substring(texts, delimiter, " ")
        token_lists = pc.split_pattern(texts, " ")
        encoded = token_lists.flatten().dictionary_encode()
        vocab_matches = [
            self._terms_in(token, case_sensitive)
            for token in encoded.dictionary.tolist()
        ]
        token_matches = pa.array(vocab_matches, pa.list_(pa.int64())).take(
            encoded.indices
        )
        row_indices = pc.list_parent_indices(token_lists).take(
            pc.list_parent_indices(token_matches)
        )
        return row_indices.to_numpy() << 32 | token_matches.flatten().to_numpy()

    def _terms_in(self, token: str, case_sensitive: bool) -> list[int]:
        automaton = self._automata[case_sensitive]
        term_ids = (
            {term_id for _, term_id in automaton.iter(token)} if len(automaton) else ()
        )
        return [*term_ids, *self._in_every_token[case_sensitive]] if token else []
