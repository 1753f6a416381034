"""Near-duplicate document detection using circulant MinHash, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the first as representative.
2. Sets that share a signature band fall into the same *bucket* and become candidate pairs.
3. Each candidate is verified against its *anchor*, the first document in any of its buckets. This
   resolves a group of mutually similar documents of any size with one comparison per member.
4. The remaining pairs in each bucket are verified in blocks of bounded size. Each block pair emits
   one link per document rather than one per similar pair.

Bucket sizes are not capped. Only candidate pairs already connected by step 3 are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from chatterlens.functions.values import unique_column_name
from chatterlens.llm.minhash import CirculantMinHash, shingle_sets
from chatterlens.llm.set_overlaps import (
    are_similar,
    bipartite_components,
    exact_fraction,
    pairwise_similarity_mask,
)
from chatterlens.operators.batches import (
    to_list_array,
    share,
    to_valid_utf8,
    with_batch_columns,
)
from chatterlens.operators.graph.components import connected_components
from chatterlens.operators.graph.edges import to_undirected_links
from chatterlens.operators.joins import lookup_join, with_group_aggregates
from chatterlens.operators.ranking import first_per_key
from chatterlens.storage.scratch import Scratch, materialise, shuffles_released


@dataclass(frozen=True)
class NearDuplicateRule:
    """Settings for matching documents by Jaccard ``similarity`` of ``shingle_words``-word shingles.

    A block holds about ``block_documents`` documents or ``block_shingles`` shingles, whichever
    limit is reached first. This bounds memory per task and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minhash: CirculantMinHash = CirculantMinHash()
    block_documents: int = 512
    block_shingles: int = 1 << 19


def near_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    Null texts and texts without words never match. Rows with a null id cannot be identified and
    are dropped. Rows that share an id are deduplicated, keeping the text with the smallest hash.
    """
    return _compute_duplicate_groups(documents, rule).drop("version")


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by :func:`near_duplicate_groups`."""
    version_col = unique_column_name(documents, "version")
    kept_keys = (
        _compute_duplicate_groups(documents, rule)
        .filter("kept")
        .select("doc_id", col("version").alias(version_col))
    )
    kept_docs = documents.withColumn(version_col, xxhash64("text")).join(
        kept_keys, ["doc_id", version_col]
    )
    return kept_docs.dropDuplicates(["doc_id", version_col]).to(documents.schema)


def _compute_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    threshold = exact_fraction(rule.similarity)
    version = xxhash64("text").alias("version")
    texts = documents.dropna(subset="doc_id").select(
        col("doc_id").cast("long"), version, "text"
    )
    spark = documents.sparkSession
    with Scratch(spark) as scratch, shuffles_released(spark):
        sketches = scratch.save(_compute_sketches(texts, rule))
        representatives = first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], ["doc_id"]
        )
        representatives = scratch.save(
            representatives.select("digest", "doc_id", "version", "buckets")
        )
        members = scratch.save(_find_shared_buckets(representatives))
        candidates = scratch.save(_candidates(members, representatives, texts, rule))
        anchor_results = scratch.save(_verify_against_anchors(candidates, threshold))
        blocks = scratch.save(_assign_blocks(anchor_results, rule))
        links = (
            anchor_results.filter(col("settled") & (col("doc_id") != col("anchor")))
            .select(col("doc_id").alias("src"), col("anchor").alias("dst"))
            .unionByName(
                _find_cross_block_links(members, blocks, candidates, threshold, scratch)
            )
        )
        links = scratch.save(to_undirected_links(links))
        components = connected_components(
            anchor_results.select("doc_id").toDF("node"), links, scratch
        )
        nodes = representatives.select("digest", col("doc_id").alias("node"))
        digest_components = nodes.join(components, "node", "left").select(
            "digest", coalesce("component", "node").alias("component")
        )
        component = coalesce("component", "doc_id")
        return materialise(
            lookup_join(
                sketches, digest_components, ["digest"], ["doc_id"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
                "version",
            )
        )


def _compute_sketches(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and LSH bucket for each band."""
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = with_batch_columns(
        texts, to_valid_utf8(), partial(_sketch_texts, rule), schema
    )
    return first_per_key(sketches.drop("text"), ["doc_id"], ["version"])


def _sketch_texts(rule: NearDuplicateRule, texts: pa.Array) -> tuple:
    sets = shingle_sets(texts, rule.shingle_words)
    buckets = to_list_array([rule.minhash.band_keys(s) for s in sets])
    return [len(s) for s in sets], [xxh3_128_digest(s) for s in sets], buckets


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's smallest id as ``first``."""
    members = representatives.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return lookup_join(
        members, buckets.filter("n > 1").drop("n"), ["bucket"], ["doc_id"]
    )


def _candidates(
    members: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    """Return each candidate's ``anchor`` and shingle set. Sets are stored only for candidates."""
    anchors = members.groupBy("doc_id").agg(F.min("first").alias("anchor"))
    candidate_keys = anchors.join(representatives.select("doc_id", "version"), "doc_id")
    candidate_texts = texts.join(candidate_keys, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    serialise = partial(_serialise_shingle_sets, rule.shingle_words)
    sets = with_batch_columns(
        candidate_texts, to_valid_utf8(), serialise, "shingles binary"
    )
    return sets.select("doc_id", "anchor", "shingles")


def _serialise_shingle_sets(width: int, texts: pa.Array) -> list[list[bytes]]:
    return [[shingles.tobytes() for shingles in shingle_sets(texts, width)]]


def _deserialise_shingle_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in packed.to_pylist()]


def _verify_against_anchors(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Mark a candidate as ``settled`` if it is similar to its anchor or is its own anchor."""
    anchors = candidates.select(
        col("doc_id").alias("anchor"), col("shingles").alias("theirs")
    )
    pairs = lookup_join(candidates, anchors, ["anchor"], ["doc_id"])
    set_pair = struct("shingles", "theirs")
    verify = partial(_verify_pairs, threshold)
    anchor_results = with_batch_columns(
        pairs, set_pair, verify, "size bigint, settled boolean"
    )
    return anchor_results.select("doc_id", "anchor", "size", "settled")


def _verify_pairs(
    threshold: Fraction, pairs: pa.StructArray
) -> tuple[list[int], list[bool]]:
    left, right = map(_deserialise_shingle_sets, pairs.flatten())
    return list(map(len, left)), list(map(partial(are_similar, threshold), left, right))


def _assign_blocks(anchor_results: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Assign each candidate a ``family`` (same anchor and outcome) and a ``block`` within it."""
    load = greatest(col("size") / rule.block_shingles, lit(1 / rule.block_documents))
    n_blocks = least(ceil(F.sum(load)), count("*"))
    with_block_counts = with_group_aggregates(
        anchor_results, ["anchor", "settled"], ["doc_id"], n_blocks=n_blocks
    )
    return with_block_counts.select(
        "doc_id",
        struct("anchor", "settled", "n_blocks").alias("family"),
        pmod(xxhash64("doc_id"), col("n_blocks")).alias("block"),
    )


def _find_cross_block_links(
    members: DataFrame,
    blocks: DataFrame,
    candidates: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Compare each candidate once with every block of each ``family`` it shares a bucket with."""
    member_blocks = scratch.save(
        members.select("doc_id", "bucket").join(blocks, "doc_id")
    )
    families = member_blocks.select("bucket", col("family").alias("other")).distinct()
    comparisons = (
        lookup_join(member_blocks, families, ["bucket"], ["doc_id"])
        .filter((col("family") != col("other")) | ~col("family.settled"))
        .drop("bucket")
        .distinct()
        .join(candidates.select("doc_id", "shingles"), "doc_id")
        .withColumn("other_block", explode(sequence(lit(0), col("other.n_blocks") - 1)))
    )
    block = struct("family", "block")
    other_block = struct(
        col("other").alias("family"), col("other_block").alias("block")
    )
    block_pairs = comparisons.select(
        xxhash64(least(block, other_block), greatest(block, other_block)).alias(
            "meeting"
        ),
        (block <= other_block).alias("on_left"),
        (block >= other_block).alias("on_right"),
        "doc_id",
        "shingles",
    )
    shared_threshold = share(members.sparkSession, threshold)

    def link_blocks(block_pair: pa.Table) -> pa.Table:
        return _build_spanning_links(shared_threshold.value, block_pair)

    return block_pairs.groupBy("meeting").applyInArrow(
        link_blocks, "src bigint, dst bigint"
    )


def _build_spanning_links(threshold: Fraction, block_pair: pa.Table) -> pa.Table:
    """Link each document to the smallest id in its connected component within this block pair."""
    left = block_pair.filter(block_pair["on_left"])
    right = block_pair.filter(block_pair["on_right"])
    sets = (_deserialise_shingle_sets(side["shingles"]) for side in (left, right))
    sources, targets = [], []
    if len(left) and len(right):
        left_ids = left["doc_id"].to_numpy()
        right_ids = right["doc_id"].to_numpy()
        for rows, columns in bipartite_components(
            pairwise_similarity_mask(threshold, *sets)
        ):
            min_id, *other_ids = np.union1d(left_ids[rows], right_ids[columns]).tolist()
            sources += other_ids
            targets += [min_id] * len(other_ids)
    return pa.table(
        {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
    )
