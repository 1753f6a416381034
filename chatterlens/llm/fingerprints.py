"""Merkle tree fingerprints: equal roots mean identical texts, and differing subtrees locate edits.

Text is split losslessly into sections, paragraphs (lines) and sentences. Sections use
content-defined chunking: each ends at a blank line or after a paragraph whose digest meets the
boundary condition. Boundaries depend only on content, so inserting a paragraph affects only the
section that contains it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from chatterlens.operators.batches import to_valid_utf8, with_batch_columns

DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8

_SPAN_FIELDS = "start: bigint, end: bigint"
_BRANCH_FIELDS = f"{_SPAN_FIELDS}, digest: string"
_SECTIONS_SCHEMA = (
    f"array<struct<{_BRANCH_FIELDS}, paragraphs: array<struct<{_BRANCH_FIELDS}>>>>"
)
_COMPARISON_SCHEMA = (
    "struct<fingerprint: string, likeness: double, "
    f"removed: array<struct<{_SPAN_FIELDS}>>, added: array<struct<{_SPAN_FIELDS}>>>"
)
_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]*[.!?。]+\s*|[^.!?。]+")

Span = tuple[int, int]


class MerkleNode(NamedTuple):
    """A node spanning ``length`` code points. It stores no offset, so equality ignores position."""

    digest: bytes
    length: int
    children: Sequence[MerkleNode] = ()


class TextDiff(NamedTuple):
    """The diff between a base text and another version."""

    fingerprint: str
    likeness: float
    removed: list[Span]
    added: list[Span]


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint`` (the hex root digest) and ``sections`` (the root's subtrees).

    Each section and each of its ``paragraphs`` has a ``start``, an ``end`` and a ``digest``. A
    row's result does not depend on its ID or on other rows. Null and empty texts have the same
    fingerprint and no sections.
    """
    schema = f"fingerprint string, sections {_SECTIONS_SCHEMA}"
    return with_batch_columns(documents, to_valid_utf8(), _fingerprint_texts, schema)


def compare_versions(documents: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and a ``versus_<name>`` struct for each version column.

    Each struct contains the version's ``fingerprint``, the spans ``removed`` from ``text`` and
    ``added`` in the version, and the similarity score ``likeness``: the fraction of both texts'
    code points covered by shared subtrees, regardless of position. Two null or empty texts score 1.
    """
    texts = struct(
        *(to_valid_utf8(name).alias(name) for name in ("text", *version_cols))
    )
    output_fields = [
        "fingerprint string",
        *(f"versus_{name} {_COMPARISON_SCHEMA}" for name in version_cols),
    ]
    return with_batch_columns(
        documents, texts, _compare_texts, ", ".join(output_fields)
    )


def paragraph_tree(paragraph: str) -> MerkleNode:
    """Build the subtree for a paragraph, with one leaf per sentence."""
    return _build_parent_node(
        [
            MerkleNode(
                blake2b(b"\0" + sentence.encode(), digest_size=DIGEST_BYTES).digest(),
                len(sentence),
            )
            for sentence in _SENTENCE_PATTERN.findall(paragraph)
        ]
    )


def build_merkle_tree(
    text: str, build_subtree: Callable[[str], MerkleNode] = paragraph_tree
) -> MerkleNode:
    """Build the Merkle tree for ``text`` and return its root."""
    sections: list[list[MerkleNode]] = [[]]
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        subtree = build_subtree(paragraph)
        sections[-1].append(subtree)
        if paragraph.isspace() or subtree.digest[0] % PARAGRAPHS_PER_SECTION == 0:
            sections.append([])
    return _build_parent_node(
        [_build_parent_node(section) for section in sections if section]
    )


def compare_trees(old: MerkleNode, new: MerkleNode) -> TextDiff:
    """Diff two trees level by level, descending only into unmatched subtrees."""
    old_nodes, new_nodes = [(0, old)], [(0, new)]
    while True:
        old_nodes, new_nodes = _find_unmatched_nodes(
            old_nodes, new_nodes
        ), _find_unmatched_nodes(new_nodes, old_nodes)
        if not any(node.children for _, node in (*old_nodes, *new_nodes)):
            break
        old_nodes, new_nodes = (
            [
                child
                for start, node in nodes
                for child in _children_with_offsets(start, node)
            ]
            for nodes in (old_nodes, new_nodes)
        )
    changed_length = sum(node.length for _, node in (*old_nodes, *new_nodes))
    similarity = 1 - changed_length / max(old.length + new.length, 1)
    return TextDiff(
        new.digest.hex(),
        similarity,
        _merge_adjacent_spans(old_nodes),
        _merge_adjacent_spans(new_nodes),
    )


def _build_parent_node(children: list[MerkleNode]) -> MerkleNode:
    content = b"".join([b"\1", *(child.digest for child in children)])
    digest = blake2b(content, digest_size=DIGEST_BYTES).digest()
    return MerkleNode(digest, sum(child.length for child in children), children)


def _children_with_offsets(
    start: int, parent: MerkleNode
) -> Iterator[tuple[int, MerkleNode]]:
    """Yield ``(offset, child)`` for each child of a node that begins at ``start``."""
    for child in parent.children:
        yield start, child
        start += child.length


def _find_unmatched_nodes(
    nodes: list[tuple[int, MerkleNode]], other_nodes: list[tuple[int, MerkleNode]]
) -> list[tuple[int, MerkleNode]]:
    """Return the multiset difference ``nodes - other_nodes``, matching by digest."""
    remaining_counts = Counter([node.digest for _, node in other_nodes])
    unmatched = []
    for start, node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            unmatched.append((start, node))
    return unmatched


def _merge_adjacent_spans(leaves: list[tuple[int, MerkleNode]]) -> list[Span]:
    spans: list[Span] = []
    for start, leaf in leaves:
        span_start = spans.pop()[0] if spans and spans[-1][1] == start else start
        spans.append((span_start, start + leaf.length))
    return spans


def _fingerprint_texts(texts: pa.Array) -> tuple[list, list]:
    def serialise_node(start: int, node: MerkleNode) -> tuple[int, int, str]:
        return start, start + node.length, node.digest.hex()

    def serialise_sections(root: MerkleNode) -> list[tuple]:
        return [
            (
                *serialise_node(*section),
                [
                    serialise_node(*paragraph)
                    for paragraph in _children_with_offsets(*section)
                ],
            )
            for section in _children_with_offsets(0, root)
        ]

    roots = [build_merkle_tree(text) for text in texts.to_pylist()]
    return [root.digest.hex() for root in roots], [
        serialise_sections(root) for root in roots
    ]


def _compare_texts(rows: pa.StructArray) -> list[tuple]:
    """Diff each row's base text against its other versions.

    Versions and neighbouring rows share most paragraphs, so paragraph subtrees are LRU-cached.
    """
    build_subtree = lru_cache(maxsize=4096)(paragraph_tree)
    results = []
    for texts in zip(*(column.to_pylist() for column in rows.flatten()), strict=True):
        base_tree, *version_trees = (
            build_merkle_tree(text, build_subtree) for text in texts
        )
        results.append(
            (
                base_tree.digest.hex(),
                *(compare_trees(base_tree, tree) for tree in version_trees),
            )
        )
    return list(zip(*results, strict=True))
