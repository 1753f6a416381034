"""Exact Jaccard similarity checks between sorted sets of numbers, within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import TypeVar

import numpy as np

from chatterlens.operators.batches import run_starts

_COLUMNS_PER_PRODUCT = 2048

Count = TypeVar("Count")


def exact_fraction(similarity: float) -> Fraction:
    """Convert a threshold to a fraction so rounding never drops a pair exactly at the threshold."""
    if not 0 < similarity <= 1:
        raise ValueError(f"a similarity must lie in (0, 1], not {similarity}")
    return Fraction(similarity).limit_denominator(10_000)


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Count, size: Count, other_size: Count
) -> Count:
    """Check whether Jaccard similarity meets the threshold; accepts scalars, arrays or columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= (size + other_size) * numerator


def are_similar(threshold: Fraction, ours: np.ndarray, theirs: np.ndarray) -> bool:
    """Check whether two non-empty sorted sets meet the Jaccard threshold."""
    is_shared = theirs.take(np.searchsorted(theirs, ours), mode="clip") == ours
    return bool(
        meets_jaccard_threshold(
            threshold, np.count_nonzero(is_shared), len(ours), len(theirs)
        )
    )


def pairwise_similarity_mask(
    threshold: Fraction, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a ``left`` by ``right`` boolean matrix of the pairs that meet the Jaccard threshold.

    Sets must be non-empty. Intersection sizes are computed by multiplying incidence matrices,
    restricted to the members that occur on both sides.
    """
    inverted_indexes = [_build_inverted_index(sets) for sets in (left, right)]
    shared_members = np.intersect1d(
        *(members[run_starts(members)] for members, _ in inverted_indexes), True
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_members), _COLUMNS_PER_PRODUCT):
        columns = shared_members[start : start + _COLUMNS_PER_PRODUCT]
        left_matrix, right_matrix = (
            _build_incidence_matrix(*index, columns, n_sets)
            for index, n_sets in zip(inverted_indexes, overlaps.shape, strict=True)
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    left_sizes, right_sizes = (
        np.array([len(s) for s in sets]) for sets in (left, right)
    )
    return meets_jaccard_threshold(
        threshold, overlaps, left_sizes[:, None], right_sizes
    )


def bipartite_components(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each connected component of a bipartite graph."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = [np.flatnonzero(unvisited_rows)[:1]]
        columns = []
        while len(rows[-1]):
            unvisited_rows[rows[-1]] = False
            columns.append(
                np.flatnonzero(adjacency[rows[-1]].any(axis=0) & unvisited_columns)
            )
            unvisited_columns[columns[-1]] = False
            rows.append(
                np.flatnonzero(adjacency[:, columns[-1]].any(axis=1) & unvisited_rows)
            )
        yield np.concatenate(rows), np.concatenate(columns)


def _build_inverted_index(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return all members in ascending order, and the index of the set containing each."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    return (
        members[order],
        np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order],
    )


def _build_incidence_matrix(
    members: np.ndarray, set_indices: np.ndarray, columns: np.ndarray, n_sets: int
) -> np.ndarray:
    member_range = slice(
        members.searchsorted(columns[0]), members.searchsorted(columns[-1], "right")
    )
    column_indices = np.searchsorted(columns, members[member_range])
    is_match = columns[column_indices] == members[member_range]
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_indices[member_range][is_match], column_indices[is_match]] = 1
    return matrix
