"""Theta sketches: bounded-size samples of a set that support union and intersection.

A sketch retains the smallest hashes of its values, so it is unaffected by input order or
duplicates. It is exact until it reaches capacity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from chatterlens.functions.values import ColumnOrName

# 2**14 hashes take at most 128 KB and give a standard error of 0.8%.
LOG2_NOMINAL_ENTRIES = 14


def build_sketch(values: ColumnOrName) -> Column:
    """Aggregate a group's values into a sketch, ignoring nulls and empty strings."""
    return theta_sketch_agg(values, LOG2_NOMINAL_ENTRIES)


def union_of(sketches: ColumnOrName) -> Column:
    """Aggregate a group's sketches into their union."""
    return theta_union_agg(sketches, LOG2_NOMINAL_ENTRIES)


def estimate_cardinality(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return theta_sketch_estimate(sketch)


def estimate_union_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cardinality of the union of two sketches."""
    return estimate_cardinality(theta_union(left, right, LOG2_NOMINAL_ENTRIES))


def estimate_intersection_size(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cardinality of the intersection of two sketches."""
    return estimate_cardinality(theta_intersection(left, right))
