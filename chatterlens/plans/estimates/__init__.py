"""Approximate aggregations using bounded-size, mergeable sketches to reduce shuffle volume."""
