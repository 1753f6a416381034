"""Row counters that use Spark's Observation API to avoid an extra scan."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class Counters:
    """Counts the rows matching each named condition during the first action on ``self.rows``.

    The counts are for diagnostics only: rows recomputed after executor loss may be counted again.
    """

    def __init__(self, rows: DataFrame, conditions: Mapping[str, Column]) -> None:
        self._source = rows
        self._counts = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._counts)

    def values(self) -> dict[str, int]:
        """Return the counts by name. Call this only after an action has run on ``self.rows``."""
        try:
            counts = self._observation.get
        except Py4JJavaError:
            counts = {}
        # Spark prunes empty plan branches along with their metrics, so fall back to an aggregation.
        return counts or self._source.agg(*self._counts).first().asDict()
