"""Report output as directories of ``key<TAB>value`` text files.

A report is written to a staging directory next to its destination, along with a manifest of its
record counts and counters, and then renamed into place. An interrupted job therefore never
publishes a partial report.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count

from chatterlens.functions.values import ColumnOrName, first_matching_label
from chatterlens.storage.counters import Counters
from chatterlens.storage.files import SharedPath

MANIFEST_FILE = "_receipt.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """Report metadata: record counts per output, job counters and job arguments."""

    records: dict[str, int]
    counters: dict[str, int]
    arguments: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Report:
    """A published report: its typed result DataFrame and its manifest."""

    rows: DataFrame
    receipt: Manifest


class ReportWriter:
    """Stages and publishes the outputs of the job ``name``. Fails fast if ``folder`` exists.

    ``arguments`` are the job's inputs and parameters, which are recorded in the manifest.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, **arguments: Any
    ) -> None:
        self._name = name
        self._arguments = arguments
        self._folder = SharedPath(spark, folder)
        self._folder.require_absent()
        self._unfinished = SharedPath(
            spark, f"{self._folder}.unfinished-{uuid.uuid4().hex}"
        )
        self._records: dict[str, int] = {}
        self._faults: list[Counters] = []

    def count_faults(
        self, rows: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Return ``rows`` unchanged, with validation failure counters attached.

        When the job reads the rows, each invalid row is counted under its first matching condition.
        """
        first_failure = first_matching_label(conditions)
        self._faults.append(
            Counters(rows, {reason: first_failure == reason for reason in conditions})
        )
        return self._faults[-1].rows

    def write(
        self,
        rows: DataFrame,
        fields: Sequence[ColumnOrName],
        order: Sequence[ColumnOrName] = (),
        output: str | None = None,
        n_records: int | None = None,
    ) -> None:
        """Write one line of tab-separated ``fields`` per row.

        Files are written in parallel; reading them in name order yields rows sorted by ``order``.
        A named ``output`` is written to its own subdirectory. The record count defaults to the
        number of lines written and can be overridden with ``n_records``.
        """
        observation = Observation()
        ordered = rows.orderBy(*order) if order else rows
        lines = ordered.select(concat_ws("\t", *fields)).observe(
            observation, count("*").alias("n")
        )
        lines.write.text(str(self._unfinished / output if output else self._unfinished))
        self._records[output or self._name] = (
            observation.get["n"] if n_records is None else n_records
        )

    def publish(self, rows: DataFrame, **counters: int) -> Report:
        """Write the manifest and move the staged report to its destination."""
        for failure_counters in self._faults:
            counters.update(failure_counters.values())
        manifest = Manifest(self._records, counters, self._arguments)
        (self._unfinished / MANIFEST_FILE).write_json(asdict(manifest))
        self._unfinished.rename(self._folder)
        _log.info("%s written to %s: %s", self._name, self._folder, manifest)
        return Report(rows, manifest)


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Return the manifest of the report in ``folder``, or None if there is no complete report."""
    manifest_path = SharedPath(spark, folder) / MANIFEST_FILE
    return Manifest(**manifest_path.read_json()) if manifest_path.exists() else None
