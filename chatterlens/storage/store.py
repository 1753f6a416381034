"""Versioned Parquet tables with partition-level updates and atomic multi-table commits.

Data files are immutable. A transaction writes its changes to new directories and then commits a
versioned JSON snapshot that lists the current directories of every table and records how much
input has been processed. Readers use the latest version, so an interrupted transaction is never
visible and can safely be retried. A store supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from chatterlens.storage.files import SharedPath
from chatterlens.storage.layout import CombineFunction, Table
from chatterlens.storage.scratch import Scratch
from chatterlens.storage.tables import conform_to_schema, empty_table

# Number of writes in a tier that triggers compaction into a single write in the next tier. This
# keeps both write amplification and the number of directories per partition logarithmic.
WRITES_PER_TIER = 16

_PARTITION_COLUMN = "part"


class Store:
    """A snapshot of the tables in ``folder``, as of the latest commit at construction time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        latest_path = (self._folder / "versions/*.json").last_match()
        snapshot = latest_path.read_json() if latest_path else {}
        self.version: int = snapshot.get("version", 0)
        self.progress: dict[str, Any] = snapshot.get("progress", {})
        self._writes: dict[str, dict[str, list[str]]] = snapshot.get("tables", {})

    def require_job(self, job: str) -> None:
        """Raise if another job owns this store, as using its progress would skip new input."""
        owner = self.progress.get("job", job)
        if owner != job:
            raise ValueError(f"{self._folder} is the store of {owner}, not of {job}")

    def parts(self, table: Table) -> list[str]:
        """Return the sorted names of the table's non-empty partitions."""
        return sorted(self._writes.get(table.name, {}))

    def read(
        self,
        table: Table,
        parts: Collection[str] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's current rows, optionally restricted to given ``parts`` and ``keys``.

        Partitions are pruned before file listing, and keys are filtered before rows are combined.
        """
        writes = self._writes.get(table.name, {})
        selected_writes = {
            part: writes[part] for part in writes if parts is None or part in parts
        }
        return self._read_writes(table, selected_writes, keys)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by this version, for a retention job to delete.

        Readers of older versions and any in-progress transaction still need them.
        """
        return [
            f"{self._folder}/{table_name}/{write_id}/{_PARTITION_COLUMN}={part}"
            for table_name, active_writes in self._writes.items()
            for write_id in (self._folder / table_name).names()
            for part in sorted(
                _list_partitions(self._folder / f"{table_name}/{write_id}")
            )
            if write_id not in active_writes.get(part, [])
        ]

    def _read_writes(
        self,
        table: Table,
        writes: Mapping[str, Sequence[str]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        root = f"{self._folder}/{table.name}"
        paths = [
            f"{root}/{write_id}/{_PARTITION_COLUMN}={part}"
            for part in writes
            for write_id in writes[part]
        ]
        if not paths:
            return empty_table(self._spark, table.schema)
        rows = self._spark.read.schema(table.schema).parquet(*paths)
        if keys is not None:
            rows = rows.join(keys, keys.columns, "left_semi")
        if table.combine and len(paths) > len(writes):
            rows = table.combine(rows)
        return conform_to_schema(rows, table.schema)


class Update(Store):
    """An in-progress update. It reads its own writes, which others see only after the commit."""

    def __init__(self, spark: SparkSession, folder: str, scratch: Scratch) -> None:
        super().__init__(spark, folder)
        self.scratch = scratch

    def stage(self, table: Table, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialise ``rows`` and return them with the partitions of ``table`` they belong to."""
        staged, metrics = self.scratch.save_measured(
            rows, parts=collect_set(table.part())
        )
        return staged, set(metrics["parts"])

    def append(self, table: Table, rows: DataFrame) -> set[str]:
        """Append ``rows``, which must already be combined, and return the affected partitions."""
        parts, tier = self._write(table, rows), 0
        while writes_to_compact := self._take_full_tier(table, tier):
            tier += 1
            self._write(table, self._read_writes(table, writes_to_compact), tier)
        return parts

    def replace(self, table: Table, parts: Collection[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``."""
        for part in parts:
            self._writes.get(table.name, {}).pop(part, None)
        self._write(table, rows)

    def merge(
        self, table: Table, changes: DataFrame, combine: CombineFunction
    ) -> set[str]:
        """Merge ``changes`` into the table and return the affected partitions.

        ``combine`` reduces rows with the table's schema to one per key. It must be associative,
        as it is applied first to the changes and then to each affected partition that had rows.
        """
        existing_parts = self.parts(table)
        parts = self.append(table, combine(conform_to_schema(changes, table.schema)))
        if overlapping_parts := parts.intersection(existing_parts):
            self.replace(
                table, overlapping_parts, combine(self.read(table, overlapping_parts))
            )
        return parts

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing rows with a matching ``key`` in the affected partitions."""
        staged, parts = self.stage(table, conform_to_schema(rows, table.schema))
        unchanged = self.read(table, parts).join(staged, list(key), "left_anti")
        self.replace(table, parts, unchanged.unionByName(staged))

    def insert_new(
        self, table: Table, rows: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose ``key`` is not already in the table.

        ``rows`` must be unique by ``key`` and is evaluated more than once. The key must determine
        the partition, because only the partitions of the incoming rows are searched. Only their key
        columns are read, filtered to the incoming keys, so a small batch does not shuffle them.
        """
        if self.parts(table):
            key_df = rows.select(*key, table.part().alias(_PARTITION_COLUMN))
            incoming_keys, metrics = self.scratch.save_measured(
                key_df, parts=collect_set(_PARTITION_COLUMN)
            )
            existing_keys = self.read(
                table, metrics["parts"], incoming_keys.drop(_PARTITION_COLUMN)
            ).select(*key)
            rows = rows.join(self.scratch.save(existing_keys), list(key), "left_anti")
        self.append(table, rows)
        return rows

    def publish(self) -> None:
        """Commit all changes atomically by renaming the new snapshot file into place."""
        self.version += 1
        pending_path = self._folder / f"versions/pending-{uuid.uuid4().hex}"
        pending_path.write_json(
            {"version": self.version, "progress": self.progress, "tables": self._writes}
        )
        pending_path.rename(self._folder / f"versions/{self.version:012d}.json")

    def _take_full_tier(self, table: Table, tier: int) -> dict[str, list[str]]:
        """Remove and return the writes in ``tier`` for each partition due for compaction."""
        writes_to_compact = {}
        for part, writes in self._writes.get(table.name, {}).items():
            tier_writes = [
                write_id for write_id in writes if write_id.endswith(f"-{tier}")
            ]
            if len(tier_writes) >= WRITES_PER_TIER:
                writes_to_compact[part], writes[:] = tier_writes, [
                    w for w in writes if w not in tier_writes
                ]
        return writes_to_compact

    def _write(self, table: Table, rows: DataFrame, tier: int = 0) -> set[str]:
        """Write ``rows`` to a new directory and return the partitions written.

        The rebalance hint produces one file per small partition and splits large ones across tasks.
        """
        write_id = f"{uuid.uuid4().hex}-{tier}"
        write_path = self._folder / f"{table.name}/{write_id}"
        output_df = conform_to_schema(rows, table.schema).withColumn(
            _PARTITION_COLUMN, table.part()
        )
        rebalanced_df = output_df.hint(
            "rebalance", *([_PARTITION_COLUMN] if table.divided_by else [])
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(write_path))
        parts = _list_partitions(write_path)
        for part in parts:
            self._writes.setdefault(table.name, {}).setdefault(part, []).append(
                write_id
            )
        return parts


@contextmanager
def updating(spark: SparkSession, folder: str, job: str) -> Iterator[Update]:
    """Open a transaction on the job's store in ``folder`` and commit it if the block succeeds."""
    with Scratch(spark) as scratch:
        transaction = Update(spark, folder, scratch)
        transaction.require_job(job)
        transaction.progress["job"] = job
        yield transaction
        transaction.publish()


def _list_partitions(path: SharedPath) -> set[str]:
    return {
        name.partition("=")[2]
        for name in path.names()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    }
