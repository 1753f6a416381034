"""Skew-aware joins between a large fact table and a lookup table that may also be large."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chatterlens.functions.values import collection_literal

ROWS_PER_SALT_SETTING = "spark.chatterlens.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 5

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join like ``facts.join(lookup, on, how)``, spreading the rows of hot keys across tasks.

    ``lookup`` should have few rows per key. Adaptive query execution (AQE) splits skewed partitions
    automatically, unless the join shares its partitioning with an upstream or downstream operator.
    Adding one bit of the key hash to the join keys prevents that without an extra scan of ``facts``.

    If AQE skew handling is disabled, hot keys are counted and salted instead. ``spread_by`` names
    columns that vary among rows with the same key, such as a row ID.
    """
    if _is_skew_join_enabled(facts.sparkSession):
        key_hash = _key_hash(facts, on)
        facts = facts.withColumn("_salt", key_hash % 2)
        lookup = lookup.withColumn("_salt", key_hash % 2)
    else:
        salts = _HotKeySalts(facts, on)
        facts = salts.dealt(facts, spread_by)
        lookup = salts.copied(lookup)
    return facts.join(lookup, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add named group aggregates to each row, avoiding a window's single task per group.

    ``df`` is scanned more than once, so it should be materialised.
    """
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, aggregated, keys, spread_by)


class PartitionedFacts:
    """A fact table that is shuffled once and cached for repeated joins on the same key.

    Hot keys are salted, and entering the context caches the table partitioned and sorted by key
    and salt, so each join shuffles only the lookup. ``facts`` should be materialised so that the
    partitions of a lost executor can be recomputed from storage.

    AQE cannot coalesce cached partitions, and each one costs a task and its shuffle files in every
    iteration. The partition count is therefore limited to what the row or core count requires.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> None:
        self._keys = [*on, "_salt"]
        self._salts = _HotKeySalts(facts, on)
        spark = facts.sparkSession
        full_partitions = facts.count() // (SALTS_PER_PARTITION * _rows_per_salt(spark))
        target_partitions = max(full_partitions, spark.sparkContext.defaultParallelism)
        n_partitions = min(
            target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        salted = self._salts.dealt(facts, spread_by).repartition(
            n_partitions, *self._keys
        )
        self._facts = salted.sortWithinPartitions(*self._keys)

    def __enter__(self) -> PartitionedFacts:
        self._facts.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._facts.unpersist()

    def join(self, lookup: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Join to a ``lookup`` that has few rows per key."""
        return self._facts.join(self._salts.copied(lookup), self._keys, how).drop(
            "_salt"
        )


class _HotKeySalts:
    """Allocates salts to the hot keys of a fact table in proportion to their row counts.

    At most MAX_HOT_KEYS keys are tracked, at 16 bytes each. Any key beyond that limit accounts for
    less than 1 / MAX_HOT_KEYS of the rows and gets a single salt.
    """

    def __init__(self, facts: DataFrame, on: Sequence[str]) -> None:
        spark = facts.sparkSession
        rows_per_salt = _rows_per_salt(spark)
        max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_salts = least(ceil(col("count") / rows_per_salt), lit(max_salts))
        self._key = _key_hash(facts, on)
        key_counts = facts.groupBy(self._key.alias("_key")).count()
        ranked_keys = key_counts.filter(col("count") > rows_per_salt).orderBy(
            desc("count")
        )
        hot_keys = (
            ranked_keys.limit(MAX_HOT_KEYS)
            .select("_key", n_salts.alias("_n_salts"))
            .collect()
        )
        hot_key_array = collection_literal(
            [row.asDict() for row in hot_keys], "array<struct<_key:long,_n_salts:long>>"
        )
        self._hot_keys = (
            spark.range(1).select(inline(hot_key_array)) if hot_keys else None
        )

    def dealt(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each fact row one of its key's salts, using a hash so retries are deterministic."""
        return self._salted(facts, pmod(xxhash64(*spread_by), col("_n_salts")))

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._salted(lookup, explode(sequence(lit(0), col("_n_salts") - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hot_keys is None:
            return df.withColumn("_salt", self._key % 2)
        keyed = df.withColumn("_key", self._key)
        joined = keyed.join(broadcast(self._hot_keys), "_key", "left")
        return (
            joined.fillna({"_n_salts": 1})
            .withColumn("_salt", salt)
            .drop("_key", "_n_salts")
        )


def _rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def _key_hash(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys, cast to the fact table's types so that both sides hash consistently."""
    return xxhash64(*(col(key).try_cast(facts.schema[key].dataType) for key in on))


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(spark.conf.get(setting).lower() == "true" for setting in _SKEW_SETTINGS)
