"""Incremental merges for each handle's current profile and location history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from chatterlens.operators.ranking import last_per_key
from chatterlens.plans.incremental.loads import get_applied_dates, backfill
from chatterlens.sources.profiles import (
    filter_with_location,
    parse_profiles,
    real_profiles,
)
from chatterlens.sources.tables import read_table
from chatterlens.storage.layout import Table
from chatterlens.storage.scratch import new_scratch_path
from chatterlens.storage.store import Update


def merge_current_profiles(store: Update, lines: DataFrame) -> None:
    """Upsert profiles by handle. Loads can be applied in any order."""
    load_date = col("load_date")
    updates = filter_with_location(real_profiles(parse_profiles(lines))).withColumns(
        {"first_load": load_date, "last_load": load_date, "n_lines": lit(1)}
    )
    store.append(CURRENT_PROFILES, _combine_profiles(updates))


def get_daily_locations(profiles: DataFrame) -> DataFrame:
    """Return the latest ``location`` per handle and load date, with the date as ``valid_from``."""
    locations = filter_with_location(real_profiles(profiles)).select(
        "handle", col("load_date").alias("valid_from"), "line_id", "location"
    )
    return last_per_key(locations, ["handle", "valid_from"], ["line_id"]).drop(
        "line_id"
    )


def location_versions(stated: DataFrame) -> DataFrame:
    """Build one numbered version per location change, valid until the next version starts.

    The windows process at most one row per handle and load date, regardless of duplicate profiles.
    """
    handle_window = Window.partitionBy("handle").orderBy("valid_from")
    location_changed = ~col("location").eqNullSafe(lag("location").over(handle_window))
    return (
        stated.withColumn("moved", location_changed)
        .filter("moved")
        .select(
            "handle",
            row_number().over(handle_window).alias("version"),
            "location",
            "valid_from",
            lead("valid_from").over(handle_window).alias("valid_to"),
        )
    )


def merge_location_history(store: Update, lines: DataFrame) -> None:
    """Close the current version and open a new one for each handle whose location changed.

    Loads must be applied in date order, because the history drops rows with an unchanged location.
    """
    latest_date = max(get_applied_dates(store), default=None)
    if latest_date and not lines.filter(col("load_date") < latest_date).isEmpty():
        raise ValueError(
            f"the history already holds {latest_date}, so it cannot take an earlier load"
        )
    store.append(
        LOCATION_HISTORY, location_versions(get_daily_locations(parse_profiles(lines)))
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current profiles table, one load at a time."""
    lines = read_table(spark, data_dir, "profile_lines")
    store_path = new_scratch_path(spark, "profiles")
    return backfill(lines, store_path, merge_current_profiles).read(CURRENT_PROFILES)


def profile_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each handle's location history, one load at a time."""
    lines = read_table(spark, data_dir, "profile_lines")
    store_path = new_scratch_path(spark, "history")
    return backfill(lines, store_path, merge_location_history).read(LOCATION_HISTORY)


def _combine_profiles(rows: DataFrame) -> DataFrame:
    latest_profile = F.max(
        struct("last_load", "line_id", "location", "followers", "following")
    )
    combined = rows.groupBy("handle").agg(
        latest_profile.alias("current"),
        F.min("first_load").alias("first_load"),
        F.sum("n_lines").alias("n_lines"),
    )
    return combined.select("handle", "current.*", "first_load", "n_lines")


CURRENT_PROFILES = Table(
    "current_profiles",
    "handle string, line_id bigint, location string, followers int, following int, "
    "first_load date, last_load date, n_lines bigint",
    combine=_combine_profiles,
)
LOCATION_HISTORY = Table(
    "location_history",
    "handle string, version int, location string, valid_from date, valid_to date",
    combine=location_versions,
)
