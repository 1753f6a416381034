"""Profile exports: ``Handle,Name,Location,Followers,Following``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from chatterlens.functions.decoding import normalise_location
from chatterlens.functions.text import contains_any
from chatterlens.functions.values import prevent_filter_pushdown, to_int
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ranking import first_per_key
from chatterlens.sources.handles import (
    field_from_end,
    has_handle,
    is_header,
    with_fields,
)
from chatterlens.sources.tables import read_table

# Substrings that identify a profile as being from Georgia.
GEORGIA_MARKERS = ("GA", "Georgia")

_MIN_FIELDS = 4


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Add ``handle``, ``location_raw``, ``location``, ``followers`` and ``following`` columns.

    Locations are usually a quoted ``"Town, Region"``, so the two fields before the counts are
    concatenated; a location without a comma therefore includes the name field. ``location`` is the
    normalised key, or null if it has an invalid escape sequence. For lines with fewer than four
    fields, only the handle is populated.
    """
    town, region, followers, following = (
        field_from_end(n, _MIN_FIELDS) for n in (4, 3, 2, 1)
    )
    parsed_columns = {
        "location_raw": concat(town, region),
        "followers": to_int(followers),
        "following": to_int(following),
    }
    location = prevent_filter_pushdown(normalise_location(col("location_raw")))
    return (
        with_fields(lines)
        .withColumns(parsed_columns)
        .drop("fields")
        .withColumn("location", location)
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the profile lines in ``data_dir``."""
    return parse_profiles(read_table(spark, data_dir, "profile_lines"))


def real_profiles(profiles: DataFrame) -> DataFrame:
    """Filter out headers and rows without a handle."""
    return profiles.filter(has_handle())


def filter_with_location(profiles: DataFrame) -> DataFrame:
    """Keep non-header rows with a non-null location. Empty locations and handles are allowed."""
    return profiles.filter(~is_header() & col("location").isNotNull())


def homes(profiles: DataFrame) -> DataFrame:
    """Return each handle's home ``location``, taken from its first line that has a location."""
    locations = filter_with_location(profiles).select("handle", "line_id", "location")
    return first_per_key(locations, ["handle"], ["line_id"]).drop("line_id")


def join_home_location(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each tweet to its author's home ``location``, dropping unmatched tweets."""
    return lookup_join(tweets, homes(profiles), ["handle"], spread_by=["line_id"])


def profile_handles(profiles: DataFrame) -> DataFrame:
    """Return the distinct handles that have a profile."""
    return real_profiles(profiles).select("handle").distinct()


def in_cohort(markers: Iterable[str] = GEORGIA_MARKERS, column: str = "line") -> Column:
    """Return a predicate for profiles that contain any of ``markers``.

    The whole line is searched by default, so the name ``MEGA`` matches the marker ``GA``. Pass
    ``column="location_raw"`` to search only the location.
    """
    return contains_any(column, markers)


def profile_faults() -> dict[str, Column]:
    """Return the validation failure conditions for parsed profile lines, most basic first."""
    return {
        "blank": col("line") == "",
        "too_few_fields": ~is_header() & col("location_raw").isNull(),
        "empty_handle": col("handle") == "",
        "bad_escape": ~is_header() & col("location").isNull(),
    }
