"""Dumps of a Q&A site's post history: one ``<row name="value" ... />`` element per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    get,
    lit,
    regexp_extract_all,
    reverse,
    struct,
    substring_index,
    transform,
)

from chatterlens.functions.values import (
    ColumnOrName,
    prevent_filter_pushdown,
    fingerprint,
    first_matching_label,
    to_id,
    to_utc_time,
)
from chatterlens.sources.tables import read_table

# PostHistoryTypeId values. They are compared as strings, so "01" is not a question.
QUESTION, RESPONSE, TAGS = "1", "2", "3"
QUESTION_EDIT = "4"
RESPONSE_EDIT = "5"
TAGS_EDIT = "6"
CLOSED, REOPENED, DELETED = "10", "11", "12"
MAINTENANCE_TYPES = (
    TAGS,
    QUESTION_EDIT,
    RESPONSE_EDIT,
    TAGS_EDIT,
    CLOSED,
    REOPENED,
    DELETED,
)

# XML attributes extracted as columns.
ATTRIBUTES = ("Id", "PostId", "PostHistoryTypeId", "UserId", "CreationDate", "Text")

_ATTRIBUTE_PATTERN = r'\s([^ \t\n\x0B\f\r="]+="(?!" ?/>\s*\z)[^"]*)"'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}"


def with_attributes(lines: DataFrame) -> DataFrame:
    """Drop null lines and add ``attributes``, the ``(name, value)`` pairs in reverse order.

    Lines need not be well-formed, so a truncated line keeps its complete attributes. Values stay
    escaped, and an empty attribute right before the closing ``/>`` is treated as missing.
    """
    attributes = transform(
        reverse(regexp_extract_all("line", lit(_ATTRIBUTE_PATTERN), 1)),
        lambda match: struct(
            substring_index(match, "=", 1).alias("name"),
            substring_index(match, '"', -1).alias("value"),
        ),
    )
    non_null_lines = lines.filter(col("line").isNotNull())
    return non_null_lines.withColumn("attributes", prevent_filter_pushdown(attributes))


def attribute(name: str) -> Column:
    """Return the line's last value for ``name`` from ``attributes``, or null if it is missing."""
    position = array_position("attributes.name", name).cast("int")
    return get("attributes", position - 1)["value"]


def parse_posts(lines: DataFrame) -> DataFrame:
    """Add the ids, ``type_id``, ``user_id``, ``creation_date``, ``created`` and ``text``."""
    row_id, post_id, type_id, user_id, creation_date, text = map(attribute, ATTRIBUTES)
    columns = {
        "row_id": to_id(row_id),
        "post_id": to_id(post_id),
        "type_id": type_id,
        "user_id": user_id,
        "creation_date": creation_date,
        "created": to_utc_time(creation_date, _TIMESTAMP_PATTERN),
        "text": text,
    }
    return with_attributes(lines).withColumns(columns)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the post history dump in ``data_dir``."""
    return parse_posts(read_table(spark, data_dir, "post_lines"))


def real_posts(posts: DataFrame) -> DataFrame:
    """Return rows of any type that have a user, text and a valid timestamp."""
    return posts.dropna(subset=["user_id", "text", "created"])


def extract_thread_events(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return rows with a post id and timestamp, deduplicated by line to the lowest ``line_id``.

    Only ids, type, timestamp and the extra ``columns`` are shuffled; a hash replaces the raw line.
    """
    events = posts.dropna(subset=["post_id", "created"]).select(
        "line_id",
        fingerprint("line").alias("fingerprint"),
        "post_id",
        "type_id",
        "user_id",
        "created",
        *columns,
    )
    duplicate_groups = events.groupBy(*events.drop("line_id").columns)
    return duplicate_groups.agg(F.min("line_id").alias("line_id")).drop("fingerprint")


def is_type(*type_ids: str) -> Column:
    """Check whether a row's ``type_id`` is one of ``type_ids``."""
    return col("type_id").isin(*type_ids)


def extract_tags() -> Column:
    """Extract the distinct tags from the XML-escaped ``text`` of a tag event."""
    return array_distinct(regexp_extract_all("text", lit("&lt;([^&]+)&gt;"), 1))


def type_label() -> Column:
    """Return ``Question`` or ``Response``, or null for any other type."""
    return first_matching_label(
        {"Question": is_type(QUESTION), "Response": is_type(RESPONSE)}
    )


def post_faults() -> dict[str, Column]:
    """Return data quality failure conditions by name. XML prolog and wrapper lines are valid."""
    line = col("line")
    is_row = line.contains("<row")
    is_closed = line.endswith("/>") | line.rlike(r"/>\s+\z")
    return {
        "blank": line == "",
        "cut_off": is_row & ~is_closed,
        "bad_date": is_row & col("creation_date").isNotNull() & col("created").isNull(),
    }
