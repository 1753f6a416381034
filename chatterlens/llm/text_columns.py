"""Built-in Spark expressions for splitting text into words and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    ltrim,
    replace,
    split,
    translate,
    when,
)

from chatterlens.functions.text import contains_any

WHITE_SPACE = " \t\n\v\f\r"

_RARE_WHITE_SPACE = "\t\v\f\r"


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return split_words(replace(normalise_whitespace(text), lit("\n"), lit(" ")))


def normalise_whitespace(text: Column) -> Column:
    """Replace all ASCII whitespace except line feeds with spaces."""
    normalised = translate(text, _RARE_WHITE_SPACE, " " * len(_RARE_WHITE_SPACE))
    return when(contains_any(text, _RARE_WHITE_SPACE), normalised).otherwise(text)


def split_words(line: Column) -> Column:
    """Split a line into words on literal spaces, which is far faster in Spark than a regex."""
    return array_remove(split(line, " "), "")


def has_words(text: Column) -> Column:
    """Check whether text contains anything other than ASCII whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) != ""


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text, "\n")
