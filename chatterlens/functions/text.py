"""Column expressions for extracting tokens, words, hashtags and mentions.

A *token* is a sequence of characters other than space, tab, line feed, carriage return and form
feed. A *word* is a sequence of ASCII letters after apostrophes are removed, so ``can't`` becomes
the single word ``cant``.

Character classes list their members instead of using ranges. Java tests a plain list with one
table lookup but a union of ranges with a chain of calls, which measured up to twenty times slower.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)

from chatterlens.functions.values import ColumnOrName, as_column

TOKEN_DELIMITERS = " \t\n\r\f"
_TOKEN_CHARACTER = r"[^ \t\n\r\f]"
_DIGITS_AND_A_TO_Z = rf"{digits}{ascii_letters}\[\\\]\^_`"


def escape_regex(text: str) -> str:
    """Escape ``text`` to match literally in a Java regex, including inside a character class."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


def remove_literal(text: ColumnOrName, literal: str) -> Column:
    """Remove every occurrence of ``literal`` from ``text``."""
    return replace(text, lit(literal))


def contains_any(text: ColumnOrName, literals: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literals (case-sensitive)."""
    return reduce(
        or_, (as_column(text).contains(literal) for literal in literals), lit(False)
    )


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` into tokens, preserving their order."""
    return regexp_extract_all(text, lit(f"{_TOKEN_CHARACTER}+"), 0)


def token_search_pattern(term: str) -> str:
    """Build a regex that matches exactly once in each token containing the literal ``term``.

    Each match consumes the rest of its token, so matches can be counted without a token array.
    """
    if not term:
        return f"{_TOKEN_CHARACTER}+"
    if any(delimiter in term for delimiter in TOKEN_DELIMITERS):
        return r"\A(?!)"
    return f"{escape_regex(term)}{_TOKEN_CHARACTER}*"


def words(text: ColumnOrName) -> Column:
    """Extract lowercased words from ``text``, preserving their order."""
    return _lowercase_elements(
        regexp_extract_all(remove_literal(text, "'"), lit(f"[{ascii_letters}]+"), 0)
    )


def word_count(text: ColumnOrName) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(f"[{ascii_letters}][{ascii_letters}']*"))


def alnum_word_count(text: ColumnOrName) -> Column:
    """Count words for the cohort reports, treating digits and ``A`` to ``z`` as word characters.

    That range includes square brackets, backslash, caret, underscore and backtick.
    """
    return regexp_count(text, lit(f"[{_DIGITS_AND_A_TO_Z}][{_DIGITS_AND_A_TO_Z}']*"))


def hashtags(text: ColumnOrName) -> Column:
    """Extract lowercased hashtags without the ``#``, keeping duplicates."""
    return _lowercase_elements(regexp_extract_all(text, lit(r"#(\w+)"), 1))


def mentions(text: ColumnOrName) -> Column:
    """Extract mentioned handles without the ``@``, preserving case and duplicates."""
    return regexp_extract_all(text, lit(r"@(\w+)"), 1)


def strip_mentions_and_links(text: ColumnOrName) -> Column:
    """Replace mentions and URLs with spaces so they are not treated as words."""
    return regexp_replace(text, r"@\w+|https?://\S+", " ")


def blank_non_letters(text: ColumnOrName) -> Column:
    """Replace each character that is not an ASCII letter with a space."""
    return regexp_replace(text, f"[^{ascii_letters} ]", " ")


def sanitise(text: ColumnOrName) -> Column:
    """Keep only ASCII letters, digits, commas and spaces, so ``:`` is safe as a delimiter."""
    return regexp_replace(text, f"[^{ascii_letters}{digits}, ]+", "")


def _lowercase_elements(strings: Column) -> Column:
    """Lowercase each array element.

    Apply this after matching, because a few non-ASCII uppercase letters lowercase to ASCII.
    """
    return transform(strings, lambda string: lower(string))
