"""Decode HTML entities in post text and backslash escapes in profile locations.

Both decoders split the text into escape sequences and literal segments with a single regex and
translate each segment once, which prevents double decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from html.entities import entitydefs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from chatterlens.functions.text import blank_non_letters, remove_literal
from chatterlens.functions.values import ColumnOrName, collection_literal

_HTML4_ENTITIES = {f"&{name};": character for name, character in entitydefs.items()}

# Decimal or hex values of high (55296 to 56319) and low (56320 to 57343) surrogates.
_HIGH_SURROGATE = (
    r"0*(?:5529[6-9]|55[3-9]\d\d|56[0-2]\d\d|563[01]\d)|x0*d[89ab]\p{XDigit}{2}"
)
_LOW_SURROGATE = r"0*(?:563[2-9]\d|56[4-9]\d\d|57[0-2]\d\d|573[0-3]\d|5734[0-3])|x0*d[c-f]\p{XDigit}{2}"
_ENTITY_SEGMENT_PATTERN = (
    rf"[^&]+|&#(?i:{_HIGH_SURROGATE});&#(?i:{_LOW_SURROGATE});|&#?[0-9A-Za-z]+;|&"
)

# Escape sequences for control characters.
_CONTROL_ESCAPES = {r"\b": "\b", r"\t": "\t", r"\n": "\n", r"\f": "\f", r"\r": "\r"}
_ESCAPED_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE_SEGMENT_PATTERN = rf"(?s)[^\\]+|{_ESCAPED_SURROGATE_PAIR}|\\u.{{0,4}}|\\.?"
_INVALID_ESCAPE_PATTERN = r"(?s)(?<!\\)(?:\\\\)*+\\u(?!\p{XDigit}{4}).{4}"

# Replaces unpaired surrogates, which UTF-8 cannot encode.
_REPLACEMENT_CHARACTER = "\ufffd"


def decode_entities(text: Column) -> Column:
    """Decode HTML 4 named entities and numeric references up to 65535, terminated by ``;``.

    Other text is unchanged. Two references that form a surrogate pair decode to a single
    replacement character.
    """

    def decode_segment(segment: Column) -> Column:
        decimal = regexp_extract(segment, r"\A&#0*([0-9]{1,5});", 1)
        hexadecimal = regexp_extract(segment, r"\A&#[xX]0*(\p{XDigit}{1,4});", 1)
        digits = when(hexadecimal != "", conv(hexadecimal, 16, 10)).when(
            decimal != "", decimal
        )
        decoded = when(
            segment.startswith("&#"), _decode_utf16_unit(digits.cast("int"))
        ).when(segment.startswith("&"), _map_lookup(_HTML4_ENTITIES, segment))
        return coalesce(decoded, segment)

    return _translate_segments(text, _ENTITY_SEGMENT_PATTERN, decode_segment)


def decode_escapes(text: Column) -> Column:
    r"""Decode ``\uXXXX`` and control escapes and drop any other backslash.

    Return null if ``\u`` is followed by four characters that are not all hex digits. A truncated
    ``\u`` escape at the end of the text is dropped.
    """

    def decode_segment(segment: Column) -> Column:
        digits = remove_literal(segment, r"\u")
        return (
            when(~segment.startswith("\\"), segment)
            .when(
                ~segment.startswith(r"\u"),
                coalesce(
                    _map_lookup(_CONTROL_ESCAPES, segment), substring(segment, 2, 1)
                ),
            )
            .when(length(digits) == 8, decode(unhex(digits), "UTF-16BE"))
            .when(
                length(digits) == 4,
                _decode_utf16_unit(conv(digits, 16, 10).cast("int")),
            )
            .otherwise("")
        )

    return when(~text.contains("\\"), text).when(
        ~text.rlike(_INVALID_ESCAPE_PATTERN),
        _translate_segments(text, _ESCAPE_SEGMENT_PATTERN, decode_segment),
    )


def clean_post_text(text: ColumnOrName) -> Column:
    """Lowercase, decode entities, remove apostrophes, then replace each non-letter with a space."""
    return blank_non_letters(_decode_post_text(text))


def clean_post_length(text: ColumnOrName) -> Column:
    """Return the length of the :func:`clean_post_text` result.

    Replacing non-letters with spaces preserves the length, so that step is skipped.
    """
    return length(_decode_post_text(text))


def normalise_location(raw: Column) -> Column:
    """A location key of letters and underscores: ``"St. Louis MO"`` gives ``St__Louis_MO``."""
    letters = blank_non_letters(remove_literal(decode_escapes(raw), '"'))
    return replace(trim(letters), lit(" "), lit("_"))


def _decode_post_text(text: ColumnOrName) -> Column:
    return remove_literal(decode_entities(lower(text)), "'")


def _translate_segments(
    text: Column, pattern: str, translate: Callable[[Column], Column]
) -> Column:
    return array_join(
        transform(regexp_extract_all(text, lit(pattern), 0), translate), ""
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(collection_literal(mapping, "map<string, string>"), key)


def _decode_utf16_unit(code_unit: Column) -> Column:
    """Decode a UTF-16 code unit to a character, or return null if the value exceeds 16 bits."""
    return (
        when(code_unit < 0x80, char(code_unit))
        .when(code_unit.between(0xD800, 0xDFFF), _REPLACEMENT_CHARACTER)
        .when(
            code_unit <= 0xFFFF,
            decode(unhex(lpad(F.hex(code_unit), 4, "0")), "UTF-16BE"),
        )
    )
