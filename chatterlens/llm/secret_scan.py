"""Secret detection using known patterns and a compression-based test for high-entropy strings.

A random credential shares nothing with its context, whereas an identifier or placeholder repeats
nearby code or common programming terms. Each candidate string in a sensitive context is therefore
appended to the surrounding text and compressed with Zstandard, primed with a dictionary of
identifiers. Its *novelty* is the increase in compressed size, in bytes per character of the string.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from chatterlens.functions.values import unique_column_name
from chatterlens.operators.batches import to_valid_utf8, with_batch_columns

SECRETS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: bigint, end: bigint, novelty: double, match_start: bigint>>"
)
NOVEL = "novel"

# Formats that are always reported: (regex whose last group is the secret, minimum secret length).
KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Keywords that may precede a credential, and the username that precedes a password in a URL.
SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"pass(?:w|phrase|code|\b)|pwd|secret|token|key|credential|auth(?!or(?!i[sz]))|bearer"
    r"|signature|session|cookie|private|webhook|://[^\s:/@]{1,64}:",
    re.ASCII,
)

# Terms common in non-secret values near those keywords, used as the compression dictionary.
IDENTIFIERS = """
    access account address admin algorithm api application argument authentication authorization
    bearer bucket buffer cache callback certificate changeme client config configuration connection
    content context cookie credentials current database default description development directory
    dummy encoding encrypted endpoint environment example expiration factory field filename format
    function generate handler header hostname identifier index information input instance internal
    length localhost manager message method name number object options output parameter password
    path placeholder primary private production profile property provider public redacted refresh
    replace request required resource response sample secret security server service session
    settings signature source storage string template test timeout timestamp token type undefined
    update username validate value variable version os.environ.get process.env. System.getenv
    your_api_key_here YOUR_API_KEY_HERE your-token-here 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_][A-Za-z0-9+/_.~!#$%^&*-]*[A-Za-z0-9+/_]=*"
)
_PLAIN_WORDS_PATTERN = re.compile(
    r"(?:[A-Z]?[a-z]+|[A-Z]+)(?:[-_./](?:[A-Z]?[a-z]+|[A-Z]+))*=?"
)
_NEXT_LINE_VALUE_PATTERN = re.compile(r"""[:=][ \t"'`(\[{|>+\\-]*\r?\n\s*""")
_KEY_MARKER_PATTERN = re.compile(
    r"-----? ?(BEGIN|END) [A-Z0-9 ]*KEY(?: BLOCK)? ?-----?"
)
# A full line of Base64 or, if newlines were stripped, a long run or the block's final run.
_KEY_LINE_PATTERN = re.compile(
    r"""(?:\n|\\n)[ \t"'#*>]*([A-Za-z0-9+/=]+)(?=[ \t\r]*$|["'\\])"""
    r"|([A-Za-z0-9+/=]{40,})| ([A-Za-z0-9+/=]+) ?\Z",
    re.M,
)
_TRUNCATED_KEY_PATTERN = re.compile(
    r".*(?:\n\s*(?:[A-Za-z-]+: .*|[A-Za-z0-9+/=]+[ \t\r]*$))*", re.M
)
_KIND_ORDER = {kind: rank for rank, kind in enumerate([*KNOWN_SECRET_PATTERNS, NOVEL])}


class Secret(NamedTuple):
    """A detected secret, with offsets in code points and an exclusive ``end``.

    The full match runs from ``match_start`` to ``end``. For an assignment it includes the name and
    operator before the value; otherwise it is just the secret.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Scans texts for secrets using configurable thresholds.

    A candidate has at least ``min_length`` characters, is not just plain words, and starts within
    ``reach`` characters after a sensitive keyword on the same line. If a ``:`` or ``=`` there has
    no value on that line, the search window restarts at the next non-blank text. Key blocks are
    scanned from BEGIN to END regardless of length. A candidate is compared with ``surroundings``
    characters of context on each side, and reported at ``min_novelty`` bytes per character or more.
    """

    min_novelty: float = 0.7
    min_length: int = 12
    reach: int = 40
    surroundings: int = 512
    identifiers: tuple[str, ...] = tuple(IDENTIFIERS)

    def scan(self, texts: list[str]) -> list[list[Secret]]:
        """Return the secrets in each text, sorted by start offset and then by kind."""
        case_variants = [
            s for word in self.identifiers for s in (word, word.title(), word.upper())
        ]
        dictionary = zstandard.ZstdCompressionDict(
            "_".join(case_variants).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(level=15, dict_data=dictionary)
        return [self._secrets(text, compressor) for text in texts]

    def _secrets(self, text: str, compressor: zstandard.ZstdCompressor) -> list[Secret]:
        secrets = []
        covered_mask = bytearray(len(text))
        for kind, match_start, start, end in _match_known_patterns(text):
            novelty = self._novelty(text, start, end, compressor)
            secrets.append(Secret(kind, start, end, novelty, match_start))
            covered_mask[start:end] = b"\1" * (end - start)
        key_blocks = list(_find_key_blocks(text))
        for block in key_blocks:
            for line in self._key_lines(text, *block, compressor):
                if not all(covered_mask[line.start : line.end]):
                    secrets.append(line)
                    covered_mask[line.start : line.end] = b"\1" * (
                        line.end - line.start
                    )
        for start, end in self._candidates(text, key_blocks):
            # Skip the "n" of an escaped newline so the key line after it is not reported twice.
            is_escaped_newline = text[start - 1 : start + 1] == "\\n"
            if not all(covered_mask[start + is_escaped_newline : end]):
                novelty = self._novelty(text, start, end, compressor)
                if novelty >= self.min_novelty:
                    secrets.append(Secret(NOVEL, start, end, novelty, start))
        return sorted(
            secrets, key=lambda secret: (secret.start, _KIND_ORDER[secret.kind])
        )

    def _key_lines(
        self, text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
    ) -> list[Secret]:
        """Return all lines of a key block if any of them qualifies as a novel secret.

        This also catches the key's low-entropy header and short final line.
        """
        spans = (
            line.span(line.lastindex)
            for line in _KEY_LINE_PATTERN.finditer(text, start, end)
        )
        lines = [
            Secret(NOVEL, *span, self._novelty(text, *span, compressor), span[0])
            for span in spans
        ]
        novel_lines = (
            text[line.start : line.end]
            for line in lines
            if line.novelty >= self.min_novelty
        )
        return lines if any(map(self._could_be_secret, novel_lines)) else []

    def _candidates(
        self, text: str, key_blocks: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate spans, scanning each region once even if search windows overlap."""
        cursor = 0
        for start, limit in heapq.merge(self._reaches(text), key_blocks):
            cursor = max(cursor, start)
            while partial_match := _CANDIDATE_PATTERN.search(text, cursor, limit):
                full_match = _CANDIDATE_PATTERN.match(text, partial_match.start())
                cursor = full_match.end()
                if self._could_be_secret(full_match[0]):
                    yield full_match.span()

    def _reaches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the search window after each sensitive keyword in which a candidate may start."""

        def find_window_end(start: int) -> int:
            return start + len(text[start : start + self.reach].partition("\n")[0])

        same_length_lower = text.encode("ascii", "replace").decode().lower()
        for keyword_match in SENSITIVE_CONTEXT_PATTERN.finditer(same_length_lower):
            start, limit = keyword_match.end(), find_window_end(keyword_match.end())
            operator_pos = max(
                text.rfind(":", start, limit), text.rfind("=", start, limit)
            )
            continuation = operator_pos >= 0 and _NEXT_LINE_VALUE_PATTERN.match(
                text, operator_pos
            )
            yield start, find_window_end(continuation.end()) if continuation else limit

    def _could_be_secret(self, candidate: str) -> bool:
        return len(candidate) >= self.min_length and not _PLAIN_WORDS_PATTERN.fullmatch(
            candidate
        )

    def _novelty(
        self, text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
    ) -> float:
        """Return the compressed bytes per character that a candidate adds to its context.

        Other occurrences are removed from the context so that a repeated secret is still detected.
        """
        candidate = text[start:end]
        before = text[max(start - self.surroundings, 0) : start]
        context = (text[end : end + self.surroundings] + before).replace(candidate, "")
        baseline, extended = (
            compressor.compress(s.encode()) for s in (context, context + candidate)
        )
        return max(len(extended) - len(baseline), 0) / len(candidate)


def with_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``, an array of the :class:`Secret` records in the text, sorted by start.

    The kinds are ``assign`` (the value assigned to a password, token or key), ``access`` (a cloud
    access key), ``hex`` (a long hexadecimal string) and ``novel``. Spans of different kinds may
    overlap. Rows are scanned independently, so duplicate rows and null ids are preserved; null or
    empty text yields an empty list.
    """
    return with_batch_columns(
        documents, to_valid_utf8(), _BatchScanner(scanner).spans, SECRETS_SCHEMA
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[SECRET]",
    scanner: SecretScanner = SecretScanner(),
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows are preserved, and text without secrets, including null text, is unchanged.
    """
    redacted_col = unique_column_name(documents, "redacted")
    batch_scanner = _BatchScanner(scanner, placeholder)
    scanned = with_batch_columns(
        documents, to_valid_utf8(), batch_scanner.redacted, f"{redacted_col} string"
    )
    return scanned.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


@dataclass(frozen=True)
class _BatchScanner:
    scanner: SecretScanner
    placeholder: str = ""

    def spans(self, texts: pa.Array) -> list[list]:
        return [self.scanner.scan(texts.to_pylist())]

    def redacted(self, texts: pa.Array) -> list[list]:
        """Redact each text, returning null for clean ones to avoid sending them back to the JVM."""
        strings = texts.to_pylist()
        scanned = zip(strings, self.scanner.scan(strings), strict=True)
        return [
            [
                self._without(text, secrets) if secrets else None
                for text, secrets in scanned
            ]
        ]

    def _without(self, text: str, secrets: list[Secret]) -> str:
        clean_segments, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                clean_segments.append(text[cursor : secret.start])
            cursor = max(cursor, secret.end)
        return self.placeholder.join([*clean_segments, text[cursor:]])


def _find_key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Yield each key body's span, up to its END marker or, if missing, its last key-like line."""
    for marker, next_marker in pairwise([*_KEY_MARKER_PATTERN.finditer(text), None]):
        if marker[1] == "BEGIN":
            body_span = marker.end(), next_marker.start() if next_marker else len(text)
            has_end_marker = next_marker and next_marker[1] == "END"
            yield (
                body_span
                if has_end_marker
                else _TRUNCATED_KEY_PATTERN.match(text, *body_span).span()
            )


def _match_known_patterns(text: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, match.start(), start, end
