"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score version kept lines found line numbers others parts windows row position redacted "
    "secrets ids pieces fingerprint n_lines n_removed n_words host digest component_id _salt col"
).split()


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate synthetic words, with shorter words recurring more often."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]


def generate_sentences(rng: Random, n_sentences: int, separator: str = " ") -> str:
    """Generate synthetic sentences of five to fourteen words."""
    return separator.join(
        " ".join(generate_words(rng, rng.randrange(5, 15))).capitalize() + "."
        for _ in range(n_sentences)
    )


def mutate_words(rng: Random, words: Sequence[str], n_changes: int) -> list[str]:
    """Return a copy of ``words`` with ``n_changes`` randomly chosen words replaced."""
    mutated = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        mutated[index] = f"x{rng.randrange(10**6)}"
    return mutated


LONG_TEXT = generate_sentences(Random(0), 12_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  spaces ,\ttab \n\n \r\nend ",
    "Émile's naïve 🙂 café\u00a0 x\u2003 y\u0085 z \u3000 ﬁn",
    "a\n <|endoftext|> b<|endoftext|> <s> <unk>",
    "漢字かな交じり文。▁ ▁x \x00\x1c \x0b\x0c",
    "z" * 5_000,
    LONG_TEXT,
]

# Edge-case texts with unique ids, then a duplicate row, a duplicate id with new text, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "no id"),
    (None, None),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name and for ``a.b``, all set to the literal ``mine``."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows with conflicting column names added."""
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA))


def packed(token_ids: Sequence[int]) -> bytes:
    """Serialise token ids as little-endian unsigned 32-bit integers."""
    return np.array(token_ids, "<u4").tobytes()
