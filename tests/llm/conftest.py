"""Shared tokenizer fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from chatterlens.llm.queries import BYTE_TOKENIZER
from chatterlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def encoder() -> DocumentEncoder:
    return DocumentEncoder(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that encodes a whole document in one ``Tokenizer.encode`` call."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
