"""Tests for pattern-based and compression-based secret detection. All credentials are fake."""

from __future__ import annotations

from base64 import b64encode
from hashlib import sha256
from random import Random
from string import ascii_letters, digits
from textwrap import wrap

import pytest

from chatterlens.llm.queries import secret_spans
from chatterlens.llm.secret_scan import SecretScanner, redact_secrets, with_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_sentences,
)
from tests.support import collect_sorted_rows, write_data_folder

HEX_SECRET = "0f3a9c41d27be8650f3a9c41"
AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zr2LxV9wKd4TnB8mYc"
SAMPLE_CODE = (
    "def connect(config):\n    client = HttpClient(config.endpoint_v2_primary, retries=3)\n"
    * 3
)


def found(text: str) -> list[tuple[str, str]]:
    (secrets,) = SecretScanner().scan([text])
    return [(secret.kind, text[secret.start : secret.end]) for secret in secrets]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 é API_KEY\' :  "abc.d=" x', [("assign", "abc.d=")]),
        ("password=abcde", []),
        ("token=token=abcdef", [("assign", "token=abcdef")]),
        ("token: token = abcdef", []),
        ("paſsword=abcdef to\u212aen=abcdef secret\t=abcdef", []),
        (f"x{AWS_ACCESS_KEY} {AWS_ACCESS_KEY[:-1]}", [("access", AWS_ACCESS_KEY)]),
        (f"{HEX_SECRET[:-1]} g{HEX_SECRET}G", [("hex", HEX_SECRET)]),
        (f'token = "{HEX_SECRET}"', [("assign", HEX_SECRET), ("hex", HEX_SECRET)]),
        (
            f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
        (
            f"db://reader:{HIGH_ENTROPY_TOKEN}@example.com",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
        (
            f"auth {HIGH_ENTROPY_TOKEN} and again auth {HIGH_ENTROPY_TOKEN}.",
            [("novel", HIGH_ENTROPY_TOKEN)] * 2,
        ),
        (f"the build id is {HIGH_ENTROPY_TOKEN}", []),
        (f"the key\n{HIGH_ENTROPY_TOKEN}", []),
        (f"api_key:\n{HIGH_ENTROPY_TOKEN}", [("novel", HIGH_ENTROPY_TOKEN)]),
        (
            f"secret_value = (\r\n\r\n{' ' * 60}'{HIGH_ENTROPY_TOKEN}')",
            [("novel", HIGH_ENTROPY_TOKEN)],
        ),
        (f"token: >-\n  {HIGH_ENTROPY_TOKEN}", [("novel", HIGH_ENTROPY_TOKEN)]),
        (f"api_key: none\n{HIGH_ENTROPY_TOKEN}", []),
        (f"api_key:\nnone\n{HIGH_ENTROPY_TOKEN}", []),
    ],
)
def test_detects_expected_spans(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "value",
    ["config.endpoint_v2_primary", "xxxx0000xxxx0000xxxx", "defaultSessionToken2"],
)
def test_ignores_compressible_identifiers_and_placeholders(value):
    assert found(f"{SAMPLE_CODE}    auth = {value}\n{SAMPLE_CODE}") == []


@pytest.mark.parametrize(
    "surroundings", ["", SAMPLE_CODE, generate_sentences(Random(1), 9)]
)
def test_detects_random_credentials_in_any_context(surroundings):
    rng = Random(2)
    for length in range(16, 64):
        secret = "".join(rng.choices(ascii_letters + digits, k=length))
        assert found(f"{surroundings} bearer {secret} {surroundings}") == [
            ("novel", secret)
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n    ", "\\n", " "])
@pytest.mark.parametrize("last", ["-----END PRIVATE KEY-----", ""])
def test_detects_every_line_of_pem_body(line_end, last):
    # Fake key with a low-entropy first line and a short last line.
    body = wrap(b64encode(bytes(48) + Random(3).randbytes(48 * 50 + 4)).decode(), 64)
    block = line_end.join(["-----BEGIN PRIVATE KEY-----", *body, last])
    assert found(f"{block}\nthe build id is {HIGH_ENTROPY_TOKEN}") == [
        ("novel", line) for line in body
    ]


def test_ignores_placeholder_in_pem_block():
    assert (
        found(
            f"-----BEGIN PRIVATE KEY-----\n{'x0' * 32}\nTODO\n-----END PRIVATE KEY-----"
        )
        == []
    )


def test_repeated_keywords_do_not_cause_quadratic_scan():
    assert found("key" * 300_000) == []


def test_redacts_overlapping_spans_and_secret_at_end_of_long_text(spark):
    texts = [
        f'é token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}',
        f"{LONG_TEXT} bearer {HIGH_ENTROPY_TOKEN}",
    ]
    assert collect_sorted_rows(redact_secrets(documents(spark, texts))) == [
        (0, 'é token = "[SECRET]" and [SECRET]'),
        (1, f"{LONG_TEXT} bearer [SECRET]"),
    ]


def test_edge_case_rows_pass_through_unchanged(spark):
    input_df = make_edge_case_documents(spark)
    assert collect_sorted_rows(redact_secrets(input_df)) == collect_sorted_rows(
        input_df
    )
    assert collect_sorted_rows(with_secrets(input_df).select("secrets", "score")) == [
        ([], "mine")
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(with_secrets(input_df.limit(0))) == []


def test_secret_spans_returns_spans_and_digest(spark, tmp_path):
    rows = [(1, f"token={HEX_SECRET} key {HIGH_ENTROPY_TOKEN}"), (2, None)]
    result_df = secret_spans(spark, write_data_folder(tmp_path, {"documents": rows}))
    pattern_spans = "assign:0:30,hex:6:30"
    assert collect_sorted_rows(result_df) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},novel:35:55",
            1,
        ),
        (2, 0, 0, 0, sha256().hexdigest(), "", 0),
    ]


def test_assignment_spans_start_at_key_name_and_sort_by_start_offset(spark, tmp_path):
    rows = [
        (1, '🙂 Api_Key\' : "abc.d=" token=short'),
        (2, f"{AWS_ACCESS_KEY}TOKEN={AWS_ACCESS_KEY}"),
    ]
    result_df = secret_spans(spark, write_data_folder(tmp_path, {"documents": rows}))
    expected_spans = ["assign:2:20", "access:0:25,assign:20:46,access:26:46"]
    assert collect_sorted_rows(result_df.select("doc_id", "spans", "base_sha256")) == [
        (n, spans, sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected_spans, 1)
    ]
