"""Tests for secret scanning: pattern matching and error rates. All keys and passwords are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeworks.llm.randomness import ENCODINGS, run_randomness_tests
from lakeworks.llm.secret_scan import scan_secrets
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, evaluate_column
from tests.support import assert_rows

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
WORDS = "get set user name file path read write buffer stream request handler factory config index value table".split()


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_patterns(documents):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "paſſword",
        "Secret",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        *"=: \"'é🚗\n-",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    actual = evaluate_column(
        scan_secrets(documents(*texts)),
        F.filter("spans", lambda span: span["kind"] != "random"),
    )
    assert [list(map(tuple, spans)) for spans in actual] == [
        plain_spans(text or "") for text in texts
    ]
    assert {span.kind for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_among_identifiers_with_high_recall_and_precision(
    documents,
):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in [32, 40, 64] * 8
    ]
    styles = ("".join, "_".join, "/".join, lambda words: "".join(words) + "2024")
    names = [
        style([word.title() for word in rng.sample(WORDS, n)])
        for style in styles
        for n in [5, 8] * 200
    ]
    actual = evaluate_column(
        scan_secrets(documents(*(f"é {token}." for token in keys + names))),
        col("spans"),
    )
    flagged = [
        ("random", 2, 2 + len(token)) in spans
        for token, spans in zip(keys + names, actual)
    ]
    assert sum(flagged[: len(keys)]) >= 0.93 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.02 * sum(flagged)


def test_detects_key_in_url_path(documents):
    key = "q7Zk2LpX9vB4nT1cW8yHs3Df6Gj0RmEa"
    text = f"https://files.example/shared/shared/documents/settings/settings/{key}/settings"
    [[(kind, start, end)]] = evaluate_column(
        scan_secrets(documents(text)), col("spans")
    )
    assert (kind, text[start:end]) == ("random", key)


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("aZ3aZ3Za3aZ3aZ33aZa3ZaZ3", "uniformity"),
        ("qwhzkxbvmdrtyjplcfngsueaqkxvrtjlfgea0", "runs"),
        ("0123456789abcdeffedcba9876543210", "serial_correlation"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(token, test):
    result = run_randomness_tests(token)
    assert getattr(result, test) > 3.8 and result.p_value == 1


def test_infers_smallest_encoding_and_returns_none_for_unencoded_tokens():
    encodings = {"0af3": "hex", "AZ27": "base32", "az09": "base36", "aZ0+": "base64"}
    assert {
        token: run_randomness_tests(token).encoding for token in encodings
    } == encodings
    assert [
        run_randomness_tests(token)
        for token in ("onlysmallletters", "1234567890", "a+b_C")
    ] == [None] * 3


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(frame):
    rows = [(None, "token=madeup", "x", "y"), (1, None, "x", "y"), (1, None, "x", "y")]
    docs = frame(f"{DOCUMENTS_SCHEMA}, spans string, band string", *rows)
    expected = [(None, "y", [("assign", 0, 12)]), (1, "y", []), (1, "y", [])]
    assert_rows(scan_secrets(docs, keep=["doc_id", "spans", "band"]), expected)
    assert scan_secrets(frame(DOCUMENTS_SCHEMA)).isEmpty()
