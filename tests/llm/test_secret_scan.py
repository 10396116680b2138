"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import string

import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tillwatch.llm import queries, recipe
from tillwatch.sources.folder import table_path

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "q7Zx2LmV9tRk4WbN8cYh3JdP"
DIGEST = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture(scope="module")
def scanner():
    return recipe.create_secret_scanner()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 PassWord = 'hunter2'", [("assign", 2, 21)]),
        ('"apikey":"abcdef" api_key:abcde', [("assign", 1, 16)]),
        ("token=token: abcdefgh", []),
        ("ſecret=abcdefgh token\t=abcdefgh", []),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"{DIGEST[:24]} {DIGEST[:19]}", [("hex", 0, 24)]),
        (f"token={DIGEST}", [("assign", 0, 46), ("hex", 6, 46)]),
        (f"Bearer {RANDOM_KEY}==.", [("random", 7, 33)]),
        (f"secret={RANDOM_KEY}", [("assign", 0, 31)]),
    ],
)
def test_find_returns_secret_types_and_spans(scanner, text, expected):
    assert scanner.find(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        DIGEST.upper(),
        "order/3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2025-03-20_04-15-00/0-1-2",
        "AbstractSingletonProxyFactoryBean",
        "src/main/resources/application_v2",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 80,
    ],
)
def test_ignores_digests_identifiers_and_long_words(scanner, harmless):
    assert scanner.find(f"see {harmless} here") == []


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ],
    ids=["64", "36"],
)
def test_detects_random_keys_with_high_recall(scanner, alphabet):
    rng = random.Random(10)
    assert (
        sum(
            bool(scanner.find("".join(rng.choices(alphabet, k=32)))) for _ in range(500)
        )
        >= 490
    )


def test_fully_scans_and_redacts_edge_case_and_long_documents(spark, scanner):
    long_text = generate_text(random.Random(11), 300_000)
    redactions = {
        f"{long_text} {RANDOM_KEY}": f"{long_text} [REDACTED]",
        f"token={DIGEST} and {ACCESS_KEY}!": "[REDACTED] and [REDACTED]!",
        "0" * 100_000: "[REDACTED]",
    }
    rows = [
        (doc_id, text, -1)
        for doc_id, text in [
            *EDGE_CASE_DOCUMENTS,
            *enumerate(redactions),
            (4, "z" * 100_000),
        ]
    ]
    documents_df = create_documents_df(spark, rows, ", n_chars long")
    counts_df = scanner.scan(documents_df).selectExpr("doc_id", "size(findings)")
    assert_rows(
        counts_df,
        [(doc_id, {0: 1, 1: 3, 2: 1}.get(doc_id, 0)) for doc_id, _, _ in rows],
    )

    redacted_df = scanner.redact(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    assert_rows(
        redacted_df.filter("new = 'clash'").select("doc_id", "text", "n_chars"),
        [
            (
                (n, redactions[text], len(redactions[text]))
                if text in redactions
                else (n, text, -1)
            )
            for n, text, _ in rows
        ],
    )


def test_empty_input_returns_no_rows(spark, scanner):
    assert (
        scanner.scan(create_documents_df(spark, [])).collect()
        == scanner.redact(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_hashes_pattern_matches_and_lists_all_findings(spark, tmp_path):
    rows = [(1, f"{RANDOM_KEY} token={DIGEST}"), (2, None)]
    create_documents_df(spark, rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    pattern_spans = "assign:25:71,hex:31:71"
    assert_rows(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"random:0:24,{pattern_spans}",
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ],
    )


def test_synthetic_sample_words_are_not_flagged_as_random_strings(spark, sample_dir):
    spans = [row.spans for row in queries.secret_findings(spark, sample_dir).collect()]
    assert any(spans) and not any("random" in doc_spans for doc_spans in spans)
