"""Tests for secret scanning and the scan ledger. All credentials are fake test values."""

import hashlib
import re
from collections import Counter

from kerbside.llm import queries
from kerbside.llm.secrets import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpus import (
    count_occurrences,
    make_document,
    read_rows,
    make_documents_df,
    write_corpus,
)

ACCESS_KEY = "AKIA" + "MADEUP0" * 3
HEX = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

EDGE_CASE_TEXTS = [
    f'😀 "Api_Key" : "{HEX}" é {ACCESS_KEY}{HEX}',
    "token: token: abcdefgh",
    "paſſword=abcdefgh to\u212aen=abcdefgh PASSWD=12345 secret=123456",
    f"{ACCESS_KEY[:19]} {HEX[:23]} {HEX[:24]} AKIA{ACCESS_KEY[:16]}",
    "filler " * 200_000 + "password=at-the-end",
]


def _expected_findings(corpus_dir):
    for doc_id, text, *_ in read_rows(corpus_dir, "documents"):
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        spans = ",".join(span for *_, span in matches)
        ranks = [rank for _, rank, _ in matches]
        yield doc_id, *map(ranks.count, range(3)), hashlib.sha256(
            spans.encode()
        ).hexdigest(), spans


def test_query_matches_reference_regexes(spark, corpus):
    assert count_occurrences(queries.secret_scan(spark, corpus)) == Counter(
        _expected_findings(corpus)
    )


def test_scan_handles_boundaries_case_and_unicode(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)] * 2,
    )
    assert count_occurrences(queries.secret_scan(spark, corpus_dir)) == Counter(
        _expected_findings(corpus_dir)
    )


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rules, *rows):
        history_df = spark.createDataFrame(
            rows, "path string, revision int, text string"
        )
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
        results = ledger.scan(history_df, ["path", "revision"]).collect()
        pair_count = ledger.entries().selectExpr("sum(size(versions))").first()[0]
        return pair_count, {
            (path, revision): [f.kind for f in findings]
            for path, revision, findings in results
        }

    text_with_secrets = f"{ACCESS_KEY} pin 1234"
    initial_rows = [
        ("a", 1, text_with_secrets),
        ("a", 2, "clean"),
        ("b", 1, text_with_secrets),
    ]
    expected = {("a", 1): ["access"], ("a", 2): [], ("b", 1): ["access"]}
    assert scan(BASE_RULES, *initial_rows) == (2 * 3, expected)

    new_rows = [("c", 1, text_with_secrets), ("b", 2, HEX)]
    assert scan(BASE_RULES, *new_rows) == (
        3 * 3,
        {("c", 1): ["access"], ("b", 2): ["hex"]},
    )

    updated_rules = [BASE_RULES[0], SecretRule("pin", r"pin (\d+)", group=1)]
    expected = {("a", 1): ["pin"], ("a", 2): [], ("b", 1): ["pin"]}
    assert scan(updated_rules, *initial_rows) == (3 * 3 + 2, expected)


def test_redaction_replaces_only_secrets(spark, tmp_path):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'é😀 token = "{HEX}" and {ACCESS_KEY}.': 'é😀 token = "[REDACTED]" and [REDACTED].',
        f"before\n{private_key}\nafter": "before\n[REDACTED]\nafter",
        "db://me:not-real@host/ ghp_" + "X" * 36: "db://me:[REDACTED]@host/ [REDACTED]",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20} xoxb-{'Q' * 20}": "[REDACTED] [REDACTED]",
        "a password is no secret": "a password is no secret",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(spark, list(cases))
    ledger = SecretLedger(spark, str(tmp_path))
    redacted_df = ledger.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert dict(redacted_df.select("doc_id", "text").collect()) == dict(
        enumerate(cases.values())
    )
    assert ledger.scan(redacted_df).filter("size(findings) > 0").isEmpty()
