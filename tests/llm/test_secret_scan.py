"""Tests for secret scanning. All keys and passwords here are synthetic and grant no access."""

import random
import re
import string
from hashlib import sha256

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, write_documents
from tillworks.llm import queries
from tillworks.llm.secret_scan import (
    NoveltyConfig,
    SecretScanner,
    find_secrets,
    learn_identifiers,
    redact_secrets,
)

SECRET_KINDS = ("assign", "access", "hex")
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
RANDOM_KEY = "q7Zr2LxV9mKd4TfWb8NcY1sGh6Pj3EuA"
SAMPLE_CODE = """def connect(options):
    retry_backoff_multiplier = options.get("retry_backoff_multiplier", 2)
    headers = {"Authorization": "Bearer %s"}
    return open_session(options.host, headers, retry_backoff_multiplier)
"""
PATTERN_CASES = [
    '😀 PassWord\' :  "hunter2+/" and apikey=12345',
    "token=token: abcdefgh",
    "to\u212aen = abcdefgh api_key\t=abcdefgh",
    "AKIA" + "X" * 15 + " AKIAAKIA" + "7" * 12,
    "f" * 23 + " " + "0" * 24 + " secret=" + "ab" * 20,
    f"the key is {RANDOM_KEY}",
]


def reference_spans(text: str) -> list[str]:
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = zip(
        SECRET_KINDS,
        (assign_regex, "AKIA[A-Z0-9]+", "[0-9a-f]+"),
        (2, 0, 0),
        (6, 20, 24),
    )
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_novel_secrets(
    text: str, scanner: SecretScanner = SecretScanner(NoveltyConfig())
) -> list[str]:
    return [
        text[start:end] for kind, start, end in scanner.spans(text) if kind == "novel"
    ]


def test_report_matches_reference_on_sample_and_edge_cases(
    spark, tmp_path, sample_rows
):
    rows = [*sample_rows, *enumerate([*PATTERN_CASES, None], -10)]
    report = queries.secret_spans(spark, write_documents(tmp_path, rows)).collect()
    text_by_id = dict(rows)
    assert len(report) == len(rows)
    for row in report:
        base_spans = reference_spans(text_by_id[row.doc_id] or "")
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in SECRET_KINDS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        novel_spans = (
            ["novel:11:43"] if text_by_id[row.doc_id] == PATTERN_CASES[-1] else []
        )
        assert row.spans == ",".join(base_spans + novel_spans)


@pytest.mark.parametrize("alphabet", [BASE64_ALPHABET, "0123456789ABCDEF"])
def test_detects_random_keys_in_sensitive_context(alphabet):
    rng = random.Random(11)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 64))) for _ in range(300)]
    assert sum(
        find_novel_secrets(SAMPLE_CODE % key) == [key] for key in keys
    ) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "name",
    [
        "retry_backoff_multiplier",
        "YOUR_ACCESS_TOKEN_HERE",
        "replace-with-your-secret-value",
        "getDefaultCredentialsProvider",
        "x" * 40,
        "abcdefghijklmnop0123456789",
    ],
)
def test_ignores_identifiers_and_placeholders(name):
    assert find_novel_secrets(SAMPLE_CODE % name) == []


def test_candidates_require_sensitive_context():
    assert (
        find_novel_secrets(f"commit {RANDOM_KEY} by the author {RANDOM_KEY[::-1]}")
        == []
    )
    assert find_novel_secrets(f"postgres://admin:{RANDOM_KEY}@db.test") == [RANDOM_KEY]
    assert (
        find_novel_secrets(f"key {RANDOM_KEY}, again key {RANDOM_KEY}")
        == [RANDOM_KEY] * 2
    )


def random_base64_parts(*lengths: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(BASE64_ALPHABET, k=length)) for length in lengths]


def make_private_key(lines: list[str], line_break: str = "\n") -> str:
    return line_break.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


@pytest.mark.parametrize(
    "line_break", ["\n", "\r\n", "\n    ", "\\n", "\\r\\n"], ids=repr
)
@pytest.mark.parametrize("last", [4, 15, 40])
def test_detects_every_private_key_line(line_break, last):
    lines = random_base64_parts(*[64] * 25, last)
    detected = " ".join(find_novel_secrets(make_private_key(lines, line_break)))
    assert [detected.count(line) for line in lines] == [1] * len(lines)


def test_detects_every_token_segment():
    header, _, signature = parts = random_base64_parts(52, 80, 43)
    assert find_novel_secrets(SAMPLE_CODE % ".".join(parts)) == parts
    assert find_novel_secrets(SAMPLE_CODE % f"{header}.e30.{signature}") == [
        header,
        signature,
    ]


def test_sensitive_context_ends_after_secret():
    first, second = random_base64_parts(64, 64)
    assert find_novel_secrets(f"key {first}\n{second} in commit {RANDOM_KEY}") == [
        first,
        second,
    ]
    assert find_novel_secrets(
        SAMPLE_CODE % f"{first}\ngetDefaultCredentialsProvider"
    ) == [first]
    assert find_novel_secrets(f" {first}\n{second}") == []


def test_multipart_secrets_are_fully_redacted(spark):
    token = "Bearer " + ".".join(random_base64_parts(36, 80, 43))
    docs = corpus(
        spark, [(1, make_private_key(random_base64_parts(64, 64, 64, 8))), (2, token)]
    )
    masked = [(1, make_private_key(["#"] * 3)), (2, "Bearer #.#.#")]
    assert_rows_equal(redact_secrets(docs, mask="#").select("doc_id", "text"), masked)


def test_learns_corpus_identifiers_but_not_leaked_keys(spark):
    name = "zugangsberechtigung_verwaltung"
    rows = [(n, f"zugangs berechtigung verwaltung {RANDOM_KEY}") for n in range(5)]
    scanner = SecretScanner(
        NoveltyConfig(learn_identifiers(corpus(spark, EDGE_CASE_ROWS + rows)))
    )
    assert find_novel_secrets(f"key: {name}") == [name]
    assert find_novel_secrets(f"key: {name} key: {RANDOM_KEY}", scanner) == [RANDOM_KEY]


def test_redaction_changes_only_secrets(spark):
    two_secrets = f'a token = "{"ab" * 20}", key {RANDOM_KEY}.'
    secret_rows = [(20, two_secrets), (21, LONG_TEXT + " passwd:123456")]
    docs = corpus(spark, EDGE_CASE_ROWS + secret_rows)
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns
    masked = [(20, 'a #", key #.'), (21, LONG_TEXT + " #")]
    assert_rows_equal(redacted_df.select("doc_id", "text"), EDGE_CASE_ROWS + masked)
    counts_df = find_secrets(docs).selectExpr("doc_id", "size(spans)")
    assert_rows_equal(
        counts_df, [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (20, 3), (21, 1)]
    )


def test_handles_empty_input(spark):
    empty_df = corpus(spark, [])
    assert learn_identifiers(empty_df) == []
    assert find_secrets(empty_df).isEmpty() and redact_secrets(empty_df).collect() == []
