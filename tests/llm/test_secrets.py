"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from priceloom.llm import queries
from priceloom.llm.secrets import find_secrets, redact_secrets, secret_spans
from tests.llm.helpers import (
    apply_to_texts,
    collect_by_key,
    make_documents,
    get_executed_plan,
    read_sample_rows,
    with_clashing_columns,
)

REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text):
    return [
        text[secret.start : secret.end]
        for secret in find_secrets(text, 0.5)
        if secret.kind == "literal"
    ]


FUZZ_FRAGMENTS = [
    *"=:\"' \né😀+${}\\<>/",
    "token",
    "API_KEY",
    "ſecret",
    "AKIA",
    "0123456789",
    "abc",
    "XY7",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_pattern_detectors_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        secret[:3]
        for secret in find_secrets(text, 0.5)
        if secret.kind in REFERENCE_DETECTORS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('db_pwd = "n0t real!"', ["n0t real!"]),
        ("const signingKey: string = 'k3y#made-up';", ["k3y#made-up"]),
        ('{"user": "ann", "credentials": "x9!made up"}', ["x9!made up"]),
        ("db:\n  host: example.org\n  pass: made*up1\n", ["made*up1"]),
        ("export PRIVATE_KEY=made~up~1", ["made~up~1"]),
        ('$conf[\'auth_token\'] => "m@de\\"up"', ['m@de\\"up']),
        ("pw := `made up 1`", ["made up 1"]),
        ('ssh_key = """line 1\nline 2"""', ["line 1\nline 2"]),
        ("<db><Password>m@de-up</Password></db>", ["m@de-up"]),
        ('<add key="SmtpPassword" value="m@de-up"/>', ["m@de-up"]),
        ("- name: DB_PASSWORD\n  value: m@de-up", ["m@de-up"]),
        ('dsn = "Server=db;Pwd=m@de-up;Port=1"', ["m@de-up"]),
        ('Note: pwd = "m@de-up"', ["m@de-up"]),
        ('a = "m@de-up"\nb = a\npassword = b', ["m@de-up"]),
        ('head = "m@d"\ntail = "3up"\nsecret = head + tail', ["m@d", "3up"]),
        ('PART=m@de-up\nTOKEN="${PART}"', ["m@de-up"]),
        ('x = "first-1"\nx = "second-2"\nconnect(password=x)', ["second-2"]),
        ('a = "m@de-up"\ngreeting = a', []),
        ('password_file = "/etc/app/pw.txt"', []),
        ('password = os.environ["DB_PASSWORD"]', []),
        ("password = read_password()", []),
        ('password = "${FROM_VAULT}"', []),
        ('password = "********"', []),
        ('if pwd == "m@de-up": pass', []),
        ("It's no secret: patience wins.", []),
    ],
)
def test_literals_are_scored_by_the_identifiers_they_flow_into(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "filler",
    [
        "a" * 10**6,
        "a=" * 10**5,
        'a="' * 10**5,
        "x = x + x\n" * 30_000,
        'a="' + "{" * 10**6 + '"',
    ],
    ids=["one word", "chained", "open quotes", "doubling", "braces"],
)
def test_very_long_texts_are_fully_scanned(filler):
    assert literals(filler + '\npwd = "m@de-up"') == ["m@de-up"]


def test_redaction_preserves_identifiers_duplicate_rows_and_other_columns(spark):
    texts = [
        'é😀 token = "0123456789abcdef0123456789" ok',
        "k = 'm@de-up'; pwd = k",
        "clean",
        "",
        None,
    ]
    docs = with_clashing_columns(make_documents(spark, texts))
    redacted_df = docs.union(docs).withColumn("text", redact_secrets(col("text")))
    expected = [
        'é😀 token = "[REDACTED]" ok',
        "k = '[REDACTED]'; pwd = k",
        "clean",
        "",
        None,
    ]
    assert redacted_df.columns == docs.columns
    assert sorted(redacted_df.select("doc_id", "text").collect()) == sorted(
        list(enumerate(expected)) * 2
    )
    assert apply_to_texts(spark, secret_spans, expected) == [[]] * 5
    assert apply_to_texts(spark, secret_spans, []) == []


def test_secret_report_matches_reference_on_sample_documents(spark, medium_dir):
    result = queries.secret_scan(spark, medium_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    report = collect_by_key(result, "doc_id")
    for document in read_sample_rows(medium_dir, "documents"):
        row = report.pop(document["doc_id"])
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(document["text"])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(REFERENCE_DETECTORS))
        ] == spans
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            ",".join(spans).count(kind) for kind in REFERENCE_DETECTORS
        ]
    assert not report


def test_long_identifier_chain_is_scanned_once_and_trailing_secret_is_detected():
    # The passphrase is synthetic. Rescanning the chain after each identifier would take minutes.
    for chain in ("a:" * 150_000, "a=" * 150_000 + "call() "):
        text = chain + 'passphrase: "Tr1cky-h0rse"'
        assert [
            text[secret.start : secret.end] for secret in find_secrets(text, 0.5)
        ] == ["Tr1cky-h0rse"]
