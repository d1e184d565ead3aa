"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from priceloom.llm import queries
from priceloom.llm.pii import pii_spans
from priceloom.llm.spans import redact
from tests.llm.helpers import (
    apply_to_texts,
    assert_built_in_only,
    collect_by_key,
    make_documents,
    get_executed_plan,
    read_sample_rows,
    with_clashing_columns,
)


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(part) <= 255 for part in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_extract_digits(m)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, texts):
    spans_per_text = apply_to_texts(spark, pii_spans, texts)
    return [
        [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


def test_core_detectors_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- _(1é😀\n",
        "a@b.c",
        "10.0.0.",
        "256",
        "007",
        "4111111111111111",
        "+49 30 1234",
        "567",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3." + "0" * 30 + "4", "1.2.3." + "9" * 30]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_DETECTORS
    )
    for text, spans, expected_spans in zip(
        texts, apply_to_texts(spark, pii_spans, texts), expected
    ):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_DETECTORS
        ] == expected_spans, text


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", 0.8)],
        "4111 1111 1111 1112": [],
        "My VISA is 4111111111111111": [("card", "4111111111111111", 1.0)],
        "invoice 4111111111111111": [("card", "4111111111111111", 0.55)],
        "visa" + " " * 60 + "4111111111111111": [("card", "4111111111111111", 0.8)],
        "4111111111111112 4111111111111111": [("listed_card", "4111111111111111", 0.6)],
        "pay to GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 0.85)],
        "NL91 ABNA 0417 1643 00": [("iban", "NL91 ABNA 0417 1643 00", 0.85)],
        "GB83WEST12345698765432": [],
        "routing 123456780": [("routing_number", "123456780", 0.6)],
        "routing 123456781": [],
        "123456780": [],
        "123-45-6789 is the SSN": [("ssn", "123-45-6789", 0.75)],
        "ssn 666-45-6789": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.65)],
        "recall (202) 555-0100": [],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
    }
    assert dict(zip(cases, collect_pii_matches(spark, list(cases)))) == cases


def test_very_long_texts_are_fully_scanned(spark):
    suffix = " x@example.org"
    texts = [
        "a" * 500_000 + suffix,
        "7" * 500_000 + suffix,
        "1 " * 200_000 + suffix,
        "é" + suffix * 20_000,
        "x@" + "a." * 100_000,
    ]
    matches = collect_pii_matches(spark, texts)
    assert [len(spans) for spans in matches] == [1, 1, 1, 20_000, 1]
    assert {match for spans in matches[:4] for _, match, _ in spans} == {
        "x@example.org"
    }


def test_redaction_preserves_duplicate_rows_and_other_columns(spark):
    docs = with_clashing_columns(
        make_documents(spark, ["mail x@example.org or 10.0.0.1", None])
    )
    redacted_df = docs.union(docs).withColumn(
        "text", redact(col("text"), pii_spans(col("text")), "*")
    )
    assert redacted_df.columns == docs.columns
    assert (
        sorted(redacted_df.select("doc_id", "text").collect())
        == [(0, "mail * or *")] * 2 + [(1, None)] * 2
    )
    assert apply_to_texts(spark, pii_spans, []) == []


def test_pii_report_matches_reference_on_sample_documents(spark, medium_dir):
    result = queries.personal_data(spark, medium_dir)
    assert_built_in_only(result)
    assert "Exchange" not in get_executed_plan(result)
    report = collect_by_key(result, "doc_id")
    for document in read_sample_rows(medium_dir, "documents"):
        row, spans = report.pop(document["doc_id"]), plain_spans(document["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row["spans"].startswith(serialized)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            serialized.count(kind) for kind in REFERENCE_DETECTORS
        ]
    assert not report
