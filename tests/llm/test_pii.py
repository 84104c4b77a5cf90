"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.jobs import personal_data_spans
from cohortloom.llm.pii import (
    detect_pii,
    mask_pii,
    passes_luhn,
    passes_mod_97,
    find_spans_by_row,
)
from cohortloom.sources.tables import read_table
from tests.llm import brute_force

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    CARD_NUMBER,
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "255",
    "256",
    "1.2.3",
    "555-0100",
    "é",
    "order ",
]


def detect_pii_spans(text: str) -> list:
    return find_spans_by_row(pa.array([text]), 0.5).get(0, [])


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in detect_pii_spans(text)]


def test_checksums():
    assert passes_luhn("79927398713") and not passes_luhn("79927398731")
    assert passes_mod_97("GB82 WEST 1234 5698 7654 32") and not passes_mod_97(
        "GB82 WEST 1234 5698 7654 23"
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_core_spans_equal_leftmost_regex_matches(text):
    assert [
        span[:3] for span in detect_pii_spans(text) if span.core
    ] == brute_force.core_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay to DE89 3704 0044 0532 0130 00 soon",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("pay to DE88 3704 0044 0532 0130 00 soon", []),
        ("Call (202) 555-0100", [("phone", "(202) 555-0100")]),
        ("shelf 202-555-0100", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789")]),
        ("part 123-45-6789", []),
        ("it is 378282246310005", [("card", "378282246310005")]),
        ("order 378282246310005", []),
        (
            f"10.0.0.1 {CARD_NUMBER} {CARD_NUMBER}",
            [("ip", "10.0.0.1"), ("card", CARD_NUMBER), ("card", CARD_NUMBER)],
        ),
        ("from 2001:db8::1 at 12:30:45", [("ip", "2001:db8::1")]),
        (
            'token = "0123456789abcdef0123456789abcdef"',
            [("secret", "0123456789abcdef0123456789abcdef")],
        ),
        ("commit 0123456789abcdef0123456789abcdef", []),
        ("to ann [at] example (dot) org.", [("email", "ann [at] example (dot) org")]),
        ("😀 a@example.org", [("email", "a@example.org")]),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert find_pii_matches(text) == expected


def test_context_raises_or_lowers_score():
    scores = [
        detect_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores[0] < scores[1] < scores[2]


def test_scans_long_character_runs_in_linear_time():
    text = (
        "a" * 500_000
        + "@ "
        + "7" * 500_000
        + ".1.1 "
        + "0" * 9000
        + "1.2.3.4 z@example.org"
    )
    assert [kind for kind, _ in find_pii_matches(text)] == ["email", "ip"]


def test_masking_merges_overlapping_spans_and_preserves_other_data(make_docs):
    docs_df = make_docs(
        [
            (1, f"Write to {CARD_NUMBER}@example.org or +1 202 555 0100."),
            (2, None),
            (3, "Nothing here."),
        ]
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert sorted(masked_df.select("doc_id", "text", "n_chars", "spans").collect()) == [
        (1, "Write to <EMAIL> or <PHONE>.", 28, "spans"),
        (2, None, 0, "spans"),
        (3, "Nothing here.", 13, "spans"),
    ]


def test_handles_edge_case_rows(make_docs, odd_rows):
    docs_df = make_docs(odd_rows)
    result = detect_pii(docs_df).collect()
    assert Counter((row.doc_id, len(row.spans)) for row in result) == Counter(
        (doc_id, 0) for doc_id, _ in odd_rows
    )
    assert Counter(mask_pii(docs_df).collect()) == Counter(docs_df.collect())


def test_report_matches_brute_force(spark, small):
    texts = dict(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_spans(spark, small).collect()
    assert len(report) == len(texts)
    for row in report:
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.core_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
