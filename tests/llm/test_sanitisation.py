"""Tests for PII sanitisation. All addresses, card numbers and phone numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.identifiers import PII_PREFILTER_PATTERN, find_identifiers
from tallyloom.llm.sanitisation import sanitise, find_sensitive_spans
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_multiset, collect_as_map

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-_+ (é0",
    "b.c",
    "1.",
    "255.",
    "256",
    "007",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "555-0100",
    "+1 ",
]


def reference_is_valid(kind: str, candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character in "0123456789"
    ]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if reference_is_valid(kind, match[0])
    ]
    assert [span[:3] for span in find_identifiers(text)] == expected
    assert not expected or re.search(PII_PREFILTER_PATTERN, text)


@pytest.mark.parametrize(
    "text",
    ["a" * 500_000 + "@", "1" * 500_000 + ".1.1.1", "+1" + " " * 500_000],
    ids=len,
)
def test_long_character_runs_are_scanned_in_linear_time(text):
    assert find_identifiers(text) == []


@pytest.mark.usefixtures("either_size")
def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(spark):
    sensitive_texts = [
        f"😀 Ask {word} of Wendleby, Quoxley's own, at q.ox@mail.invalid now"
        for word in "abcdefgh"
    ]
    other_texts = [
        "Only (Wendleby) is named here.",
        "Write once to solo@mail.invalid, Zyxwort.",
    ]
    background_texts = [
        f"ask of own at now wenches a b c d e f g h {generate_text(seed, 10)}"
        for seed in range(300)
    ]
    docs = create_documents_df(
        spark, sensitive_texts + other_texts + other_texts[1:] + background_texts
    )
    spans = find_sensitive_spans(docs)
    sanitised = collect_as_map(sanitise(docs, spans), "doc_id", "text")
    assert sanitised[0] == "😀 Ask a of wen*,  own, at <EMAIL> now"
    assert sanitised[8] == "Only (wen*) is named here."
    assert sanitised[9] == sanitised[10] == "Write once to <EMAIL>, Zyxwort."
    assert [sanitised[11 + i] for i in range(300)] == background_texts
    assert spans.filter("doc_id = 8").first().disclosure == pytest.approx(
        0.96782, abs=1e-5
    )


def test_overlapping_identifiers_are_all_reported_and_fully_redacted(spark):
    docs = create_documents_df(
        spark, ["é +3782 822463 10005 and 10.0.0.1@host.invalid!"]
    )
    spans = find_sensitive_spans(docs)
    expected = {("phone", 2, 20), ("card", 3, 20), ("email", 25, 46), ("ip", 25, 33)}
    assert set(collect_multiset(spans, "kind", "start", "end")) == expected
    assert collect_multiset(sanitise(docs, spans), "text") == {
        ("é <PHONE> and <EMAIL>!",): 1
    }


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    for docs in (create_edge_case_documents_df(spark), create_documents_df(spark, [])):
        assert_same_rows(
            sanitise(docs, find_sensitive_spans(docs)),
            docs.filter("doc_id IS NOT NULL"),
        )
