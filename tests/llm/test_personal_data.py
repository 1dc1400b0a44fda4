"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text
from tieout.llm.personal_data import find_personal_data, redact, find_seed_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.. -+(_é",
    "a",
    "@b.c",
    "1",
    "0255",
    "256",
    ".1.2",
    "4111 1111 1111 1111",
    "0000",
    "+44 20",
]


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            passes_luhn = (
                sum(
                    sum(divmod(int(digit) << i % 2, 10))
                    for i, digit in enumerate(reversed(digits))
                )
                % 10
                == 0
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def discover_identifiers(spark, rows, **options):
    results = find_personal_data(documents(spark, rows), **options).collect()
    spans = (
        (row.doc_id, span)
        for row in results
        for span in row.spans
        if span.kind == "identifier"
    )
    return {
        (doc_id, dict(rows)[doc_id][span.start : span.end]) for doc_id, span in spans
    }


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_patterns(text):
    assert list(find_seed_spans(text)) == list(find_reference_spans(text))


def test_returns_seed_spans_for_every_row(spark):
    mixed_text = "😀 ann@example.org, 10.0.0.1, 10.0.0.256, 4111-1111-1111-1111, 4111111111111112, +1 (555) 010-0199."
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (2, generate_text(1, 50)),
        *EDGE_CASE_ROWS,
    ]
    long_text = "a" * 300_000 + " @ " + "1" * 300_000 + " bob@example.org"
    results = find_personal_data(documents(spark, [*rows, (3, long_text)])).collect()
    expected = [
        (doc_id, list(find_reference_spans(text or ""))) for doc_id, text in rows
    ] + [(3, [("email", 600_004, 600_019)])]
    assert sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans]) for row in results
    ) == sort_rows(expected)


def test_discovers_identifiers_iteratively_from_trusted_contexts(spark):
    seed_texts = [f"reach me at user{i}@example.org" for i in range(200)]
    handle_texts = [
        f"reach me at handle_{i}\nmy nickname handle_{i}" for i in range(20)
    ]
    single_seed_texts = ["please call +44 20 7946 0000"] * 50 + [
        "please call routine_77"
    ]
    ambiguous_texts = [
        f"the {value}" for i in range(30) for value in (f"10.0.0.{i}", f"model-{i}")
    ]
    rows = list(
        enumerate(
            [
                "my nickname zed_99",
                "ask handle_3.",
                *seed_texts,
                *handle_texts,
                *single_seed_texts,
                *ambiguous_texts,
            ]
        )
    )
    first_iteration = discover_identifiers(spark, rows, iterations=1)
    assert {value for _, value in first_iteration} == {f"handle_{i}" for i in range(20)}
    assert (1, "handle_3") in first_iteration
    assert discover_identifiers(spark, rows) == first_iteration | {(0, "zed_99")}


def test_discovers_handles_without_digits(spark):
    seed_texts = [f"reach me at user{i}@example.org" for i in range(30)]
    rows = list(
        enumerate(
            [
                "reach me at ann_lee",
                "reach me at weekends",
                "call read_table",
                *seed_texts,
            ]
        )
    )
    assert discover_identifiers(spark, rows) == {(0, "ann_lee")}


def test_discovers_similar_identifiers_from_examples(spark):
    numbers = [f"KD-{i:05}" for i in range(24)]
    rows = list(
        enumerate(
            [
                *(f"customer number {number}" for number in numbers),
                "see RFC-9110",
                "KD-00023 rang",
            ]
        )
    )
    examples_df = spark.createDataFrame(
        zip([*numbers[:21], numbers[0], "KD-99999", None]), "instance string"
    ).coalesce(1)
    assert discover_identifiers(spark, rows) == set()
    assert discover_identifiers(spark, rows, examples=examples_df) == {
        *enumerate(numbers),
        (25, "KD-00023"),
    }


def test_redaction_masks_overlapping_spans_once(spark):
    docs = documents(
        spark, [(1, "é 1.2.3.4@example.org or 10.0.0.1!"), *EDGE_CASE_ROWS]
    )
    assert sort_rows(redact(docs).collect()) == sort_rows(
        documents(spark, [(1, "é [email] or [ip]!"), *EDGE_CASE_ROWS]).collect()
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
