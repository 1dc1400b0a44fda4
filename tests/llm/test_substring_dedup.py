from random import Random
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    split_words,
)
from tieout.llm.chunking import GEAR_TABLE, chunk_texts, gear_hashes
from tieout.llm.substring_dedup import RADIUS_BYTES, dedup_substrings


def digests(text):
    return chunk_texts(pa.array([text]), RADIUS_BYTES).digests.tolist()


def test_gear_hash_matches_rolling_recurrence():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % (1 << 16)
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcé😀 \x00", max_size=300), min_size=1, max_size=5),
    st.integers(1, 24),
)
def test_chunks_cover_each_text_and_are_independent_of_batching(texts, radius):
    batch_chunks = chunk_texts(pa.array(texts), radius)
    for i, text in enumerate(texts):
        text_chunks = chunk_texts(pa.array([text]), radius)
        assert (
            batch_chunks.digests[batch_chunks.rows == i].tolist()
            == text_chunks.digests.tolist()
        )
        assert (
            batch_chunks.ends[batch_chunks.rows == i].tolist()
            == text_chunks.ends.tolist()
        )
        assert text_chunks.ends[-1:].tolist() == [len(text)][: len(text)]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    assert (
        len(set(digests(text)) - set(digests(f"x{text[:5000]} inserted {text[5000:]}")))
        <= 6
    )


def test_repetitive_text_yields_same_chunks_at_any_offset():
    first, second = (
        digests(generate_text(seed, 20) + " again" * 200)[-20:-3] for seed in (1, 2)
    )
    assert len(first) == 17 and len({*first, *second}) == 1


def test_digests_ignore_case_and_whitespace_type():
    assert digests(generate_text(1, 99)) == digests(
        generate_text(1, 99).replace("a", "A").replace(" t", "\nt")
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_only_first_occurrence_of_each_passage(spark):
    passages = [generate_text(f"passage {i % 100}", 51) for i in range(300)]
    rows = [
        (i, f"{generate_text(i, i % 70)} {passage} {generate_text(-i - 0.5, 40)}")
        for i, passage in enumerate(passages)
    ]
    phrase = "a short phrase that every text has"
    clean_rows = [
        (i, f"{generate_text(i, 100)} {phrase} {generate_text(i + 0.5, 9)}")
        for i in range(300, 350)
    ]
    results_by_id = {
        row.doc_id: row
        for row in dedup_substrings(documents(spark, rows + clean_rows)).collect()
    }
    for doc_id, text in clean_rows:
        assert tuple(results_by_id[doc_id]) == (doc_id, [], [], text)
    for doc_id, text in rows[:100]:
        assert (
            len(results_by_id[doc_id].repeated) == 1
            and results_by_id[doc_id].text == text
        )
    for doc_id, text in rows[100:]:
        ((start, end),) = results_by_id[doc_id].removed
        assert text[start:end].strip() == passages[doc_id]
        assert results_by_id[doc_id].text == text[:start] + text[end:]


def test_removes_passages_at_exact_word_boundaries(spark):
    passage = generate_text("passage", 70)
    standalone = generate_text("alone", 70)
    reformatted = passage.replace("a", "A").replace(" t", "\nt")
    cases = [
        (f"Reading {passage} ending", f"Reading {passage} ending"),
        (f"Heading {passage} endings", "Heading endings"),
        (f"😀 {reformatted} 漢字", "😀 漢字"),
        (f"{passage} between {passage}", "between "),
        (standalone, standalone),
        (f"before {standalone} {passage} after", "before after"),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    results = sorted(dedup_substrings(docs).collect())
    assert [row.text for row in results] == [
        expected_text for _, expected_text in cases
    ]
    assert all(row.repeated == row.removed for row in results if row.removed)


def test_removes_short_word_passages_of_at_least_51_words(spark):
    rng, rows, expected = Random(0), [], []
    for alphabet, word_length, n_words in [
        (digits, 1, 50),
        *[(digits, 1, 51), (ascii_lowercase, 2, 51), ("é漢😀", 1, 59)] * 9,
    ]:
        passage = " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(n_words)
        )
        for is_duplicate in (False, True):
            doc_id = len(rows)
            prefix = f"{generate_text(doc_id, doc_id)} <{doc_id} "
            suffix = f"{doc_id}> {generate_text(doc_id + 0.5, 30)}"
            spans = (
                [(len(prefix), len(prefix) + len(passage) + 1)] if n_words > 50 else []
            )
            removed = spans if is_duplicate else []
            text = f"{prefix}{passage} {suffix}"
            rows.append((doc_id, text))
            expected.append(
                (doc_id, spans, removed, prefix + suffix if removed else text)
            )
    assert sorted(dedup_substrings(documents(spark, rows)).collect()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_overlapping_passage_removal_matches_brute_force(spark):
    rng = Random(1)
    sources = [
        rng.choices("01é", k=150),
        rng.choices("ab", k=150),
        ["x", "y", "z"] * 50,
    ]

    def generate_spliced_text():
        segments = (
            rng.choice(sources)[rng.randrange(90) :][: rng.randint(30, 70)]
            for _ in range(3)
        )
        return "".join(
            word + rng.choice([" ", "\n", " \t"])
            for segment in segments
            for word in segment
        )

    def get_ngrams(text):
        tokens = split_words(text)
        return [tuple(tokens[i : i + 51]) for i in range(len(tokens) - 50)]

    def get_uncovered_words(text, starts):
        return [
            word
            for i, word in enumerate(split_words(text))
            if not any(0 <= i - start < 51 for start in starts)
        ]

    rows = [
        (doc_id, generate_spliced_text()) for doc_id in [*range(20), 0, 1, None, None]
    ]
    results = dedup_substrings(
        documents(spark, rows + rows[:8]), min_chars=10_000
    ).collect()
    expected = []
    for doc_id, text in rows + rows[:8]:
        doc_ngrams, other_ngrams = get_ngrams(text), [
            (other_id, ngram)
            for other_id, other_text in rows
            if other_text != text
            for ngram in get_ngrams(other_text)
        ]
        seen_earlier = {
            ngram
            for other_id, ngram in other_ngrams
            if other_id is not None and (doc_id is None or other_id < doc_id)
        }
        seen_elsewhere = {ngram for _, ngram in other_ngrams}
        removed_starts = [
            i
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen_earlier or ngram in doc_ngrams[:i]
        ]
        repeated_starts = [
            i
            for i, ngram in enumerate(doc_ngrams)
            if ngram in seen_elsewhere or doc_ngrams.count(ngram) > 1
        ]
        expected.append(
            (
                doc_id,
                len(text),
                get_uncovered_words(text, removed_starts),
                get_uncovered_words(text, repeated_starts),
            )
        )

    original_texts = {(doc_id, len(text)): text for doc_id, text in rows}
    actual = []
    for row in results:
        text = original_texts[
            row.doc_id, len(row.text) + sum(end - start for start, end in row.removed)
        ]
        unique_text = "".join(
            char
            for i, char in enumerate(text)
            if not any(i in range(*span) for span in row.repeated)
        )
        actual.append(
            (row.doc_id, len(text), split_words(row.text), split_words(unique_text))
        )
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_duplicate_documents_internal_repeats_and_edge_cases(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 100_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, f"{long_text} {long_text}"),
        *EDGE_CASE_ROWS,
    ]
    results = (
        dedup_substrings(documents(spark, rows)).select("doc_id", "text").collect()
    )
    (deduped_text,) = (row.text for row in results if row.doc_id == 3)
    assert deduped_text == f"{long_text} "
    assert sort_rows(row for row in results if row.doc_id != 3) == sort_rows(
        [(1, text), (1, text), (2, ""), (None, ""), *EDGE_CASE_ROWS]
    )


def test_empty_table(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
