import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import Row

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    ascii_lower,
    generate_text,
    words,
)
from tieout.llm.decontamination import (
    BenchmarkSearch,
    drop_contaminated,
    find_contamination,
)
from tieout.llm.texts import LETTERS_AND_DIGITS, Words

EDGE_CASE_ITEMS = [(None, "nameless"), (4, None), (5, "?")]
BENCHMARK_ITEMS = [
    (2, generate_text(1, 30)),
    (10, generate_text(1, 14)),
    (3, "Two, words"),
    (3, "two words"),
    *EDGE_CASE_ITEMS,
]
DOCS = [
    (1, f"{generate_text(2, 20)} {', '.join(words(1, 30)).replace('a', 'A')}!"),
    (2, f"{generate_text(1, 13)} {generate_text(3, 247)}"),
    (3, f"{generate_text(1, 13)} {generate_text(3, 248)}"),
    (4, generate_text(1, 12)),
    (5, "two"),
    (6, "words and nameless ones"),
    *[(7, "TWO\nwords")] * 2,
    (8, f"{generate_text(4, 150_000)} two words"),
    *EDGE_CASE_ROWS,
]


def brute_force(text, items, ngram_size):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(doc_words) - width + 1):
            if tuple(doc_words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab  ", max_size=900), min_size=1, max_size=4),
    st.lists(st.text("ab  ", max_size=30)),
    st.integers(1, 7),
)
def test_search_matches_brute_force(texts, items, window):
    search = BenchmarkSearch(
        [Row(item_id=str(i), text=item) for i, item in enumerate(items)], window
    )
    rows = search.find(pa.array(texts)).to_pylist()
    actual = [(row["n_words"], row["hit_words"], sorted(row["items"])) for row in rows]
    assert actual == [
        brute_force(text, list(enumerate(items)), window) for text in texts
    ]


def test_shift_table_skips_most_positions_in_clean_text():
    (table,) = BenchmarkSearch(
        [Row(item_id="1", text=generate_text(1, 500))], 13
    ).tables
    assert (
        len(
            table.stops(Words(pa.array([generate_text(2, 20_000)]), LETTERS_AND_DIGITS))
        )
        < 40
    )


@pytest.mark.parametrize("shard_chars", [100, 1 << 20])
def test_results_are_independent_of_benchmark_shard_size(spark, shard_chars):
    expected = []
    for doc_id, text in DOCS:
        n_words, hits, items = brute_force(text, BENCHMARK_ITEMS, 13)
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                hits,
                items,
                bool(hits) and 20 * len(hits) >= n_words,
            )
        )
    result_df = find_contamination(
        documents(spark, DOCS),
        benchmark(spark, BENCHMARK_ITEMS),
        shard_chars=shard_chars,
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_benchmark_is_read_and_indexed_only_on_executors(spark, monkeypatch):
    def require_task_context(method):
        def wrapper(*args):
            if TaskContext.get() is None:
                raise AssertionError("The benchmark was handled outside the tasks")
            return method(*args)

        return wrapper

    items = [(i, generate_text(i, 70)) for i in range(3)]
    rows = [(i, f"{generate_text(i, 20)} {generate_text(i + 1, 13)}") for i in range(4)]
    benchmark_df = benchmark(spark, items)
    monkeypatch.setattr(
        type(benchmark_df),
        "toLocalIterator",
        require_task_context(type(benchmark_df).toLocalIterator),
    )
    monkeypatch.setattr(
        BenchmarkSearch, "__init__", require_task_context(BenchmarkSearch.__init__)
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, shard_chars=100
    )
    expected = [(doc_id, *brute_force(text, items, 13)) for doc_id, text in rows]
    assert sort_rows(
        result_df.select("doc_id", "n_words", "hit_words", "items").collect()
    ) == sort_rows(expected)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in docs.collect() if row.doc_id not in (1, 2, 6, 7)
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        documents(spark, DOCS), benchmark(spark, [])
    ).count() == len(DOCS)
