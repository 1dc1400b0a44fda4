"""Tests that run the named queries against the sample tables."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.test_personal_data import REFERENCE_PATTERNS, find_reference_spans
from tests.support.frames import assert_same_rows, read_rows
from tieout.llm import queries, queries_sql
from tieout.llm.substring_dedup import MIN_PASSAGE_CHARS


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["contamination", "near_duplicates", "repeated_lines"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    result_df = getattr(queries, name)(spark, sample_dir)
    assert (
        result_df.dtypes == spark.createDataFrame(expected.schema.empty_table()).dtypes
    )
    assert_same_rows(result_df, (row.values() for row in expected.to_pylist()))


def test_personal_data_spans_match_reference_patterns(spark, sample_dir):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(doc["text"] or "")
        )
        expected.append(
            (
                doc["doc_id"],
                *map(serialized_spans.count, REFERENCE_PATTERNS),
                digest(serialized_spans),
            )
        )
    assert_same_rows(
        queries.personal_data(spark, sample_dir).drop("spans", "n_discovered"), expected
    )


def test_tokens_match_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_path())
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert_same_rows(queries.tokens(spark, sample_dir), expected)


def test_nearest_embeddings_have_high_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: -vectors[vec_id] @ vectors[query_id],
        )[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(ground_truth) and len(actual & ground_truth) >= 0.9 * len(
        ground_truth
    )


def test_later_duplicate_texts_are_fully_removed(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.repeated_passages(spark, sample_dir).collect()
    }
    seen = set()
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        row = results_by_id[doc["doc_id"]]
        assert len(row.text) + row.n_removed_chars == len(doc["text"])
        assert (
            row.text == ""
            or doc["text"] not in seen
            or len(doc["text"]) < MIN_PASSAGE_CHARS
        )
        seen.add(doc["text"])


def test_toxicity_beats_all_negative_baseline_on_held_out_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.toxicity(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in read_rows(sample_dir, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    n_errors = sum(
        predictions[label["doc_id"]].predicted != label["toxic"] for label in held_out
    )
    assert n_errors < sum(label["toxic"] for label in held_out)
