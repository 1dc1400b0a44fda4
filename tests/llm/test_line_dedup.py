from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    ascii_lower,
    generate_text,
)
from tieout.llm.bloom import MAX_FILTER_BYTES, DuplicateBloomFilter
from tieout.llm.line_dedup import dedup_lines, drop_repeated_lines, find_candidate_lines

DOCS = [
    (5, "All Rights Reserved\nshort\n\nééééééééé\nonly in five\nonly in five"),
    (2, " all rights reserved\r\nshort\nall rights reserved\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n"),
    *[(7, "ALL RIGHTS RESERVED")] * 2,
    (7, "éééééééééé\nsame id, other text"),
    (8, "éééééééééé\n all rights reserved"),
    (None, "only in five\nnobody has an id"),
    (None, "nobody has an id"),
    (9, "\n".join(f"long text, line {i}\nall rights reserved" for i in range(40_000))),
    *(
        (
            i,
            "\n".join(
                generate_text(seed, 4) for seed in Random(i).sample(range(150), 5)
            ),
        )
        for i in range(10, 60)
    ),
    *EDGE_CASE_ROWS,
]


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            len(normalize(line)) >= 10
            and first_doc_ids.get(normalize(line), doc_id) != doc_id
            for line in lines
        ]
        deduped_text = text and "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        yield doc_id, len(lines), [
            i for i, is_dropped in enumerate(drop_mask) if is_dropped
        ], deduped_text


def test_lines_match_brute_force(spark):
    assert sort_rows(dedup_lines(documents(spark, DOCS)).collect()) == sort_rows(
        brute_force(DOCS)
    )


@pytest.mark.usefixtures("as_if_large")
def test_folded_bloom_filter_and_salted_joins_preserve_results(spark):
    assert sort_rows(
        dedup_lines(documents(spark, DOCS), max_filter_bytes=1).collect()
    ) == sort_rows(brute_force(DOCS))


def test_candidate_lines_have_low_false_positive_rate(spark):
    rows = [(i, f"{generate_text(i, 6)}\nthe same footer") for i in range(2000)]
    candidate_counts_df = (
        find_candidate_lines(documents(spark, rows), 10, MAX_FILTER_BYTES)
        .groupBy("line")
        .count()
    )
    counts = dict(candidate_counts_df.collect())
    assert counts[1] == 2000 and counts.get(0, 0) < 10


def test_bloom_filters_merge_across_tasks_and_shards_without_false_negatives(spark):
    hashes_df = spark.range(220_000, numPartitions=4).select(
        xxhash64(col("id") % 200_000)
    )
    values = hashes_df.toArrow()[0].to_numpy().view(np.uint64)
    bloom_filter = DuplicateBloomFilter(
        hashes_df, lambda batch: batch[0].to_numpy().view(np.uint64), len(values)
    )
    is_candidate = bloom_filter.may_hold(values[:200_000])
    assert bloom_filter.n_shards > 1
    assert is_candidate[:20_000].all() and is_candidate[20_000:].mean() < 0.01


def test_drop_repeated_lines_changes_only_text_column(spark):
    docs = documents(spark, DOCS[:3] + EDGE_CASE_ROWS)
    expected = [
        (doc_id, text) for doc_id, _, _, text in brute_force(DOCS[:3] + EDGE_CASE_ROWS)
    ]
    assert sort_rows(drop_repeated_lines(docs).collect()) == sort_rows(
        documents(spark, expected).collect()
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
