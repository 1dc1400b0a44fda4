"""Tests for the corpus pipeline. The documents and the toxic term they contain are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.queries import resolve_vocabulary_path
from tieout.storage.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "a footer that two documents share"
TOXIC_DOCS = [
    (0, f"zwyx\n{FOOTER}"),
    *((i, f"{generate_text(i, 20)} zwyx.") for i in range(1, 20)),
]
CLEAN_DOCS = [(i, generate_text(i, 20)) for i in range(20, 100)]
ORIGINAL_DOCS = [
    (100, f"{generate_text(100, 30)}\n{FOOTER}"),
    (102, generate_text(102, 200)),
    (105, generate_text(105, 9000)),
    *EDGE_CASE_ROWS,
]
LINE_DEDUPED_DOC = (101, generate_text(101, 30))
NEAR_DUPLICATE_DOCS = [(103, f"{generate_text(102, 200)} and more"), CLEAN_DOCS[0]]
CONTAMINATED_DOCS = [
    (104, f"{generate_text(104, 40)} {generate_text('benchmark', 20)}")
]
DOCS = [
    *TOXIC_DOCS,
    *CLEAN_DOCS,
    *ORIGINAL_DOCS,
    (101, f"{LINE_DEDUPED_DOC[1]}\n{FOOTER}"),
    *NEAR_DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
]


def documents(spark, rows):
    full_rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return spark.createDataFrame(full_rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, DOCS),
        "labels": spark.createDataFrame(
            [(i, int(i < 20)) for i in range(100)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_text("benchmark", 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    final_rows = [*CLEAN_DOCS, *ORIGINAL_DOCS, LINE_DEDUPED_DOC]
    docs = with_conflicting_columns(documents(spark, DOCS).coalesce(2))
    expected_by_stage = [
        DOCS[len(TOXIC_DOCS) :],
        final_rows + NEAR_DUPLICATE_DOCS + CONTAMINATED_DOCS,
        final_rows + CONTAMINATED_DOCS,
        final_rows,
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        expected_df = with_conflicting_columns(documents(spark, rows))
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_df.dtypes
        assert sort_rows(docs.collect()) == sort_rows(expected_df.collect())
    assert corpus_pipeline.tokenize(spark, docs, data_dir).count() == len(final_rows)


def test_run_returns_token_ids_of_cleaned_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    expected = [
        (doc_id, tokenizer.encode(text or "").ids)
        for doc_id, text in [*CLEAN_DOCS, *ORIGINAL_DOCS, LINE_DEDUPED_DOC]
    ]
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), data_dir
        ).collect()
        == []
    )
