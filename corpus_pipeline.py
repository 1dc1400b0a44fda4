"""Corpus preprocessing pipeline: toxicity filtering, line and near deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input columns, including any extra ones.

In every stage, null and empty texts pass through unchanged (and ultimately yield no tokens), long texts are not
truncated, nulls in other columns are preserved, and empty input produces empty output. Duplicate rows are processed
identically until the third stage deduplicates them. Ties are always broken by the smallest document ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tieout.llm import bpe
from tieout.llm.decontamination import drop_contaminated
from tieout.llm.line_dedup import drop_repeated_lines
from tieout.llm.near_duplicates import drop_near_duplicates
from tieout.llm.queries import (
    read_table,
    token_digests,
    toxicity_model,
    resolve_vocabulary_path,
)
from tieout.llm.toxicity import drop_toxic
from tieout.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated line only in its first document and update ``n_chars``. Documents left empty are kept."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster connected by at least 80% Jaccard similarity on 5-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and the decoded text."""
    return bpe.encode(docs, resolve_vocabulary_path(), decode=True).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
