"""Named queries that run the corpus operators on a data directory.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Most queries return a SHA-256 digest in place of
a large result, which is enough to compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tieout.llm import bpe
from tieout.llm.decontamination import find_contamination
from tieout.llm.line_dedup import dedup_lines
from tieout.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tieout.llm.neighbours import nearest_neighbours
from tieout.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, find_personal_data
from tieout.llm.substring_dedup import dedup_substrings
from tieout.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from tieout.sources.tables import table_path
from tieout.storage.files import without_wildcards

VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all its columns."""
    return spark.read.parquet(without_wildcards(table_path(data_dir, name)))


def resolve_vocabulary_path(folder: str | None = None) -> str:
    """Return the vocabulary path in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, and flag overlaps of 5% or more."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items_digest = _sha256(array_join("items", ",")).alias("items_sha256")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("items").alias("n_items"),
        items_digest,
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of 4-word shingles, and flag each group's first document."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's email and IP addresses, card and phone numbers, and other identifiers in those contexts."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in SEED_KINDS),
        _sha256(_format_spans(filter_spans(*SEED_KINDS), "kind", "start", "end")).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
        _count(filter_spans(DISCOVERED_KIND)).alias("n_discovered"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in an earlier document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _count("dropped").alias("n_dropped"),
        _sha256(col("text")).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages and its deduplicated text, keeping only first occurrences."""

    def count_chars(spans: str) -> Column:
        return aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        )

    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        count_chars("repeated").alias("n_repeated_chars"),
        count_chars("removed").alias("n_removed_chars"),
        _format_spans("repeated", "start", "end").alias("repeated_spans"),
        _format_spans("removed", "start", "end").alias("removed_spans"),
        "text",
    )


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), resolve_vocabulary_path(), decode=True
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        _count("ids").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    ]


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, and whether it is in the holdout set."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans("sentences", "start", "end").alias("offending_sentences"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _format_spans(spans: Column | str, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
