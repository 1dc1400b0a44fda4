"""Helpers for joining results from narrow tables back to documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, xxhash64

# Join key that distinguishes rows with null or duplicate IDs. Rows that match on both columns are duplicates
# and get the same result.
DOCUMENT_KEY = ("doc_id", "text_hash")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    text = col("text").cast("string")
    return docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def or_empty(column: str) -> Column:
    """Replace nulls in an array column with empty arrays."""
    return coalesce(column, array())
