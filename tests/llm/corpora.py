"""Helpers for building small synthetic test corpora from random words."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row text_hash digest node found lines dropped score spans kept items ids left listing _slot a.b".split()
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "İ É ß 漢字 😀\x00x"),
    (None, "a row without any id"),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(seed, count):
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdeéghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df):
    extra_columns = (
        lit(None if name == "kept" else "extra").cast("string").alias(name)
        for name in CONFLICTING_COLUMNS
    )
    return df.select("*", *extra_columns)


def sort_rows(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)
