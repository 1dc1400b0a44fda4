"""Deduplicate lines across documents, such as menus, licences and signatures.

Most lines are unique, and shuffling them dominates the cost of a naive approach. Instead, a first scan populates
seen-once and seen-twice Bloom filters, and a second scan selects the lines in the seen-twice filter. Only these
candidates are shuffled, by the SHA-256 of their key, to confirm each duplicate and find its first document.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tieout.llm.bloom import MAX_FILTER_BYTES, DuplicateBloomFilter
from tieout.llm.documents import DOCUMENT_KEY, with_document_key, or_empty
from tieout.llm.texts import (
    WHITE_SPACE,
    limit_arrow_batch_size,
    group_by_row,
    records,
    slice_by_bytes,
    make_text_udf,
)
from tieout.primitives.keyed import join_lookup, repeated
from tieout.storage.scratch import materialize


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate lines across ``docs``, returning each row's ``doc_id``, ``n_lines``, zero-based ``dropped`` line
    numbers and remaining ``text``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines
    whose key has at least ``min_chars`` code points are kept only in the lowest ``doc_id`` containing that key.

    Null or empty text counts as one empty line and is unchanged. Rows that share an ID count as one document, but
    each produces an output row. Rows with a null ID drop lines that also occur under a non-null ID, and never cause
    lines to be dropped from other rows. Other columns are ignored, and empty input gives an empty result.
    """
    return _apply_line_dedup(docs, min_chars, max_filter_bytes).select(
        "doc_id", "n_lines", "dropped", "text"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Replace ``text`` with the possibly empty output of ``dedup_lines``, preserving all rows and columns."""
    deduped_df = _apply_line_dedup(docs, min_chars, MAX_FILTER_BYTES)
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_candidate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the document key, ``line`` number and line key ``digest`` of each line in the seen-twice filter."""
    limit_arrow_batch_size(docs.sparkSession)
    docs = with_document_key(docs)

    def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [
                _KeyedLines(batch["text"][chunk], min_chars).hashes
                for chunk in slice_by_bytes(batch["text"])
            ]
        )

    texts_df = docs.select("text").dropna()
    n_lines = texts_df.agg(F.sum(size(split("text", "\n")))).first()[0] or 0
    bloom_filter = DuplicateBloomFilter(texts_df, hash_lines, n_lines, max_filter_bytes)

    def select_candidates(texts: pa.Array) -> pa.Array:
        lines = _KeyedLines(texts, min_chars)
        candidates = np.flatnonzero(bloom_filter.may_hold(lines.hashes))
        digests = pa.array(
            [sha256(lines.keys[i]).digest() for i in candidates], pa.binary()
        )
        return group_by_row(
            lines.rows[candidates],
            records(line=lines.numbers[candidates], digest=digests),
            len(texts),
        )

    candidates_udf = make_text_udf(
        select_candidates, "array<struct<line: int, digest: binary>>"
    )
    return docs.select(*DOCUMENT_KEY, inline(candidates_udf("text")))


def _apply_line_dedup(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    candidates_df = materialize(find_candidate_lines(docs, min_chars, max_filter_bytes))
    first_docs_df = repeated(
        candidates_df, ["digest"], F.min("doc_id").alias("owner")
    ).select("digest", "owner")
    duplicates_df = join_lookup(
        candidates_df, first_docs_df, ["digest"], broadcast=False
    ).filter("not doc_id <=> owner")
    dropped_lines_df = duplicates_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("dropped")
    )

    joined_df = join_lookup(
        with_document_key(docs), dropped_lines_df, DOCUMENT_KEY, "left"
    )
    joined_df = joined_df.withColumn("lines", split(coalesce("text", lit("")), "\n"))
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    return joined_df.withColumns(
        {
            "n_lines": size("lines").cast("long"),
            "text": when(isnull("dropped"), col("text")).otherwise(deduped_text),
            "dropped": or_empty("dropped"),
        }
    )


class _KeyedLines:
    """Positions, normalized keys and hashes of the lines whose key has at least ``min_chars`` code points."""

    def __init__(self, texts: pa.Array, min_chars: int):
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.rows = pc.list_parent_indices(lines).to_numpy()[eligible_idx]
        self.numbers = (eligible_idx - lines.offsets.to_numpy()[self.rows]).astype(
            np.int32
        )
        self.keys = keys.take(eligible_idx).cast(pa.large_binary()).to_pylist()
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, self.keys), np.uint64, len(eligible_idx)
        )
