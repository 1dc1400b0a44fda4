"""Corpus-wide substring deduplication using digests of content-defined chunks.

Digests are counted without shuffling the texts. A single repeated chunk may be a common phrase, so only runs of
repeated chunks count as duplicate passages. The first occurrence of each chunk is kept. Later runs are extended to
the actual passage boundaries and then removed.

A passage of many words may still contain few complete chunks, or none. Word windows are therefore compared as well,
which finds every such passage regardless of chunk boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tieout.functions.frames import union_by_name
from tieout.llm.chunking import chunk_texts
from tieout.llm.documents import DOCUMENT_KEY, with_document_key, or_empty
from tieout.llm.passage_edges import (
    trim_to_word_boundaries,
    margins,
    merged,
    extend_span,
)
from tieout.llm.texts import group_by_row, records, make_text_udf
from tieout.llm.word_windows import find_repeated_word_ranges, word_ranges_to_spans
from tieout.primitives.keyed import join_lookup, repeated
from tieout.storage.scratch import materialize

RADIUS_BYTES = 22
MIN_PASSAGE_CHARS = 120
MIN_PASSAGE_WORDS = 51
# A run is extended by at most this many radii at each end, which is about four chunks.
MARGIN_RADII = 8

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_PASSAGES_SCHEMA = (
    f"repeated {_SPANS_SCHEMA}, later array<struct<start: int, end: int, first: long, last: long>>, "
    "edges array<long>, originals array<struct<start: int, end: int, digest: long>>"
)
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_PASSAGES_ARROW_TYPE = pa.struct(
    {
        "repeated": _SPANS_ARROW_TYPE,
        "later": pa.list_(
            pa.struct({**_SPAN_FIELDS, "first": pa.int64(), "last": pa.int64()})
        ),
        "edges": pa.list_(pa.int64()),
        "originals": pa.list_(pa.struct({**_SPAN_FIELDS, "digest": pa.int64()})),
    }
)


def dedup_substrings(
    docs: DataFrame,
    radius: int = RADIUS_BYTES,
    min_chars: int = MIN_PASSAGE_CHARS,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``repeated`` and ``removed`` spans, and the deduplicated ``text`` for each row of ``docs``.

    Spans have ``start`` and ``end`` offsets in code points. ``removed`` covers every passage of at least ``min_words``
    that also occurs in a document with a smaller ID or starts earlier in the same text, ignoring ASCII case and
    whitespace differences. It also covers runs of at least ``min_chars`` whose chunks all occur earlier, extended on
    both sides by the whole words that also match. This handles text without spaces and removes some repeats shorter
    than ``min_words``. ``repeated`` covers the removed spans and every such passage or run that occurs anywhere else.

    Null and empty texts are unchanged. Duplicate rows produce identical output rows, and rows that share an ID are
    not deduplicated against each other. Null IDs sort last. Other columns are ignored, and an empty input returns an
    empty result.
    """

    @arrow_udf(f"repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}, text string")
    def dedup_udf(
        texts: pa.Array,
        runs: pa.Array,
        later: pa.Array,
        edge_margins: pa.Array,
        word_ranges: pa.Array,
    ) -> pa.Array:
        results = map(
            _remove_duplicate_spans,
            *(
                col.to_pylist()
                for col in (texts, runs, later, edge_margins, word_ranges)
            ),
        )
        return pa.array(
            results,
            pa.struct(
                {
                    "repeated": _SPANS_ARROW_TYPE,
                    "removed": _SPANS_ARROW_TYPE,
                    "text": pa.string(),
                }
            ),
        )

    texts = with_document_key(docs).drop("row")
    passages = materialize(_find_repeated_runs(texts, radius, min_chars))
    edges = passages.select(*DOCUMENT_KEY, explode("edges").alias("edge"))
    edge_margins = margins(
        texts,
        edges,
        passages.select(*DOCUMENT_KEY, inline("originals")),
        MARGIN_RADII * radius,
    )
    affected_docs = passages.filter("size(repeated) > 0").select(
        *DOCUMENT_KEY, "repeated", "later"
    )
    match_cols = ("repeated", "later", "margins", "word_ranges")
    matches = union_by_name(
        [affected_docs, edge_margins, find_repeated_word_ranges(texts, min_words)]
    ).groupBy(*DOCUMENT_KEY)
    matches = matches.agg(
        *(first(name, ignorenulls=True).alias(name) for name in match_cols)
    )

    joined = join_lookup(texts, matches, DOCUMENT_KEY, "left")
    text_if_needed = when((size("later") > 0) | isnotnull("word_ranges"), F.col("text"))
    joined = joined.withColumn(
        "left", dedup_udf(text_if_needed, *map(or_empty, match_cols))
    )
    return joined.select(
        "doc_id",
        "left.repeated",
        "left.removed",
        coalesce("left.text", "text").alias("text"),
    )


def _find_repeated_runs(texts: DataFrame, radius: int, min_chars: int) -> DataFrame:
    """Return the document key and the ``_build_passages`` fields for each document with a repeated chunk."""

    def chunk_batch(batch: pa.Array) -> pa.Array:
        row_indices, ends, digests = chunk_texts(batch, radius)
        starts = np.where(np.diff(row_indices, prepend=-1) == 0, np.roll(ends, 1), 0)
        return records(
            digests=group_by_row(row_indices, digests, len(batch)),
            lengths=group_by_row(
                row_indices, (ends - starts).astype(np.int32), len(batch)
            ),
        )

    @arrow_udf(_PASSAGES_SCHEMA)
    def build_passages_udf(lengths: pa.Array, repeats: pa.Array) -> pa.Array:
        passages = (
            _build_passages(row.values.to_numpy(), chunks.values, min_chars)
            for row, chunks in zip(lengths, repeats)
        )
        return pa.array(passages, _PASSAGES_ARROW_TYPE)

    chunked = texts.withColumn(
        "chunks",
        make_text_udf(chunk_batch, "digests array<long>, lengths array<int>")("text"),
    )
    chunked = materialize(
        chunked.select(*DOCUMENT_KEY, "chunks.*").dropDuplicates(list(DOCUMENT_KEY))
    )
    chunks = chunked.select(
        *DOCUMENT_KEY, posexplode("digests").alias("place", "digest")
    )
    owners = repeated(chunks, ["digest"], F.min("doc_id").alias("owner")).select(
        "digest", "owner"
    )

    repeat_struct = struct("place", "digest", expr("doc_id <=> owner").alias("owned"))
    repeats = join_lookup(chunks, owners, ["digest"], broadcast=False).groupBy(
        *DOCUMENT_KEY
    )
    repeats = repeats.agg(sort_array(collect_list(repeat_struct)).alias("repeats"))
    joined = join_lookup(
        chunked.drop("digests"), repeats, DOCUMENT_KEY, broadcast=False
    )
    return joined.withColumn("found", build_passages_udf("lengths", "repeats")).select(
        *DOCUMENT_KEY, "found.*"
    )


def _build_passages(
    lengths: np.ndarray, repeats: pa.StructArray, min_chars: int
) -> dict[str, list]:
    """Find one document's runs of repeated chunks that are at least ``min_chars`` long.

    ``repeated`` runs include first occurrences and ``later`` runs exclude them. ``edges`` identifies the boundaries at
    which later runs can be extended, and ``originals`` lists the first occurrences.
    """
    positions, digests, is_owner = (
        field.to_numpy(zero_copy_only=False) for field in repeats.flatten()
    )
    is_original = np.zeros(len(positions), bool)
    is_original[np.unique(digests, return_index=True)[1]] = True
    is_original &= is_owner
    offsets = [0, *np.cumsum(lengths).tolist()]
    digest_at = dict(zip(positions.tolist(), digests.tolist()))

    def find_long_runs(chunk_positions: np.ndarray) -> list[tuple[int, int]]:
        mask = np.zeros(len(lengths) + 2, bool)
        mask[chunk_positions + 1] = True
        runs = np.flatnonzero(mask[1:] != mask[:-1]).reshape(-1, 2).tolist()
        return [
            (start, end)
            for start, end in runs
            if offsets[end] - offsets[start] >= min_chars
        ]

    later_runs = find_long_runs(positions[~is_original])
    start_edges = {digest_at[start] for start, _ in later_runs if start > 0}
    end_edges = {~digest_at[end - 1] for _, end in later_runs if end < len(lengths)}
    return {
        "repeated": [
            (offsets[start], offsets[end]) for start, end in find_long_runs(positions)
        ],
        "later": [
            (offsets[start], offsets[end], digest_at[start], digest_at[end - 1])
            for start, end in later_runs
        ],
        "edges": sorted(start_edges | end_edges),
        "originals": [
            (offsets[pos], offsets[pos + 1], digest_at[pos])
            for pos in positions[is_original].tolist()
        ],
    }


def _remove_duplicate_spans(
    text: str | None,
    runs: list[dict],
    later: list[dict],
    edge_margins: list[dict],
    word_ranges: list[dict],
) -> tuple[list, list, str | None]:
    """Return the repeated spans, removed spans and remaining text. ``text`` is None when only ``runs`` is needed."""
    run_spans = [(run["start"], run["end"]) for run in runs]
    if text is None:
        return run_spans, [], None
    margin_by_edge = {entry["edge"]: entry["margin"] for entry in edge_margins}
    removed = [
        trim_to_word_boundaries(text, *span)
        for span in merged(extend_span(text, run, margin_by_edge) for run in later)
    ]
    word_spans = word_ranges_to_spans(text, word_ranges)
    removed = merged(
        removed
        + [
            span
            for span, word_range in zip(word_spans, word_ranges)
            if word_range["later"]
        ]
    )
    boundaries = [0, *(offset for span in removed for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
    return merged(run_spans + word_spans + removed), removed, remaining_text
