"""Find all repeated fixed-size windows of consecutive words, regardless of word length.

Minimizers avoid creating a row per window. A window's *anchor* (its minimizer) is the minimum hash of its n-grams, so
identical windows have the same anchor. A *stretch* is a run of consecutive windows that share an anchor. A stretch with a
unique anchor has no repeated windows, while every window in a duplicate stretch is repeated. Windows are compared
individually only where different stretches share an anchor, and only for the first occurrence of each stretch.

A *segment* is a stretch or a single window. Its fields are ``place`` (offset of its first word), ``windows`` (window
count), ``digest`` (hash of those windows) and ``again`` (whether it already occurred in the same text).
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from tieout.llm.documents import DOCUMENT_KEY
from tieout.llm.passage_edges import Span
from tieout.llm.texts import (
    NOT_WHITE_SPACE,
    WHITE_SPACE,
    Words,
    expand_ranges,
    hash_sequences,
    group_by_row,
    records,
    slice_by_bytes,
    make_text_udf,
)
from tieout.primitives.keyed import GROUP_SIZE, join_lookup, repeated
from tieout.storage.scratch import materialize

_SEGMENT_SCHEMA = "place: int, windows: int, digest: long, again: boolean"
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")


def find_repeated_word_ranges(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the key of each document with repeated ``window_size``-word windows, and the ``word_ranges`` they cover.

    Each range has ``start`` and ``end`` word offsets. ``later`` is true if its windows also occur in a document with a
    smaller ID or earlier in the same text. Text is tokenized on ASCII whitespace, and only A-Z are lowercased.
    """

    @arrow_udf(f"array<struct<{_SEGMENT_SCHEMA}>>")
    def expand_windows_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text_batch, stretch_batch in batches:
            for chunk in slice_by_bytes(text_batch):
                yield _expand_to_windows(
                    text_batch[chunk], stretch_batch[chunk], window_size
                )

    @arrow_udf("array<struct<start: int, end: int, later: boolean>>")
    def merge_ranges_udf(segments: pa.Array) -> pa.Array:
        return _merge_word_ranges(segments, window_size)

    stretches_udf = make_text_udf(
        lambda batch: _stretches(batch, window_size),
        f"array<struct<{_SEGMENT_SCHEMA}, anchor: long>>",
    )
    stretches = _explode_segments(texts.withColumn("pieces", stretches_udf("text")))
    shared_anchors = repeated(
        stretches, ["anchor"], (F.min("digest") != F.max("digest")).alias("varies")
    ).drop(GROUP_SIZE)
    stretches = materialize(
        join_lookup(stretches, shared_anchors, ["anchor"], broadcast=False).drop(
            "anchor"
        )
    )
    stretches = materialize(_flag_duplicate_segments(stretches, "left"))

    candidates = join_lookup(
        texts,
        _collect_segments(stretches.filter("varies and not later"), "place", "windows"),
        DOCUMENT_KEY,
    )
    windows = _flag_duplicate_segments(
        _explode_segments(
            candidates.withColumn("pieces", expand_windows_udf("text", "pieces"))
        ),
        "inner",
    )
    duplicates = _collect_segments(
        windows.union(stretches.filter("repeats").select(*windows.columns)),
        "later",
        "place",
        "windows",
    )
    return duplicates.select(
        *DOCUMENT_KEY, merge_ranges_udf("pieces").alias("word_ranges")
    )


def word_ranges_to_spans(text: str, ranges: list[dict]) -> list[Span]:
    """Convert word ranges to code point spans, including the following space and any whitespace at the text's edges."""
    word_spans = (
        [match.span() for match in _WORD_PATTERN.finditer(text)] if ranges else []
    )
    return [
        (
            word_spans[start][0] if start else 0,
            word_spans[end - 1][1] + 1 if end < len(word_spans) else len(text),
        )
        for start, end in (
            (word_range["start"], word_range["end"]) for word_range in ranges
        )
    ]


def _explode_segments(documents: DataFrame) -> DataFrame:
    """Deduplicate by document key, then explode ``pieces`` into one row per segment."""
    deduplicated = materialize(
        documents.select(*DOCUMENT_KEY, "pieces").dropDuplicates(list(DOCUMENT_KEY))
    )
    return deduplicated.select(*DOCUMENT_KEY, inline("pieces"))


def _collect_segments(segments: DataFrame, *fields: str) -> DataFrame:
    return segments.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct(*fields))).alias("pieces")
    )


def _flag_duplicate_segments(segments: DataFrame, how: str) -> DataFrame:
    """Flag duplicates (``repeats``) and occurrences after the first (``later``). An ``inner`` join drops unique segments."""
    first_occurrences = repeated(segments, ["digest"], F.min("doc_id").alias("owner"))
    is_duplicate = isnotnull(GROUP_SIZE)
    flags = {
        "repeats": is_duplicate,
        "later": is_duplicate & expr("again or not doc_id <=> owner"),
    }
    flagged = join_lookup(
        segments, first_occurrences, ["digest"], how, broadcast=False
    ).withColumns(flags)
    return flagged.drop("digest", "again", "owner", GROUP_SIZE)


def _stretches(texts: pa.Array, window_size: int) -> pa.ListArray:
    """Split each text into stretches. Windows in a stretch are distinct, as each has the anchor at a different offset."""
    words = Words(texts, NOT_WHITE_SPACE)
    ngram_hashes, anchors, digests = _hash_windows(words, window_size)
    rows, starts = expand_ranges(words.first[:-1], words.first[1:] - window_size + 1)
    offsets = starts - words.first[rows]
    anchors = anchors[starts]
    is_start = offsets == 0
    is_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == ngram_hashes[starts[:-1]]
    )
    first_idx = np.flatnonzero(is_start)
    window_counts = np.diff(first_idx, append=len(starts))
    digests = np.add.reduceat(digests[starts], first_idx)
    return _build_segments(
        len(texts),
        rows[first_idx],
        offsets[first_idx],
        window_counts,
        digests,
        anchor=anchors[first_idx].view(np.int64),
    )


def _expand_to_windows(
    texts: pa.Array, stretches: pa.ListArray, window_size: int
) -> pa.ListArray:
    """Expand the given stretches into single-window segments. Each text's stretches must be sorted by offset."""
    words = Words(texts, NOT_WHITE_SPACE)
    rows, offsets, window_counts = _flatten_struct_lists(stretches)
    stretch_idx, offsets = expand_ranges(offsets, offsets + window_counts)
    *_, digests = _hash_windows(words, window_size)
    return _build_segments(
        len(texts),
        rows[stretch_idx],
        offsets,
        np.ones_like(offsets),
        digests[words.first[rows[stretch_idx]] + offsets],
    )


def _build_segments(
    n_texts: int,
    rows: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
    digests: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.ListArray:
    order = np.argsort(digests, kind="stable")
    is_repeat = np.zeros(len(rows), bool)
    is_repeat[order[1:]] = (np.diff(digests[order]) == 0) & (np.diff(rows[order]) == 0)
    range_fields = {
        "place": offsets.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    return group_by_row(
        rows,
        records(
            **range_fields,
            digest=digests.view(np.int64),
            again=is_repeat,
            **extra_fields,
        ),
        n_texts,
    )


def _hash_windows(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hash, window anchor and window digest starting at each word."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return hash_sequences([left, right])

    # The n-gram size only affects performance: longer n-grams produce more stretches, shorter ones repeat more often.
    ngram_size = (window_size + 2) // 3
    ngram_hashes = _sliding_reduce(words.hashes(), ngram_size, combine_hashes)
    ngrams_per_window = window_size - ngram_size + 1
    return (
        ngram_hashes,
        _sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum),
        _sliding_reduce(ngram_hashes, ngrams_per_window, combine_hashes),
    )


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeatedly combining halves, which may overlap."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_word_ranges(segments: pa.ListArray, window_size: int) -> pa.ListArray:
    """Convert each text's sorted segments to word ranges, merging adjacent segments with the same ``later`` flag."""
    rows, is_later, offsets, window_counts = _flatten_struct_lists(segments)
    is_start = np.diff(rows, prepend=-1) != 0
    is_start[1:] |= (is_later[1:] != is_later[:-1]) | (
        offsets[1:] != (offsets + window_counts)[:-1]
    )
    ends = (offsets + window_counts + window_size - 1)[np.roll(is_start, -1)]
    return group_by_row(
        rows[is_start],
        records(start=offsets[is_start], end=ends, later=is_later[is_start]),
        len(segments),
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices, followed by one array per struct field."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]
