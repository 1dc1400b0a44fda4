"""Detect benchmark contamination in a corpus with Wu-Manber multi-pattern search.

Matching is word-level, and the patterns are the n-grams of the benchmark items. A shift table, indexed by the hash of
the last block of words in the current window, gives how far the window can advance without missing a match. Only
when the shift is zero are the patterns in that block's bucket compared with the text
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

The tables are built on executors and written to scratch storage. The tasks that scan the documents load them from
there, which avoids shuffling the corpus. Large benchmarks are split into shards, with one corpus scan per shard.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    array_union,
    col,
    collect_set,
    flatten,
    size,
)

from tieout.llm.documents import DOCUMENT_KEY, with_document_key, or_empty
from tieout.llm.texts import (
    LETTERS_AND_DIGITS,
    Words,
    expand_ranges,
    hash_sequences,
    group_by_row,
    records,
    make_text_udf,
)
from tieout.primitives.keyed import join_lookup
from tieout.storage.files import list_names, open_file, qualify_path
from tieout.storage.scratch import materialize, working_copy

SHARD_CHARS = 4 << 20

_MATCH_SCHEMA = "n_words long, hit_words array<int>, items array<string>"
_MAX_BLOCK_WORDS = 3
_MAX_SLOT_BITS = 24
# The scan is vectorized over many cursors, each covering its own lane of this many words.
_LANE_WORDS = 128
# A task's last shard is only partly full but still costs a corpus scan, so each task builds several shards.
_SHARDS_PER_TASK = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Find the words in each row of ``docs`` that match passages of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pattern is ``window``
    consecutive words of an item, or the whole item if it is shorter. The result contains ``doc_id``, ``n_words``,
    ``hit_words`` (positions of matched words), ``n_hit`` (their count), ``items`` (sorted IDs of matched items) and
    ``contaminated`` (true if at least one word, and at least ``min_percent`` percent of all words, matched).

    Null and empty texts have no words, and an empty benchmark matches nothing. Every input row produces an output
    row, including duplicates and null IDs. Duplicate items are listed once; items with a null ID are matched but not
    listed. Other columns are ignored. Each scan covers at most ``shard_chars`` characters of the benchmark, or a
    single item if that item is longer.
    """
    flagged_df = _flag_contamination(docs, benchmark, window, min_percent, shard_chars)
    return flagged_df.select(
        "doc_id", "n_words", "n_hit", "hit_words", "items", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    return (
        _flag_contamination(docs, benchmark, window, min_percent, SHARD_CHARS)
        .filter("not contaminated")
        .select("row.*")
    )


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    shard_chars: int,
) -> DataFrame:
    def match_shard(path: str) -> DataFrame:
        match_udf = make_text_udf(_StoredMatcher(path, window).find, _MATCH_SCHEMA)
        return (
            with_document_key(docs)
            .withColumn("found", match_udf("text"))
            .select(*DOCUMENT_KEY, "row", "found.*")
        )

    shard_results = map(
        match_shard, _write_shard_matchers(benchmark, window, shard_chars)
    )
    matches_df = next(shard_results)
    previous_hits = []
    for next_df in shard_results:
        previous_hits.append(
            materialize(
                matches_df.filter("size(hit_words) > 0").select(
                    *DOCUMENT_KEY, "hit_words", "items"
                )
            )
        )
        matches_df = next_df
    if previous_hits:
        matches_df = _merge_previous_hits(
            matches_df, reduce(DataFrame.union, previous_hits)
        )

    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    items = array_sort(array_compact("items"))
    return matches_df.withColumns(
        {"n_hit": n_hit, "items": items, "contaminated": contaminated}
    )


def _write_shard_matchers(
    benchmark: DataFrame, window: int, shard_chars: int
) -> list[str]:
    """Build and write one matcher per benchmark shard on the executors. Return the file paths (at least one)."""

    def build_matchers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shard_items(
            (Row(**item) for batch in batches for item in batch.to_pylist()),
            shard_chars,
        ):
            yield pa.record_batch(
                {"search": [cloudpickle.dumps(BenchmarkSearch(shard, window))]}
            )

    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).filter("text != ''")
    total_chars = items_df.agg(F.sum(F.length("text"))).first()[0] or 1
    n_partitions = math.ceil(total_chars / (_SHARDS_PER_TASK * shard_chars))
    matchers_df = items_df.repartition(n_partitions).mapInArrow(
        build_matchers, "search binary"
    )
    output_dir = qualify_path(
        spark, working_copy(matchers_df, {"maxRecordsPerFile": 1})
    )
    return [f"{output_dir}/{name}" for name in list_names(spark, output_dir, "part-")]


def _shard_items(items: Iterable[Row], shard_chars: int) -> Iterator[list[Row]]:
    """Yield shards of at most ``shard_chars`` characters. An oversized item gets its own shard."""
    shard, n_chars = [], 0
    for item in items:
        if shard and n_chars + len(item.text) > shard_chars:
            yield shard
            shard, n_chars = [], 0
        shard.append(item)
        n_chars += len(item.text)
    if shard:
        yield shard


def _merge_previous_hits(matches_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    def merge_arrays(name: str) -> Column:
        return array_sort(array_union(name, or_empty(f"earlier_{name}")))

    array_cols = ("hit_words", "items")
    grouped_df = previous_df.groupBy(*DOCUMENT_KEY).agg(
        *(flatten(collect_set(c)).alias(f"earlier_{c}") for c in array_cols)
    )
    return join_lookup(matches_df, grouped_df, DOCUMENT_KEY, "left").withColumns(
        {name: merge_arrays(name) for name in array_cols}
    )


class _StoredMatcher:
    """A serialized matcher, loaded lazily once per task. A file with no rows matches nothing."""

    def __init__(self, path: str, window: int):
        self.path, self.window = path, window

    @cached_property
    def search(self) -> "BenchmarkSearch":
        with open_file(self.path) as stream:
            pickled = pq.ParquetFile(stream).read(use_threads=False)["search"]
        return (
            cloudpickle.loads(pickled[0].as_buffer())
            if len(pickled)
            else BenchmarkSearch([], self.window)
        )

    def find(self, texts: pa.Array) -> pa.StructArray:
        return self.search.find(texts)


class BenchmarkSearch:
    """Matcher for the word n-grams of a list of benchmark items.

    Each pattern length has its own tables, so a one-word item doesn't limit the shifts of longer patterns.
    """

    def __init__(self, items: list[Row], window: int):
        words = Words(
            pa.array([item.text for item in items], pa.string()), LETTERS_AND_DIGITS
        )
        ids = pa.array([item.item_id for item in items], pa.string()).dictionary_encode(
            null_encoding="encode"
        )
        self.item_ids = ids.dictionary
        self.tables = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                words.first[item_idx], words.first[item_idx + 1] - length + 1
            )
            self.tables.append(
                WuManber(
                    words, starts, length, ids.indices.to_numpy()[item_idx[range_idx]]
                )
            )

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = Words(texts, LETTERS_AND_DIGITS)
        is_hit = np.zeros(len(words.starts), bool)
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            rows, starts, patterns = table.occurrences(words)
            for offset in range(table.length):
                is_hit[starts + offset] = True
            rows, patterns = np.unique(np.column_stack([rows, patterns]), axis=0).T
            match_idx, positions = expand_ranges(
                table.first_item[patterns], table.first_item[patterns + 1]
            )
            row_item_pairs.append(
                np.column_stack([rows[match_idx], table.items[positions]])
            )
        item_rows, items = np.unique(np.concatenate(row_item_pairs), axis=0).T
        hits = np.flatnonzero(is_hit)
        hit_rows = words.rows_at(words.starts[hits])
        return records(
            n_words=words.counts,
            hit_words=group_by_row(
                hit_rows, (hits - words.first[hit_rows]).astype(np.int32), len(texts)
            ),
            items=group_by_row(item_rows, self.item_ids.take(items), len(texts)),
        )


class WuManber:
    """Shift table and hash buckets for the patterns of ``length`` words that begin at ``starts`` in ``source``.

    Patterns are deduplicated; pattern ``p`` comes from ``items[first_item[p] : first_item[p + 1]]``.
    """

    def __init__(
        self, source: Words, starts: np.ndarray, length: int, items: np.ndarray
    ):
        word_ids = [
            source.spelled(starts + offset).dictionary_encode().indices
            for offset in range(length)
        ]
        _, unique_idx, patterns = np.unique(
            np.column_stack(word_ids), axis=0, return_index=True, return_inverse=True
        )
        patterns, self.items = np.unique(np.column_stack([patterns, items]), axis=0).T
        self.first_item = np.searchsorted(patterns, np.arange(len(unique_idx) + 1))
        self.source = source
        self.starts = starts[unique_idx]
        self.length = length
        self.block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self.slot_bits = min(
            _MAX_SLOT_BITS, (16 * length * len(unique_idx)).bit_length()
        )

        max_shift = min(length - self.block + 1, 255)
        self.shift = np.full(1 << self.slot_bits, max_shift, np.uint8)
        for distance in reversed(range(max_shift)):
            self.shift[self._suffix_slots(source, self.starts - distance)] = distance

        keys = self._bucket_keys(source, self.starts)
        self.bucket_patterns = np.argsort(keys)
        self.bucket_keys = keys[self.bucket_patterns]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start word index and pattern index of every match."""
        starts = self.stops(words)
        rows = words.rows_at(words.starts[starts])
        in_bounds = starts + self.length <= words.first[rows + 1]
        rows, starts = rows[in_bounds], starts[in_bounds]

        keys = self._bucket_keys(words, starts)
        key_idx, positions = expand_ranges(
            *(
                np.searchsorted(self.bucket_keys, keys, side)
                for side in ("left", "right")
            )
        )
        rows = rows[key_idx]
        starts = starts[key_idx]
        patterns = self.bucket_patterns[positions]

        is_match = np.ones(len(starts), bool)
        for offset in range(self.length if len(starts) else 0):
            expected = self.source.spelled(self.starts[patterns] + offset)
            is_match &= pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
        return rows[is_match], starts[is_match], patterns[is_match]

    def stops(self, words: Words) -> np.ndarray:
        """Return the start indices of candidate matches, i.e. the visited windows whose shift is zero."""
        n_windows = len(words.starts) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._suffix_slots(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _block_hashes(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return hash_sequences(
            [words.hashes(starts + offset) for offset in range(self.block)]
        )

    def _suffix_slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, starts + self.length - self.block) >> (
            64 - self.slot_bits
        )

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return keys that sort windows by suffix slot, then by prefix hash within each bucket."""
        prefixes = self._block_hashes(words, starts) >> self.slot_bits
        return self._suffix_slots(words, starts) << (64 - self.slot_bits) | prefixes
