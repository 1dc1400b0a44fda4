"""Vectorized text processing within a Spark task: contiguous byte buffers, tokenization and hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

# Texts are processed in slices of about this size to bound memory use and keep arrays in the CPU cache.
SLICE_BYTES = 1 << 19
WHITE_SPACE = " \t\n\v\f\r"
# Tokenization lookup tables. Each flags the byte values that can be part of a word.
NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_ROW_OVERHEAD_BYTES = 64
_LONG_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[str], Column]:
    """Build an Arrow UDF that applies ``func`` to row slices of a text column, treating nulls as empty strings."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = pc.fill_null(batch, "")
            for row_slice in slice_by_bytes(texts):
                yield func(texts[row_slice])

    return lambda column: apply_to_slices(col(column).cast("string"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    Each running task holds several copies of a batch outside the JVM heap, and Spark's default assumes short rows.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices of about ``target_bytes`` each. A longer text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def records(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def group_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    counts = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def hash_sequences(columns: list[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one order-sensitive hash per row."""
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * _GOLDEN + column
    return mix64(combined)


class TextBuffer:
    """Texts concatenated into one UTF-8 buffer, each followed by ``gap``. Positions are byte offsets into the buffer."""

    def __init__(self, texts: pa.Array, gap: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.raw = gap.join([*encoded, gap])
        self.offsets = np.cumsum([0, *(len(text) + len(gap) for text in encoded)])
        self.text_ends = self.offsets[1:] - len(gap)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions to code point offsets within their own text, rounding up inside a multi-byte character."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[self.rows_at(positions)]
        return (
            positions
            - text_starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, text_starts)
        )


class Words(TextBuffer):
    """ASCII-lowercased words of a batch of texts, indexed consecutively. Text ``i`` starts at word ``first[i]``."""

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        super().__init__(pc.ascii_lower(texts), gap=b" " * 8)
        is_word_byte = np.frombuffer(self.raw.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``word_indices``."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(
            pa.large_binary(), max(len(self._edges) - 1, 0), buffers
        ).take(2 * word_indices)

    def hashes(
        self, word_indices: np.ndarray | slice = slice(None), prefix: int | None = None
    ) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - starts
        if prefix:
            lengths = np.minimum(lengths, prefix)
        blocks = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        hashes = mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ (
                    blocks[starts[active] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
            if not len(active):
                break
        for i in active:
            hashes[i] = xxh3_64_intdigest(self.raw[starts[i] : starts[i] + lengths[i]])
        return hashes
