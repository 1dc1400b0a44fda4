"""Content-defined chunking with a gear rolling hash.

The 16-bit hash is ``h = (h << 1) + GEAR_TABLE[byte]``, so it depends only on the last 16 bytes. A chunk ends where the
hash is a local minimum within a radius. This rule is independent of offsets and of the previous boundary, so an
insertion shifts only nearby boundaries, and a passage is chunked the same way in every text that contains it.

ASCII whitespace is normalized to spaces and A-Z to lowercase, so duplicates still match when line wrapping differs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tieout.llm.texts import WHITE_SPACE, TextBuffer, expand_ranges, mix64

# Zero maps to zero, so zero-byte padding between texts resets the hash.
GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
WINDOW_BYTES = 16
# Maximum chunk length, as a multiple of the radius.
MAX_RADII = 16

_NORMALIZATION_TABLE = bytes(
    ord(" ") if chr(byte) in WHITE_SPACE else byte for byte in range(256)
).lower()


class Chunks(NamedTuple):
    """Parallel arrays in chunk order: source row index, end offset in code points and content digest."""

    rows: np.ndarray
    ends: np.ndarray
    digests: np.ndarray


def chunk_texts(texts: pa.Array, radius: int) -> Chunks:
    """Split texts into chunks of about ``2 * radius`` bytes. Empty texts produce no chunks."""
    buffer = TextBuffer(texts, gap=bytes(WINDOW_BYTES + radius))
    normalized = buffer.raw.translate(_NORMALIZATION_TABLE)
    minima = _local_minima(gear_hashes(np.frombuffer(normalized, np.uint8)), radius)
    text_ends = np.append(buffer.text_ends, 0)
    boundaries = (
        _thin_periodic_minima(
            minima[minima < text_ends[buffer.rows_at(minima)]], radius
        )
        + 1
    )
    boundaries = np.union1d(boundaries, [*buffer.offsets[:-1], *buffer.text_ends])
    starts, ends = boundaries[:-1], boundaries[1:]
    in_text = ends <= text_ends[buffer.rows_at(starts)]
    starts, ends = starts[in_text], ends[in_text]

    max_chunk_bytes = MAX_RADII * radius
    chunk_indices, split_indices = expand_ranges(
        np.zeros_like(starts), -((starts - ends) // max_chunk_bytes)
    )
    starts = starts[chunk_indices] + split_indices * max_chunk_bytes
    ends = np.minimum(starts + max_chunk_bytes, ends[chunk_indices])

    chunks = map(normalized.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(starts))
    return Chunks(
        buffer.rows_at(starts), buffer.code_points(ends), digests.view(np.int64)
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte. Each pass combines two half-window hashes, so four passes suffice."""
    hashes = GEAR_TABLE.take(data)
    for half_width in (1, 2, 4, 8):
        hashes[half_width:] += hashes[:-half_width] << half_width
    return hashes


def _local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices that have no smaller value within ``radius``."""
    # The buffer ends in padding, so wrapping it around gives the first text the same neighbors as later texts.
    rolling_min = np.concatenate([values[-radius:], values, values[-radius:]])
    width = 1
    while width < radius:
        step = min(width, radius - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return np.flatnonzero(
        (values <= rolling_min[: len(values)]) & (values <= rolling_min[radius + 1 :])
    )


def _thin_periodic_minima(minima: np.ndarray, radius: int) -> np.ndarray:
    """Keep one minimum every few periods in text that repeats within ``radius``, which otherwise has one per period."""
    gaps = np.diff(minima, prepend=-radius - 1)
    indices = np.arange(len(minima))
    index_in_run = indices - np.maximum.accumulate(np.where(gaps > radius, indices, 0))
    return minima[index_in_run % (radius // gaps + 1) == 0]
