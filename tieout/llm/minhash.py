"""Word shingling and circulant MinHash signatures.

Classic MinHash needs one permutation per coordinate. The circulant variant needs only two: the first scatters a set
over the universe, and the second, circularly shifted by one position per coordinate, ranks its elements (Li and Li,
"C-MinHash: improving minwise hashing with circulant permutation", 2022). All ranks of an element are therefore
contiguous in memory and can be read as a single slice.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_128_digest

from tieout.llm.texts import NOT_WHITE_SPACE, Words, hash_sequences

UNIVERSE_BITS = 20

_ELEMENTS_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = Words(texts, NOT_WHITE_SPACE)
    hashes = words.hashes()
    n_shingles = max(len(hashes) - width + 1, 0)
    shingles = hash_sequences(
        [hashes[offset : offset + n_shingles] for offset in range(width)]
    )

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return (
                hash_sequences(list(hashes[start:end, None]))
                if end > start
                else hashes[:0]
            )
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[
            np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
        ]

    return [get_distinct_shingles(*bounds) for bounds in pairwise(words.first.tolist())]


def set_digests(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set."""
    return pa.array(
        [xxh3_128_digest(elements.tobytes()) for elements in sets], pa.binary()
    )


class CirculantMinHash:
    """MinHash with ``bands * rows`` coordinates. The fraction of matching coordinates estimates Jaccard similarity."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.scatter, ranks = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        self.wrapped_ranks = np.concatenate([ranks, ranks[: bands * rows - 1]])

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Coordinate ``k`` is the minimum rank of its elements under a shift by ``k``."""
        shifted = sliding_window_view(self.wrapped_ranks, self.bands * self.rows)
        signatures = np.full(
            (len(sets), self.bands * self.rows), 1 << UNIVERSE_BITS, np.int32
        )
        for signature, elements in zip(signatures, sets):
            indices = self.scatter[elements >> (64 - UNIVERSE_BITS)]
            for start in range(0, len(indices), _ELEMENTS_PER_BATCH):
                np.minimum(
                    signature,
                    shifted[indices[start : start + _ELEMENTS_PER_BATCH]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket hashes per set, one hash per band. Different bands never share a bucket."""
        bands = (
            self.signatures(sets)
            .astype(np.uint64)
            .reshape(len(sets), self.bands, self.rows)
        )
        return hash_sequences(
            [np.arange(self.bands, dtype=np.uint64), *np.moveaxis(bands, 2, 0)]
        )
