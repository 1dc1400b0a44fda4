"""A pair of Bloom filters for detecting candidate duplicate hashes.

The first hash that maps to a bit sets it in the seen-once filter, and any later hash sets it in the seen-twice filter.
A duplicate hash therefore has all its bits set in the second filter, while a unique hash very rarely does. Two pairs
merge as ``once = a.once | b.once`` and ``twice = a.twice | b.twice | (a.once & b.once)``.

The filters are sharded, and the shard count scales with the expected number of hashes. Each task shuffles only the
distinct bit positions it has set, regardless of hash frequency, and each shard is merged independently.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.llm.texts import mix64

BITS_PER_HASH = 24
NUM_PROBES = 3
MAX_FILTER_BYTES = 64 << 20

_ADDRESS_BITS = 20
_SHARD_BITS = 1 << _ADDRESS_BITS
_SHARD_SCHEMA = "shard long, bits binary"


class DuplicateBloomFilter:
    """Seen-twice filter over the 64-bit hashes that ``hash_fn`` returns per batch, sized for ``expected_count`` hashes.

    The filter is broadcast, so shards are ORed together to fit within ``max_bytes``. This adds false positives but
    never false negatives. At the default size, most unique hashes are still rejected with a billion hashes inserted.
    """

    def __init__(
        self,
        df: DataFrame,
        hash_fn: Callable[[pa.RecordBatch], np.ndarray],
        expected_count: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        def build_partial_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._partial_filters(hashes)
                for hashes in map(hash_fn, batches)
                if len(hashes)
            )

        self.n_shards = expected_count * BITS_PER_HASH // _SHARD_BITS + 1
        self.n_kept = min(self.n_shards, max(1, 8 * max_bytes // _SHARD_BITS))
        partials_df = df.mapInArrow(
            build_partial_filters, "shard long, once binary, twice binary"
        )
        shards_df = partials_df.groupBy("shard").applyInArrow(_merged, _SHARD_SCHEMA)
        if self.n_kept < self.n_shards:
            remapped_df = shards_df.withColumn("shard", col("shard") % self.n_kept)
            shards_df = remapped_df.groupBy("shard").applyInArrow(
                _merge_shard_bits, _SHARD_SCHEMA
            )
        bits = np.zeros((self.n_kept, _SHARD_BITS // 8), np.uint8)
        for row in shards_df.collect():
            bits[row.shard] = np.frombuffer(row.bits, np.uint8)
        self.bits = df.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every hash seen at least twice. False positives are possible."""
        shards, positions = self._addresses(hashes)
        return (
            self.bits.value[shards % self.n_kept, positions >> 3] >> (positions & 7) & 1
        ).all(axis=0)

    def _addresses(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's shard index and its bit positions within that shard, one row per probe."""
        positions = np.stack(
            [
                hashes >> (probe * _ADDRESS_BITS) & (_SHARD_BITS - 1)
                for probe in range(NUM_PROBES)
            ]
        )
        return (mix64(hashes) % self.n_shards).astype(np.int64), positions.astype(
            np.int64
        )

    def _partial_filters(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Return the bit positions these hashes set in the seen-once and seen-twice filters, one row per shard."""
        shards, positions = self._addresses(hashes)
        addresses, counts = np.unique(
            shards << _ADDRESS_BITS | positions, return_counts=True
        )
        shards, shard_starts = np.unique(addresses >> _ADDRESS_BITS, return_index=True)
        positions = (addresses & (_SHARD_BITS - 1)).astype(np.uint32)
        shard_slices = [
            slice(*bounds) for bounds in pairwise([*shard_starts, len(addresses)])
        ]
        seen_once = [positions[shard_slice].tobytes() for shard_slice in shard_slices]
        seen_twice = [
            positions[shard_slice][counts[shard_slice] > 1].tobytes()
            for shard_slice in shard_slices
        ]
        return pa.record_batch(
            {"shard": shards, "once": seen_once, "twice": seen_twice}
        )


def _merged(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, _SHARD_BITS), bool)
    for batch in batches:
        for partial_filter in batch.to_pylist():
            positions = np.frombuffer(partial_filter["once"], np.uint32)
            seen_twice[positions] |= seen_once[positions]
            seen_twice[np.frombuffer(partial_filter["twice"], np.uint32)] = True
            seen_once[positions] = True
    yield pa.record_batch(
        {
            "shard": [key[0].as_py()],
            "bits": [np.packbits(seen_twice, bitorder="little").tobytes()],
        }
    )


def _merge_shard_bits(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(_SHARD_BITS // 8, np.uint8)
    for batch in batches:
        for shard_bits in batch["bits"]:
            bits |= np.frombuffer(shard_bits.as_py(), np.uint8)
    yield pa.record_batch({"shard": [key[0].as_py()], "bits": [bits.tobytes()]})
