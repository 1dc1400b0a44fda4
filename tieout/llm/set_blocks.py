"""Blockwise set similarity join that never materializes the full list of pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tieout.primitives.keyed import Lookup, join_lookup

# Approximate number of elements per block, including a fixed overhead per set. This bounds memory use per task.
BLOCK_ELEMENTS = 1 << 18
_SET_OVERHEAD = 256
_COLUMNS_AT_ONCE = 2048


def link_in_blocks(members: DataFrame, sets: Lookup, threshold_pct: int) -> DataFrame:
    """Return enough edges (``node``, ``other``) to connect each probe to every similar candidate in its ``region``.

    Each member has a ``node``, ``component``, ``size`` and ``seeks`` (true for probes, false for candidates). A task
    takes one block per side, computes intersection sizes as a matrix product, and returns fewer edges than members.
    """

    def count_blocks(on_side: Column) -> Column:
        return ceil(F.sum(when(on_side, col("size") + _SET_OVERHEAD)) / BLOCK_ELEMENTS)

    def assign_blocks(on_side: Column, count_col: str) -> Column:
        hashed_block = array(pmod(xxhash64("node"), col(count_col)))
        return explode(
            when(on_side, hashed_block).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, threshold_pct)

    is_probe = col("seeks")
    grids = members.groupBy("region").agg(
        count_blocks(is_probe).alias("n_rows"),
        count_blocks(~is_probe).alias("n_columns"),
    )
    tiles = sets.join(join_lookup(members, grids, ["region"]), like=members)
    tiles = tiles.withColumn("row", assign_blocks(is_probe, "n_rows")).withColumn(
        "column", assign_blocks(~is_probe, "n_columns")
    )
    return tiles.groupBy("region", "row", "column").applyInArrow(
        link_tile, "node long, other long"
    )


def _spanning_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    nodes, sizes, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "seeks")
    )
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)
    elements = tile["elements"].combine_chunks()
    overlaps = _intersection_sizes(elements.take(probes), elements.take(candidates))
    is_similar = (100 + threshold_pct) * overlaps >= threshold_pct * (
        sizes[probes, None] + sizes[candidates]
    )

    labels = tile["component"].to_numpy().copy()
    edges = []
    for probe, is_match in zip(probes, is_similar):
        matched_labels, first_indices = np.unique(
            labels[candidates[is_match]], return_index=True
        )
        edges += [
            (probe, match)
            for match in candidates[is_match][
                first_indices[matched_labels != labels[probe]]
            ]
        ]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        list(nodes[np.array(edges, int).reshape(-1, 2)].T), ["node", "other"]
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in ``left`` and each set in ``right``."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    sides = [
        (
            len(sets),
            pc.list_parent_indices(sets).to_numpy(),
            pc.index_in(sets.flatten(), common).fill_null(-1),
        )
        for sets in (left, right)
    ]

    def build_incidence(
        offset: int, n_sets: int, rows: np.ndarray, columns: pa.Array
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_sets, min(_COLUMNS_AT_ONCE, len(common) - offset)), np.float32
        )
        batch_columns = columns.to_numpy() - offset
        in_batch = (batch_columns >= 0) & (batch_columns < _COLUMNS_AT_ONCE)
        matrix[rows[in_batch], batch_columns[in_batch]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(common), _COLUMNS_AT_ONCE):
        overlaps += (
            build_incidence(offset, *sides[0]) @ build_incidence(offset, *sides[1]).T
        ).astype(np.int64)
    return overlaps
