"""Random projection forest for maximum inner product search over one shard of vectors."""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np


class RandomProjectionForest:
    """Balanced trees that split the vectors at the median of their projections onto a random direction.

    The vectors are first mapped to a sphere by adding one coordinate, which reduces maximum inner product search to
    nearest neighbour search (Bachrach et al., 2014). All nodes on a tree level share a direction, so a query is
    projected only once for the whole forest.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.n_vectors = len(vectors)
        self.depth = max((len(vectors) // leaf_rows).bit_length() - 1, 0)
        self.leaves_per_tree = 1 << self.depth
        points = _map_to_unit_sphere(vectors)
        self.directions = rng.standard_normal((trees, self.depth, points.shape[1]))
        if 0 < self.depth <= points.shape[1]:
            self.directions = np.linalg.qr(self.directions.mT).Q.mT.copy()

        # Pad with a few duplicate vectors so that all leaves have the same size.
        leaf_size = -(-len(vectors) // self.leaves_per_tree)
        self.thresholds, leaves = [], []
        for directions in self.directions:
            indices = np.resize(
                rng.permutation(len(vectors)), (1, leaf_size * self.leaves_per_tree)
            )
            thresholds = [0.0]
            for projections in directions @ points.T:
                half = indices.shape[1] // 2
                indices = np.take_along_axis(
                    indices, np.argpartition(projections[indices], half, axis=1), axis=1
                )
                thresholds += projections[indices[:, half]].tolist()
                indices = indices.reshape(-1, half)
            self.thresholds.append(thresholds)
            leaves.append(indices)
        self.leaves = np.concatenate(leaves)

    def candidates(self, query: np.ndarray, n_leaves: int, at_least: int) -> np.ndarray:
        """Return candidate indices, probing ``n_leaves`` leaves at a time until ``at_least`` (or all) are found."""
        leaf_order = self._leaf_order(query)
        is_candidate = np.zeros(self.n_vectors, bool)
        while np.count_nonzero(is_candidate) < min(at_least, self.n_vectors):
            is_candidate[self.leaves[list(islice(leaf_order, n_leaves))]] = True
        return np.flatnonzero(is_candidate)

    def leaves_needed(self, query: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of leaves the query must probe to retrieve one target, two targets, and so on."""
        remaining = set(targets.tolist())
        probe_counts = []
        for n_probed, leaf in enumerate(self._leaf_order(query), 1):
            remaining.difference_update(self.leaves[leaf].tolist())
            probe_counts += [n_probed] * (
                len(targets) - len(remaining) - len(probe_counts)
            )
            if not remaining:
                break
        return probe_counts

    def _leaf_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, ranked by the sum of squared margins of the splits crossed."""
        projections = (self.directions @ _map_to_unit_sphere(query[None])[0]).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heappop(queue)
            thresholds = self.thresholds[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin >= 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * self.leaves_per_tree + node


def _map_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())
