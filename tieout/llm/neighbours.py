"""Approximate nearest neighbour search by inner product, using random projection forests.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each task handles one shard and one
block: it builds the shard's forest, collects each query's candidates through the forest's shared priority queue, and
reranks them by exact score. Only each query's top k per shard are merged. Because shard size is bounded, neither
memory use nor recall depends on the table size or on how the vectors cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tieout.llm.forest import RandomProjectionForest
from tieout.llm.texts import expand_ranges
from tieout.primitives.keyed import keep_top_n
from tieout.session import get_shuffle_partitions

_CALIBRATION_QUERIES = 48
_TILE_KEY = ("length", "shard", "block")


@dataclass(frozen=True)
class ForestSearchConfig:
    """Index and partitioning settings for the search.

    The number of leaves a query must visit depends on the data. Each task calibrates it by answering a sample of its
    queries by brute force, then uses the leaf count that reaches the target ``recall`` on that sample for all queries.
    """

    recall: float = 0.96
    trees: int = 64
    leaf_rows: int = 24
    shard_rows: int = 32_768
    block_queries: int = 1024


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all of them if there are fewer.

    Both inputs have an integer ``vec_id`` and an ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact double-precision ``score``. Ties go to the smaller ID. A query never matches its own ID.

    Rows are skipped if the ID is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Vectors of different dimensions are never compared. Rows that share an ID count as one, using their
    highest score. Other columns are ignored, and the result is empty if either input is empty.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = queries.count() // search.block_queries + 1
    n_shards = vectors.count() // search.shard_rows + 1
    n_partitions = get_shuffle_partitions(vectors.sparkSession)

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), lit(n_buckets)).cast("int")

    def replicate_to_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tiles = df.distinct().withColumn("shard", shard).withColumn("block", block)
        return tiles.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)

    def search_tile(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        return _search_shard(block, shard, k, search, seed=key[1].as_py())

    blocks = group_by_tile(
        queries, replicate_to_buckets(n_shards), hash_to_bucket(n_blocks)
    )
    shards = group_by_tile(
        vectors, hash_to_bucket(n_shards), replicate_to_buckets(n_blocks)
    )
    candidates = blocks.cogroup(shards).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    max_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = keep_top_n(max_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_rows.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("length")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, search: ForestSearchConfig, seed: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(shard):
        query_ids, queries = _to_numpy(block)
        index = _ShardIndex(*_to_numpy(shard), search, seed)
        n_leaves = index.calibrate(
            queries[:: -(-len(queries) // _CALIBRATION_QUERIES)], k, search.recall
        )
        for query_id, query in zip(query_ids, queries):
            ids, scores = index.search(query, query_id, k, n_leaves)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


class _ShardIndex:
    """Forest index over a shard's distinct vectors, so that duplicates don't crowd out other candidates."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        search: ForestSearchConfig,
        seed: int,
    ):
        self.vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, inverse))
        self.ids, self.first_id = ids[order], np.searchsorted(
            inverse[order], np.arange(len(self.vectors) + 1)
        )
        self.forest = RandomProjectionForest(
            self.vectors, search.trees, search.leaf_rows, seed
        )

    def calibrate(self, queries: np.ndarray, k: int, recall: float) -> int:
        """Return the number of leaves to visit to reach ``recall`` on these queries, at least one per tree."""
        ground_truth = (
            np.argsort(self.vectors @ query)[-(k + 1) :] for query in queries
        )
        leaf_counts = np.concatenate(
            [self.forest.leaves_needed(*pair) for pair in zip(queries, ground_truth)]
        )
        return max(
            int(np.quantile(leaf_counts, recall, method="higher")),
            len(self.forest.directions),
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` candidates, excluding ``query_id``."""
        candidates = self.forest.candidates(query, n_leaves, at_least=k + 1)
        # Unlike a matrix product, einsum rounds the same way at every row position, so duplicate vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(scores) > k + 1:
            top_mask = scores >= np.partition(scores, -(k + 1))[-(k + 1)]
            candidates = candidates[top_mask]
            scores = scores[top_mask]
        starts = self.first_id[candidates]
        candidate_indices, id_indices = expand_ranges(
            starts, np.minimum(self.first_id[candidates + 1], starts + k + 1)
        )
        ids = self.ids[id_indices]
        scores = scores[candidate_indices]
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        return ids[top_k], scores[top_k]
