import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tieout.llm.forest import RandomProjectionForest
from tieout.llm.neighbours import ForestSearchConfig, nearest_neighbours


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def test_recall_against_brute_force_over_several_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9000, 24)) * rng.uniform(0.5, 2, (9000, 1))
    vectors[1::3] = vectors[1]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    config = ForestSearchConfig(trees=8, shard_rows=4000, block_queries=100)
    results = (
        nearest_neighbours(df.filter("vec_id % 50 = 0"), df, 10, config)
        .orderBy("query_id", "rank")
        .collect()
    )

    hits = 0
    for i, query_id in enumerate(range(0, 9000, 50)):
        rows, scores = results[10 * i : 10 * i + 10], (vectors * vectors[query_id]).sum(
            axis=1
        )
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        assert [(row.query_id, row.rank) for row in rows] == [
            (query_id, rank) for rank in range(1, 11)
        ]
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(ground_truth))
    assert hits / len(results) >= 0.9


def test_forest_has_high_recall_with_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 100, axis=0
    ) + 0.2 * rng.standard_normal((20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = RandomProjectionForest(vectors, trees=16, leaf_rows=24, seed=0)
    candidates = [forest.candidates(query, 32, at_least=10) for query in vectors[::500]]
    hits = [
        np.isin(np.argsort(vectors @ query)[-10:], indices)
        for query, indices in zip(vectors[::500], candidates)
    ]
    assert max(map(len, candidates)) < 1500 and np.mean(hits) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        *[(3, [2.0, -1.0])] * 2,
        (4, [-1.0, 0.0]),
        (4, [-3.0, 0.0]),
        (6, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    result_df = nearest_neighbours(df.filter("vec_id = 1 or vec_id > 5"), df, 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 3, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_tables(spark):
    df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(df, empty_df, 3).collect()
        == nearest_neighbours(empty_df, df, 3).collect()
        == []
    )
