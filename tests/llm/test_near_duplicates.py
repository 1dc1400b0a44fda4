from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    generate_text,
    split_words,
    words,
)
from tieout.llm import set_blocks
from tieout.llm.minhash import UNIVERSE_BITS, CirculantMinHash, shingle_sets
from tieout.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tieout.llm.similar_sets import SimilarityGraph


def shingles(text, width):
    tokens = split_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_groups(sets):
    """Return the indices in each set's connected component, linking sets with at least 80% Jaccard similarity."""
    groups = [{i} for i in range(len(sets))]
    for left, right in combinations(range(len(sets)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 80 * len(
            sets[left] | sets[right]
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    return groups


def generate_edited_text(seed, count, n_edits, variant):
    tokens, rng = words(seed, count), Random(variant)
    for _ in range(n_edits):
        tokens[rng.randrange(count)] = f"w{rng.random()}"
    return " ".join(tokens)


def test_minhash_signature_is_derived_from_two_permutations():
    minhash, (elements,) = CirculantMinHash(4, 3), shingle_sets(
        pa.array([generate_text(1, 3000)]), 5
    )
    ranks = minhash.wrapped_ranks[: 1 << UNIVERSE_BITS]
    positions = minhash.scatter[elements >> (64 - UNIVERSE_BITS)]
    assert minhash.signatures([elements])[0].tolist() == [
        np.roll(ranks, -shift)[positions].min() for shift in range(12)
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    texts = [generate_text(1, 800), generate_edited_text(1, 800, 40, 1)]
    signature_a, signature_b = CirculantMinHash(200, 5).signatures(
        shingle_sets(pa.array(texts), 5)
    )
    set_a, set_b = (shingles(text, 5) for text in texts)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(set_a & set_b) / len(set_a | set_b), abs=0.05
    )


def test_groups_match_brute_force(spark):
    texts = [
        *(
            generate_edited_text(1, 120, 1 + variant % 4, variant)
            for variant in range(60)
        ),
        *(
            f"{generate_text(2, 60)} {generate_text(100 + n_extra, n_extra)}"
            for n_extra in range(5, 45)
        ),
        *(" ".join(words(3, 400)[start : start + 100]) for start in range(0, 300, 10)),
        *[
            generate_text(4, 43),
            generate_text(4, 53),
            generate_text(5, 42),
            generate_text(5, 53),
        ],
        *[
            "Two Words",
            "two\twords",
            "two",
            generate_text(6, 40_000),
            generate_edited_text(6, 40_000, 50, 1),
        ],
    ]
    Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, generate_text(7, 30)),
        (None, texts[2]),
        *EDGE_CASE_ROWS,
    ]
    sets = [shingles(text, 4) for _, text in rows]
    expected = []
    for (doc_id, _), doc_shingles, group in zip(rows, sets, brute_force_groups(sets)):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        expected.append((doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id))
    assert sort_rows(
        near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(shingle_words=4)
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_exact_search_alone_finds_every_component(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_ELEMENTS", 5000)
    rng = Random(1)
    sets = [set(rng.sample(range(17), rng.randint(4, 11))) for _ in range(250)]
    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "node long, elements array<long>"
    )
    graph = SimilarityGraph(sets_df, 80)
    graph.complete(sets_df)
    labels = {row.node: row.component for row in graph.placed(sets_df).collect()}
    expected = brute_force_groups(sets)
    assert 20 < sum(len(group) > 1 for group in expected) < 230
    assert [
        {node for node in labels if labels[node] == labels[i]} for i in range(len(sets))
    ] == expected


def test_near_duplicates_are_grouped_transitively_without_original(spark):
    rows = [
        (variant, generate_edited_text(1, 70, 1 + variant % 2, variant))
        for variant in range(150)
    ]
    groups = brute_force_groups([shingles(text, 5) for _, text in rows])
    results = near_duplicate_groups(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.component_id for row in results] == list(map(min, groups))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected_rows = [
        (1, generate_text(1, 200)),
        (3, generate_text(2, 200)),
        (3, generate_text(3, 200)),
        (904, None),
        *EDGE_CASE_ROWS,
    ]
    duplicate_rows = [
        (2, generate_edited_text(1, 200, 1, 1)),
        (None, generate_text(1, 200)),
        (3, generate_text(2, 200)),
        (900, None),
    ]
    docs = documents(spark, duplicate_rows + expected_rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(
        documents(spark, expected_rows).collect()
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
