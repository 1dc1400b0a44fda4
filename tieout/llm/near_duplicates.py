"""Near-duplicate document clustering using circulant MinHash, LSH banding and exact Jaccard verification.

1. The first scan computes a sketch for each document. Documents with identical shingle sets collapse into one node.
2. Nodes whose signatures match in a band share a bucket. A second scan builds full shingle sets for only those nodes.
3. Each bucket member is verified against the bucket's anchor, so comparisons are linear in the bucket size.
4. A bucket is resolved once all its non-anchor members are connected. Unresolved buckets fall back to an exact search,
   so bucket sizes are never capped and a poor choice of anchor never loses an edge.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from tieout.llm.documents import DOCUMENT_KEY, with_document_key
from tieout.llm.minhash import CirculantMinHash, set_digests, shingle_sets
from tieout.llm.similar_sets import SimilarityGraph
from tieout.llm.texts import records, make_text_udf
from tieout.primitives.keyed import (
    GROUP_SIZE,
    Lookup,
    join_lookup,
    repeated,
    aggregate_by_key,
)
from tieout.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** rows) ** bands``. With the defaults,
    this false negative rate is three in a million at the threshold and less than one in a trillion at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. Shingles are compared by 64-bit hash. ``component_id`` is the smallest ID in the document's connected
    component, and ``kept`` is true for the document with that ID.

    Null texts and texts with no words match nothing. Duplicate rows each produce an output row, and rows that share
    an ID are evaluated on their own text. A row with a null ID is kept only if all IDs in its group are null. Other
    columns are ignored, and empty input produces an empty result.
    """
    return _assign_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group found by ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ID is kept. Ties between rows with the same ID and text are broken arbitrarily.
    """
    keep_counts = (
        _assign_groups(docs, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(count_if("leads").alias("staying"))
    )
    duplicate_keys = Lookup(keep_counts.filter("staying != 1"), DOCUMENT_KEY)
    deduplicated = duplicate_keys.join(with_document_key(docs), "left_anti").select(
        "row"
    )
    tied_keys = duplicate_keys.table.filter("staying > 1")
    if not tied_keys.isEmpty():
        tied_rows = join_lookup(
            with_document_key(docs), tied_keys, DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.dropDuplicates(list(DOCUMENT_KEY)).select("row")
        )
    return deduplicated.select("row.*")


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, config))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    aggregations = F.min(sort_key).alias("first"), first("buckets").alias("buckets")
    nodes = aggregate_by_key(
        sketches.filter("n_shingles > 0"), ["digest"], *aggregations
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    components = _build_similarity_graph(docs, nodes, config).placed(
        nodes.drop("buckets")
    )
    leaders = components.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum(GROUP_SIZE).alias("n_rows")
    )
    node_leaders = join_lookup(
        components, leaders.filter("n_rows > 1"), ["component"]
    ).select("digest", "leader")
    rows = join_lookup(sketches, node_leaders, ["digest"], "left").withColumn(
        "leader", coalesce("leader", sort_key)
    )
    return rows.select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        expr("doc_id <=> leader.doc_id").alias("kept"),
        (sort_key == col("leader")).alias("leads"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    minhash = CirculantMinHash(config.bands, config.rows)

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, config.shingle_words)
        sizes = [len(shingles) for shingles in sets]
        return records(
            n_shingles=sizes,
            digest=set_digests(sets),
            buckets=_to_int64_lists(minhash.buckets(sets)),
        )

    sketch_udf = make_text_udf(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )
    return (
        with_document_key(docs)
        .withColumn("sketch", sketch_udf("text"))
        .select(*DOCUMENT_KEY, "sketch.*")
    )


def _build_similarity_graph(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> SimilarityGraph:
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    anchors = repeated(node_buckets, ["bucket"], F.min("node").alias("other")).select(
        "bucket", "other"
    )
    members = materialize(
        join_lookup(node_buckets, anchors, ["bucket"], broadcast=False)
    )

    graph = SimilarityGraph(
        _recompute_shingle_sets(docs, nodes.join(members, "node", "left_semi"), config),
        config.percent,
    )
    anchor_pairs = members.filter("node != other")
    graph.verify(anchor_pairs)

    buckets = (
        graph.placed(anchor_pairs)
        .groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("divided"))
    )
    graph.complete(
        join_lookup(anchor_pairs, buckets.filter("divided"), ["bucket"], "left_semi")
    )
    return graph


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the given nodes' shingle sets from text, since storing all sets takes more space than the corpus."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return _to_int64_lists(shingle_sets(texts, config.shingle_words))

    node_keys = nodes.select("node", "first.doc_id", "first.text_hash")
    texts = (
        join_lookup(with_document_key(docs).drop("row"), node_keys, DOCUMENT_KEY)
        .select("node", "text")
        .distinct()
    )
    return texts.select(
        "node", make_text_udf(shingle_batch, "array<long>")("text").alias("elements")
    )


def _to_int64_lists(rows: list[np.ndarray] | np.ndarray) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))
