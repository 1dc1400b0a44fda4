"""Cluster records that are transitively linked by shared attributes (connected components).

Records that share an attribute are linked to a single anchor record rather than to each other, so the graph grows
with the number of records instead of the number of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tieout.primitives.keyed import Lookup, join_lookup
from tieout.storage.scratch import materialize

# Stop contracting the graph at this many edges; a single task then finishes faster than further iterations would.
FINISH_AT_LINKS = 100_000


def cluster_members(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``cluster_id`` (the smallest member of its cluster) and ``cluster_size``.

    ``memberships`` has one row per ``member`` and group, with the group's smallest member as ``anchor``. Each member
    is assumed to belong to few groups; a group may have any number of members.
    """
    members = materialize(
        memberships.groupBy("member").agg(collect_set("anchor").alias("anchors"))
    )
    min_anchor = array_min("anchors").alias("node")
    edges = members.select(min_anchor, explode("anchors").alias("other"))
    labeled = join_lookup(
        members.select("member", min_anchor),
        find_connected_components(edges),
        ["node"],
        "left",
    )
    labeled = labeled.select("member", coalesce("component", "node").alias("component"))
    clusters = labeled.groupBy("component").agg(
        F.min("member").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_lookup(labeled, clusters, ["component"]).drop("component")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a (``node``, ``other``) edge list with its ``component``, identified by a representative node.

    Each iteration rehashes the nodes and merges each into its lowest-hashed neighbour, itself included. This shrinks
    any graph, including long chains, by a constant factor on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = _deduplicate_edges(edges)
    leader_tables = []
    while edges.count() > FINISH_AT_LINKS:
        leaders = Lookup(_select_leaders(edges, seed=len(leader_tables)), ["node"])
        half_contracted = materialize(
            leaders.join(edges)
            .selectExpr("other as node", "leader as other")
            .distinct()
        )
        edges = _deduplicate_edges(
            leaders.join(half_contracted).selectExpr("leader as node", "other")
        )
        leader_tables.append(leaders.table)

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, edges.toDF("node", "component").schema
    )
    for leaders in reversed(leader_tables):
        joined = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(normalized.filter("node != other").distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), col).alias("rank"), F.col(col).alias("id"))
        for col in ("node", "other")
    ]
    endpoints = edges.select(
        least(*ranked).alias("best"), explode(array("node", "other")).alias("node")
    )
    return endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label components in memory using hooking and pointer jumping. The caller must bound the graph's size."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[col] for col in ("node", "other") for batch in batches]
    ).dictionary_encode()
    left, right = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
