"""Exact Jaccard similarity edges between stored sets, and their connected components.

Only connectivity matters, so sets already in the same component don't need to be compared. This avoids a quadratic
number of comparisons in large clusters of near-duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tieout.llm.set_blocks import link_in_blocks
from tieout.primitives.clusters import find_connected_components
from tieout.primitives.keyed import Lookup, join_lookup, get_rows_per_salt_bucket
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize


class SimilarityGraph:
    """Incrementally built graph linking sets (``node``, ``elements``) that are at least ``percent`` similar."""

    def __init__(self, sets: DataFrame, percent: int):
        self.percent = percent
        self.sets = Lookup(sets, ["node"], broadcast=False)
        self.sets.prepare()
        self.links = sets.sparkSession.range(0).selectExpr("id as node", "id as other")
        self.labels: Lookup | None = None

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the current ``component`` of each row's ``node``."""
        if self.labels is None:
            return df.withColumn("component", col("node"))
        return self.labels.join(df, "left").withColumn(
            "component", coalesce("component", "node")
        )

    def verify(self, pairs: DataFrame) -> None:
        """Add an edge for each (``node``, ``other``) pair whose exact Jaccard similarity meets the threshold."""
        pairs = materialize(pairs.select("node", "other").distinct())
        if pairs.isEmpty():
            return
        swap_exprs = ("other as node", "node as other")
        with_one_set = self.sets.join(pairs).selectExpr(
            *swap_exprs, "elements as others"
        )
        with_both_sets = self.sets.join(
            with_one_set, like=pairs.selectExpr(*swap_exprs)
        )
        intersection_size = size(array_intersect("elements", "others")).cast("long")
        total_size = size("elements").cast("long") + size("others")
        self._add(
            with_both_sets.filter(
                (100 + self.percent) * intersection_size >= self.percent * total_size
            )
        )

    def complete(self, nodes: DataFrame) -> None:
        """Use prefix filtering to find all remaining edges among ``nodes`` that would merge two components.

        With elements ordered globally by ascending frequency, two similar sets must share a prefix element (Xiao,
        Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Sets that only share a
        common passage don't. Sets with the same prefix element are first compared with a representative pivot, which
        merges a large cluster in one pass. The remaining sets are then compared in blocks with all candidates that
        pass the size filter.
        """
        nodes = materialize(nodes.select("node").distinct())
        n_nodes = nodes.count()
        if not n_nodes:
            return
        prefixes = materialize(
            self._prefixes(self.sets.table.join(nodes, "node", "left_semi"), n_nodes)
        )
        unmatched = self._outsiders(prefixes)
        if unmatched.isEmpty():
            return
        previous_labels = self.labels
        self.verify(
            unmatched.filter(_passes_size_filter("pivot")).selectExpr(
                "node", "pivot.node as other"
            )
        )
        if self.labels is not previous_labels:
            unmatched = self._outsiders(prefixes)
        if not unmatched.isEmpty():
            self._add(
                link_in_blocks(
                    self._regions(unmatched, prefixes), self.sets, self.percent
                )
            )

    def _add(self, edges: DataFrame) -> None:
        edges = materialize(edges.select("node", "other"))
        if not edges.isEmpty():
            self.links = self.links.union(edges)
            self.labels = Lookup(find_connected_components(self.links), ["node"])

    def _regions(self, unmatched: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return each pivot's unmatched sets and their candidate matches across all of its prefix elements."""
        probes = unmatched.withColumns(
            {"region": col("pivot.node"), "seeks": lit(True)}
        )
        size_bounds = (
            probes.groupBy("element", "region")
            .agg(_loosest_size_bounds())
            .withColumn("seeks", lit(False))
        )
        candidates = self.placed(
            join_lookup(prefixes, size_bounds, ["element"]).filter(
                _passes_size_filter("easiest")
            )
        )
        columns = ("region", "seeks", "node", "component", "size")
        return materialize(
            probes.select(*columns).union(candidates.select(*columns)).distinct()
        )

    def _prefixes(self, sets: DataFrame, n_nodes: int) -> DataFrame:
        """Return the prefix elements of each set that also occur in another set.

        ``reach`` is the size of the largest set that could meet the threshold if this were the first shared element.
        """
        spark = sets.sparkSession
        sets = sets.repartition(get_shuffle_partitions(spark), "node")
        posting = struct("node", size("elements").cast("long").alias("size")).alias(
            "holder"
        )
        salt = pmod(
            xxhash64("node"), lit(n_nodes // get_rows_per_salt_bucket(spark) + 1)
        ).alias("part")
        exploded = sets.select(posting, salt, "elements").select(
            "holder", "part", explode("elements").alias("element")
        )
        posting_lists = exploded.groupBy("element", "part").agg(
            collect_list("holder").alias("holders")
        )
        counted = posting_lists.withColumn(
            "frequency", F.sum(size("holders")).over(Window.partitionBy("element"))
        )
        entry = struct("frequency", "element").alias("entry")
        shared = counted.filter("frequency > 1").select(entry, inline("holders"))
        ordered = shared.groupBy("node", "size").agg(
            sort_array(collect_list("entry"))["element"].alias("shared")
        )

        # Elements unique to a set sort first, so they count toward the prefix length.
        prefix_length = (
            f"greatest(int(size(shared) - (size * {self.percent} + 99) div 100 + 1), 0)"
        )
        prefix_expr = (
            f"posexplode(slice(shared, 1, {prefix_length})) as (place, element)"
        )
        return ordered.selectExpr(
            "node", "size", "size(shared) as n_shared", prefix_expr
        ).selectExpr(
            "element",
            "node",
            "size",
            "size - n_shared + place as position",
            f"(n_shared - place) * {100 + self.percent}L div {self.percent} - size as reach",
        )

    def _outsiders(self, prefixes: DataFrame) -> DataFrame:
        """Return prefix entries that pass their element's size filter but are outside its ``pivot``'s component."""
        labeled = self.placed(prefixes)
        element_stats = labeled.groupBy("element").agg(
            F.min(struct("position", "size", "node", "reach", "component")).alias(
                "pivot"
            ),
            _loosest_size_bounds(),
            (F.min("component") != F.max("component")).alias("divided"),
        )
        joined = join_lookup(
            labeled,
            element_stats.filter("divided and easiest.size <= easiest.reach"),
            ["element"],
        )
        return materialize(
            joined.filter(
                _passes_size_filter("easiest")
                & (col("component") != col("pivot.component"))
            )
        )


def _loosest_size_bounds() -> Column:
    """Aggregate a group's minimum size and maximum reach, giving bounds that accept anything one of its entries would."""
    return struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
        "easiest"
    )


def _passes_size_filter(bounds_col: str) -> Column:
    return (col("size") <= col(f"{bounds_col}.reach")) & (
        col(f"{bounds_col}.size") <= col("reach")
    )
