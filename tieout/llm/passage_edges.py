"""Boundary refinement for duplicate passages, which rarely align with chunk boundaries.

The chunks at both ends of a passage include surrounding text, so their digests don't match. To recover the full span,
a run of duplicate chunks is extended for as long as its text matches the *margin*: the few words adjacent to the first
occurrence of its outermost chunk. An ``edge`` identifies a chunk's start by its digest and its end by the complement.
"""

import re
from collections.abc import Iterable, Mapping
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    col,
    collect_list,
    inline,
    struct,
)

from tieout.llm.documents import DOCUMENT_KEY
from tieout.llm.texts import WHITE_SPACE
from tieout.primitives.keyed import join_lookup

Span = tuple[int, int]

_NORMALIZATION_TABLE = str.maketrans(
    ascii_uppercase + WHITE_SPACE, ascii_lowercase + " " * len(WHITE_SPACE)
)
_MAX_WORD_CHARS = 30
_SPACE = re.compile(r"\s")


def margins(
    texts: DataFrame, requested_edges: DataFrame, originals: DataFrame, width: int
) -> DataFrame:
    """Return each document's ``margins``, one of about ``width`` code points per ``edge`` in ``requested_edges``.

    ``originals`` has the ``digest``, ``start`` and ``end`` of each duplicate chunk's first occurrence in ``texts``.
    Each margin is extracted once, regardless of how many documents request it.
    """

    def make_edge(edge: Column, start: Column) -> Column:
        return struct(edge.alias("edge"), start.alias("start"))

    @arrow_udf("array<struct<edge: long, margin: string>>")
    def margins_udf(source_texts: pa.Array, edge_lists: pa.Array) -> pa.Array:
        results = (
            _extract_margins(text.as_py(), edges.as_py(), width)
            for text, edges in zip(source_texts, edge_lists)
        )
        return pa.array(
            results, pa.list_(pa.struct({"edge": pa.int64(), "margin": pa.string()}))
        )

    # A chunk may end partway through its last character, so the trailing margin starts at that character.
    edge_pair = array(
        make_edge(col("digest"), col("start") - width),
        make_edge(bitwise_not("digest"), col("end") - 1),
    )
    all_edges = originals.select(*DOCUMENT_KEY, inline(edge_pair))
    source_edges = join_lookup(
        all_edges,
        requested_edges.select("edge").distinct(),
        ["edge"],
        "left_semi",
        broadcast=False,
    )
    source_edges = source_edges.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("edge", "start")).alias("sides")
    )
    sources = join_lookup(texts, source_edges, DOCUMENT_KEY)
    edge_margins = (
        sources.select(inline(margins_udf("text", "sides")))
        .groupBy("edge")
        .agg(F.min("margin").alias("margin"))
    )
    margins_by_doc = join_lookup(
        requested_edges, edge_margins, ["edge"], broadcast=False
    ).groupBy(*DOCUMENT_KEY)
    return margins_by_doc.agg(collect_list(struct("edge", "margin")).alias("margins"))


def extend_span(
    text: str, run: Mapping[str, int], margin_by_edge: Mapping[int, str]
) -> Span:
    """Extend a run's ``start`` and ``end`` while the text matches the margins of its ``first`` and ``last`` digests."""
    start, end = run["start"], run["end"]
    if before := margin_by_edge.get(run["first"]):
        start -= _common_prefix_length(
            before[::-1], text[max(start - len(before), 0) : start][::-1]
        )
    if after := margin_by_edge.get(~run["last"]):
        end += _common_prefix_length(after, text[end - 1 : end - 1 + len(after)]) - 1
    return start, end


def merged(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge any that are adjacent or overlapping."""
    merged_spans: list[Span] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
        else:
            merged_spans.append((start, end))
    return merged_spans


def trim_to_word_boundaries(text: str, start: int, end: int) -> Span:
    """Shrink the span to start and end just after whitespace, if there is any nearby."""
    max_trim = min(_MAX_WORD_CHARS, (end - start) // 2)
    if start > 0 and (space := _SPACE.search(text, start - 1, start + max_trim)):
        start = space.end()
    if end < len(text) and (space := _SPACE.search(text[end - max_trim : end][::-1])):
        end -= space.start()
    return start, end


def _extract_margins(text: str, edges: list[dict], width: int) -> list[tuple[int, str]]:
    """Extract each edge's margin, padding the text so that its first and last words match as whole words elsewhere."""
    padded = f" {text} "
    return [
        (edge["edge"], padded[max(edge["start"] + 1, 0) : edge["start"] + 1 + width])
        for edge in edges
    ]


def _common_prefix_length(first: str, second: str) -> int:
    return len(
        commonprefix(
            [
                first.translate(_NORMALIZATION_TABLE),
                second.translate(_NORMALIZATION_TABLE),
            ]
        )
    )
