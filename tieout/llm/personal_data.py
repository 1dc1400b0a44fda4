"""Personal data (PII) detection by bootstrapping from seed entities to context patterns to new entities.

The seeds are email addresses, IP addresses, card numbers and phone numbers in standard formats. Each mention of a
candidate identifier has lexical context patterns, such as ``reach me at _``. Patterns and instances form a bipartite
graph that Spark scores iteratively: a pattern is scored by the fraction of its distinct instances known to be of one
kind, and an instance takes the score of its best pattern (following Pantel and Pennacchiotti, "Espresso", 2006).
Instances that match high-confidence patterns are flagged wherever they occur, even though no rule describes their
format. Callers can supply known identifiers of another type, such as customer numbers, as extra seeds to find the rest.

The corpus is scanned once. All later steps operate on mentions, so document text is never shuffled.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tieout.llm.documents import DOCUMENT_KEY, with_document_key, or_empty
from tieout.llm.texts import make_text_udf
from tieout.primitives.keyed import Lookup, join_lookup
from tieout.storage.scratch import materialize

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
ITERATIONS = 3
MIN_CONFIDENCE = 0.6

# Standard formats. Each regex consumes a whole run of its characters even if it is invalid, so no run is rescanned.
_SEED_REGEXES = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Candidate identifiers: grouped digits, or a token containing a digit, an at sign or an underscore.
_CANDIDATE = re.compile(
    r"(?<![\w.@+/-])(?:\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)+(?![\w@])|(?=[\w.+/-]*?[0-9@_])[\w@+][\w.@+/-]*\w)"
)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_MIN_IDENTIFIER_CHARS = 5
_CONTEXT_CHARS = 60
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_Z_95 = 1.96

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, instance: string, patterns: array<string>>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


def find_personal_data(
    docs: DataFrame,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in code points for each row of ``docs``.

    Spans are ordered by kind and then by start. ``SEED_KINDS`` spans come first and may overlap one another.
    ``DISCOVERED_KIND`` spans come last and never overlap another span.

    ``examples`` holds known identifiers of one type in an ``instance`` column and can be any size. They are used as
    seeds and reported as ``DISCOVERED_KIND``. An example is ignored if it is null, is shorter than five characters, or
    contains no digit, at sign or underscore.

    Null and empty texts have no spans. Duplicate rows and rows with null IDs each produce an output row, and duplicate
    texts do not increase confidence. Other columns are ignored, and empty input produces an empty result.
    """
    return _detect_spans(docs, iterations, min_confidence, examples).select(
        "doc_id", "spans"
    )


def redact(
    docs: DataFrame,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span with its kind, such as ``[email]``, preserving all rows and columns of ``docs``."""

    @arrow_udf("string")
    def mask_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    detections = (
        _detect_spans(docs, iterations, min_confidence, examples)
        .filter("size(spans) > 0")
        .distinct()
    )
    rows = join_lookup(with_document_key(docs), detections, DOCUMENT_KEY, "left")
    return rows.select(
        col("row").withField("text", mask_udf("text", "spans")).alias("row")
    ).select("row.*")


def bootstrap(mentions: DataFrame, iterations: int, min_confidence: float) -> DataFrame:
    """Return each non-seed ``instance`` found in the same contexts as seeds, with its inferred ``kind`` and ``score``.

    Each mention has an ``instance``, its ``patterns``, and a ``kind`` that is non-null only for seeds.
    """
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seeds = (
        mentions.filter("kind is not null")
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    labelled = seeds = Lookup(seeds.withColumn("score", lit(1.0)), ["instance"])
    discovered, n_discovered = seeds.table.limit(0), 0
    for _ in range(iterations):
        reliable_patterns = _score_patterns(labelled.join(edges, "left")).filter(
            col("best.score") >= min_confidence
        )
        matches = (
            join_lookup(edges, reliable_patterns, ["pattern"])
            .groupBy("instance")
            .agg(F.max("best").alias("best"))
        )
        discovered = materialize(
            seeds.join(matches, "left_anti").select(
                "instance", "best.kind", "best.score"
            )
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
        labelled = Lookup(seeds.table.union(discovered), ["instance"])
    return discovered


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for standard-format entities, using leftmost non-overlapping matches per kind."""
    for kind, regex in _SEED_REGEXES.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in regex.finditer(text)
                if _is_valid(kind, match[0])
            )


def _detect_spans(
    docs: DataFrame, iterations: int, min_confidence: float, examples: DataFrame | None
) -> DataFrame:
    doc_mentions = with_document_key(docs).select(
        *DOCUMENT_KEY,
        make_text_udf(_extract_mentions_batch, _MENTIONS_SCHEMA)("text").alias(
            "mentions"
        ),
    )
    doc_mentions = materialize(doc_mentions)
    mentions = doc_mentions.select(*DOCUMENT_KEY, inline("mentions"))
    discovered = _discover_identifiers(mentions, iterations, min_confidence, examples)

    new_spans = join_lookup(
        mentions.filter("kind is null"), discovered, ["instance"], "left_semi"
    ).groupBy(*DOCUMENT_KEY)
    new_spans = new_spans.agg(
        collect_set(struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")).alias(
            "added"
        )
    )
    seed_spans = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    seed_spans = transform(
        seed_spans, lambda mention: mention.dropFields("instance", "patterns")
    )
    spans = concat(seed_spans, sort_array(or_empty("added")))
    return join_lookup(doc_mentions, new_spans, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY, spans.alias("spans")
    )


def _discover_identifiers(
    mentions: DataFrame,
    iterations: int,
    min_confidence: float,
    examples: DataFrame | None,
) -> DataFrame:
    """Return each ``instance`` identified as PII by bootstrapping or ``examples`` rather than by a standard format."""
    if examples is None:
        return bootstrap(mentions, iterations, min_confidence)
    examples = examples.select(col("instance").cast("string")).distinct()
    labelled = join_lookup(
        mentions,
        examples.withColumn("given", lit(DISCOVERED_KIND)),
        ["instance"],
        "left",
    )
    discovered = bootstrap(
        labelled.withColumn("kind", coalesce("kind", "given")),
        iterations,
        min_confidence,
    )
    return discovered.select("instance").union(examples)


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return each pattern's ``best`` kind, scored by the Wilson lower bound of its share to discount small samples."""
    kinds = (*SEED_KINDS, DISCOVERED_KIND)
    support = (
        F.sum(when(col("kind") == kind, col("score")).otherwise(0)).alias(kind)
        for kind in kinds
    )
    total = col("instances")

    def score_kind(kind: str) -> Column:
        margin = _Z_95 * sqrt(col(kind) * (total - col(kind)) / total + _Z_95**2 / 4)
        lower_bound = (col(kind) + _Z_95**2 / 2 - margin) / (total + _Z_95**2)
        return struct(lower_bound.alias("score"), lit(kind).alias("kind"))

    pattern_stats = edges.groupBy("pattern").agg(
        count("*").alias("instances"), *support
    )
    return pattern_stats.select(
        "pattern", greatest(*map(score_kind, kinds)).alias("best")
    )


def _extract_mentions_batch(texts: pa.Array) -> pa.Array:
    candidate_texts = pc.if_else(pc.match_substring_regex(texts, "[0-9@_]"), texts, "")
    return pa.array(
        [
            _extract_mentions(text) if text else []
            for text in candidate_texts.to_pylist()
        ],
        pa.list_(_MENTION_ARROW_TYPE),
    )


def _extract_mentions(text: str) -> list[tuple]:
    spans = list(find_seed_spans(text))
    seed_ranges = sorted(span[1:] for span in spans)
    running_max_end = list(accumulate((end for _, end in seed_ranges), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_IDENTIFIER_CHARS
            and running_max_end[bisect_left(seed_ranges, (end,))] <= start
        ):
            spans.append((None, start, end))
    return [
        (kind, start, end, text[start:end], _extract_context_patterns(text, start, end))
        for kind, start, end in spans
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return same-line context windows of several sizes around a mention, with the mention replaced by ``_``."""
    before = _CONTEXT_WORD.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind']}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
