"""Byte-pair encoding and decoding with a given vocabulary, sharing long texts among tasks by tree concatenation.

A long text is halved again and again, at any character and even inside a word. The leaves are dealt out over the
cluster and encoded apart. They are then joined pairwise up the tree. Tokens next to a join may be wrong, so a window
around it is encoded afresh, and doubled until its tokens agree exactly with both sides. At worst it covers both.
A short text is a tree of one leaf and is encoded where it is read.

The vocabulary is a file of the ``tokenizers`` library.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tieout.llm.merges import WordMerger, concat_list_ranges
from tieout.llm.texts import limit_arrow_batch_size, slice_by_bytes
from tieout.session import get_shuffle_partitions

LEAF_CHARS = 32_768

_FIRST_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 8
_SLICE_BYTES = 2 << 20
_TOKENS_PER_SLICE = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    vocabulary_file: str,
    leaf_chars: int = LEAF_CHARS,
    decode: bool = False,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id`` and the token ``ids`` of its whole text.

    They are those that the tokenizer gives for the text in one piece, without added special tokens, truncation or
    padding. Null and empty texts have no tokens. Repeated rows and null IDs each get their row. Other columns are
    ignored, and an empty table gives an empty result. The file is read only where the job is submitted.

    With ``decode``, the same pass adds the ``decoded`` text, which spares each task a second Python process.
    """
    limit_arrow_batch_size(docs.sparkSession)
    codec = Codec(Path(vocabulary_file).read_text(encoding="utf-8"))
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)

    def with_ids(
        rows: DataFrame, kept: list[str], make: Callable, decoding: bool
    ) -> DataFrame:
        def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, ids in make(batch):
                    done = batch[part].select(kept).append_column("ids", ids)
                    yield (
                        done.append_column("decoded", codec.decode_all(ids))
                        if decoding
                        else done
                    )

        added = "ids array<int>, decoded string" if decoding else "ids array<int>"
        return rows.mapInArrow(add_ids, f"{rows.select(*kept).schema.toDDL()}, {added}")

    def encode_texts(batch: pa.RecordBatch) -> Iterator[tuple[slice, pa.Array]]:
        return (
            (part, codec.encode_all(batch["text"][part]))
            for part in slice_by_bytes(batch["text"], _SLICE_BYTES)
        )

    def join_leaves(batch: pa.RecordBatch) -> Iterator[tuple[slice, pa.Array]]:
        for row, leaves in enumerate(batch["leaves"]):
            pieces = [
                EncodedSegment(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                for leaf in leaves
            ]
            yield slice(row, row + 1), pa.array(
                [merge_segments(pieces, codec).ids], _TOKEN_IDS_TYPE
            )

    @arrow_udf("array<string>")
    def leaves_of(long_texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text.as_py(), leaf_chars) for text in long_texts],
            pa.list_(pa.string()),
        )

    long = texts.filter(is_long).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    leaves = long.select(
        "doc_id", "text_hash", posexplode(leaves_of("text")).alias("place", "text")
    )
    leaves = leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))
    leaves = leaves.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id", "text_hash", "place"
    )
    trees = with_ids(leaves, leaves.columns, encode_texts, decoding=False).groupBy(
        "doc_id", "text_hash", "copies"
    )
    trees = trees.agg(
        sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves")
    )
    joined = with_ids(trees, ["doc_id", "copies"], join_leaves, decode)
    joined = joined.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "copy", "copies"
    )
    return with_ids(texts.filter(~is_long), ["doc_id"], encode_texts, decode).union(
        joined
    )


def decoded(ids: Column | str, vocabulary_file: str) -> Column:
    """The text that the tokenizer makes of a column of token IDs, special tokens included.

    A null or empty array gives empty text. Null and unknown IDs are passed over.
    """
    codec = Codec(Path(vocabulary_file).read_text(encoding="utf-8"))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * _TOKENS_PER_SLICE // (len(batch.values) + 1))
            for done in range(0, len(batch), step):
                yield codec.decode_all(batch.slice(done, step))

    return decode(coalesce(ids, array()).cast("array<int>"))


class Codec:
    """A vocabulary as tasks get it. The tokenizer itself is slow to load, so a task does that only if it must."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.definition = tokenizer.to_str()
        self.merger = WordMerger.of(self.definition)
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )
        self.has_decoder = tokenizer.decoder is not None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> np.ndarray:
        """The IDs of one text."""
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The IDs of each text.

        Where white space only separates words, each distinct word is encoded once: the plain ones in bulk, and the
        few others by the tokenizer.
        """
        if self.merger is None:
            return pa.array(map(self.encode, texts.to_pylist()), _TOKEN_IDS_TYPE)
        worded = pc.ascii_split_whitespace(texts)
        words = worded.flatten().dictionary_encode()
        plain = self.merger.accepts(words.dictionary)
        others = pa.array(
            map(self.encode, words.dictionary.filter(~plain).to_pylist()),
            _TOKEN_IDS_TYPE,
        )
        ids = pa.concat_arrays(
            [self.merger.encode(words.dictionary.filter(plain)), others]
        )
        places = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        return concat_list_ranges(
            ids.take(places[words.indices.to_numpy()]), worded.offsets.to_numpy()
        )

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of IDs. Without a decoder, the tokenizer joins tokens by spaces."""
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        unknown = np.flatnonzero((flat < 0) | (flat >= len(self.tokens)))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets = (offsets - np.searchsorted(unknown, offsets)).astype(np.int32)
        flat = np.delete(flat, unknown)
        if not self.has_decoder:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self.tokens.take(flat)), " "
            )
        rows = pa.ListArray.from_arrays(offsets, flat).to_pylist()
        return pa.array(
            [self.tokenizer.decode(row, skip_special_tokens=False) for row in rows],
            pa.string(),
        )


class EncodedSegment(NamedTuple):
    """A stretch of text and the IDs that it has when encoded alone."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """The leaves of a text: its halves, and theirs, until each is short enough."""
    middle = _next_character_boundary(text, len(text) // 2)
    if len(text) <= leaf_chars or middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_segments(pieces: Sequence[EncodedSegment], codec: Codec) -> EncodedSegment:
    """Consecutive pieces as one, joined pairwise up a balanced tree."""
    if len(pieces) == 1:
        return pieces[0]
    left = merge_segments(pieces[: len(pieces) // 2], codec)
    right = merge_segments(pieces[len(pieces) // 2 :], codec)
    reach = _FIRST_WINDOW_CHARS
    while (ids := _try_splice(left, right, reach, codec)) is None:
        reach *= 2
    return EncodedSegment(left.text + right.text, ids)


def _try_splice(
    left: EncodedSegment, right: EncodedSegment, reach: int, codec: Codec
) -> np.ndarray | None:
    """The IDs of both pieces together, or None if the join disturbs more than ``reach`` characters on a side.

    Encoding the window with and without the join shows which tokens the join changes. A side agrees if it ends in
    exactly those tokens and in several unchanged ones beyond them, or if the window holds all of it.
    """
    before = left.text[
        (
            _next_character_boundary(left.text, len(left.text) - reach)
            if reach < len(left.text)
            else 0
        ) :
    ]
    after = right.text[: _next_character_boundary(right.text, reach)]
    head = codec.encode(before)
    tail = codec.encode(after)
    window = codec.encode(before + after)
    same_head = _common_prefix_length(window, head)
    same_tail = _common_prefix_length(window[same_head:][::-1], tail[::-1])
    changed_left = len(head) - same_head
    changed_right = len(tail) - same_tail
    if (
        before != left.text
        and _common_prefix_length(head[::-1], left.ids[::-1])
        < changed_left + _MIN_MATCHING_TOKENS
    ):
        return None
    if (
        after != right.text
        and _common_prefix_length(tail, right.ids)
        < changed_right + _MIN_MATCHING_TOKENS
    ):
        return None
    patch = window[same_head : len(window) - same_tail]
    return np.concatenate(
        [left.ids[: len(left.ids) - changed_left], patch, right.ids[changed_right:]]
    )


def _next_character_boundary(text: str, place: int) -> int:
    """The first place from here on that doesn't part a character from its combining marks, which may be reordered."""
    while place < len(text) and unicodedata.category(text[place]).startswith("M"):
        place += 1
    return place


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    shorter = min(len(first), len(second))
    differing = np.flatnonzero(first[:shorter] != second[:shorter])
    return int(differing[0]) if len(differing) else shorter
