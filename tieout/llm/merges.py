"""Vectorized byte-pair encoding (BPE) for batches of words."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tieout.llm.texts import expand_ranges

# Short words of Latin or Cyrillic letters and common symbols, which behave the same in every Unicode version.
_PLAIN_WORD = "^[!-~¡-ɏЀ-ҁ‐-‧]{1,40}$"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_NORMALIZERS = [{"type": "NFC"}, _WHITESPACE_NORMALIZER, {"type": "Lowercase"}]
# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class WordMerger:
    """Byte-level BPE encoder for tokenizers that lowercase text, drop whitespace and use an end-of-word suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self.inner_ids = np.array([vocab[char] for char in byte_chars])
        self.final_ids = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in byte_chars]
        )
        self.pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            pa.int64(),
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )
        self.pieces = regex.compile(
            f"{config['pre_tokenizer']['pretokenizers'][0]['pattern']['Regex']}| "
        )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]

    @classmethod
    def of(cls, tokenizer_json: str) -> "WordMerger | None":
        """Build a merger from a tokenizer's JSON config, or return None if the tokenizer is unsupported."""
        match config := json.loads(tokenizer_json):
            case {
                "normalizer": {"normalizers": normalizers},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "type": "Split",
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {
                    "end_of_word_suffix": str(),
                    "continuing_subword_prefix": None,
                    "ignore_merges": False,
                },
            } if normalizers == _NORMALIZERS and " " not in "".join(
                regex.findall(pattern, " a b 1 2 . , ")
            ):
                return cls(config)
        return None

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that ``encode`` supports."""
        is_supported = pc.match_substring_regex(words, _PLAIN_WORD)
        for token in self.added_tokens:
            is_supported = pc.and_not(is_supported, pc.match_substring(words, token))
        return is_supported.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs. Words are pre-tokenized, and each distinct piece is encoded only once."""
        text = unicodedata.normalize(
            "NFC", " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
        ).lower()
        pieces = pa.array(self.pieces.findall(text), pa.string()).dictionary_encode()
        indices = pieces.indices.to_numpy()
        # The text starts with a space, so dictionary index 0 marks the word separators.
        spaces = np.flatnonzero(indices == 0)
        return concat_list_ranges(
            self._merged(pieces.dictionary).take(indices[indices > 0]),
            spaces - np.arange(len(spaces)),
        )

    def _merged(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to pieces, batched by length from longest to shortest.

        Each piece merges its highest-priority pair, if any, and moves to the next shorter batch.
        """
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        symbols = self.inner_ids[data]
        symbols[starts + lengths - 1] = self.final_ids[data[starts + lengths - 1]]

        for width in range(lengths.max(), 1, -1):
            piece_idx = np.flatnonzero(lengths == width)
            if not len(piece_idx):
                continue
            positions = starts[piece_idx, None] + np.arange(width)
            rows = symbols[positions]
            ranks = pc.index_in((rows[:, :-1] << 32 | rows[:, 1:]).ravel(), self.pairs)
            ranks = (
                pc.fill_null(ranks, len(self.pairs)).to_numpy().reshape(-1, width - 1)
            )
            best = ranks.argmin(axis=1)
            mergeable = np.flatnonzero(
                ranks[np.arange(len(rows)), best] < len(self.pairs)
            )
            rows, best = rows[mergeable], best[mergeable]
            symbols[positions[mergeable, :-1]] = np.where(
                np.arange(width - 1) > best[:, None], rows[:, 1:], rows[:, :-1]
            )
            symbols[positions[mergeable, best]] = self.merged_ids[
                ranks[mergeable, best]
            ]
            lengths[piece_idx[mergeable]] -= 1

        token_ids = symbols[expand_ranges(starts, starts + lengths)[1]].astype(np.int32)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths)).astype(np.int32), token_ids
        )


def concat_list_ranges(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
