import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, documents, generate_text
from tieout.llm import bpe

TEXT_FRAGMENTS = [
    *"aAsé'. \n1Σ漢😀\u0301\u0316\u1100\u1161\xa0\x1c",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(
        st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 300])
    ),
    max_size=120,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(Path(vocabulary).read_text(encoding="utf-8"))


def leaves(text, leaf_chars, codec):
    texts = bpe.split_into_leaves(text, leaf_chars)
    return [
        bpe.EncodedSegment(leaf, ids.values.to_numpy())
        for leaf, ids in zip(texts, codec.encode_all(pa.array(texts)))
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(runs=FRAGMENT_RUNS, leaf_chars=st.sampled_from([7, 100, 400]))
def test_merged_segments_match_full_text_encoding(codec, runs, leaf_chars):
    text = "".join(fragment * count for fragment, count in runs)
    assert (
        bpe.merge_segments(leaves(text, leaf_chars, codec), codec).ids.tolist()
        == codec.encode(text).tolist()
    )


def test_batch_encoding_matches_tokenizer(codec):
    texts = [f"{char} Ab{char}{char}'S{char}1." for char in map(chr, range(0x2100))]
    assert codec.encode_all(pa.array(texts)).to_pylist() == [
        codec.encode(text).tolist() for text in texts
    ]


def test_merge_limits_reencoding_for_text_without_spaces(codec, monkeypatch):
    text = generate_text(1, 20_000).replace(" ", "")
    segments = leaves(text, 10_000, codec)
    expected_ids = codec.encode(text)
    original_encode = codec.encode
    windows = []
    monkeypatch.setattr(
        codec,
        "encode",
        lambda window: windows.append(window) or original_encode(window),
    )
    assert bpe.merge_segments(segments, codec).ids.tolist() == expected_ids.tolist()
    assert sum(map(len, windows)) < len(text) / 10


def test_ids_and_decoded_text_match_tokenizer(spark, vocabulary):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, "It's <|endoftext|> ΟΔΟΣ 12"),
        *[(2, long_text)] * 2,
        (2, long_text[1:]),
        (None, "a" * 9001),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, leaf_chars=2000, decode=True
    )
    assert sort_rows(
        encoded_df.filter(
            bpe.decoded("ids", vocabulary) == encoded_df["decoded"]
        ).collect()
    ) == sort_rows(expected)


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary, codec):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([500, None, -1, 10**6, 600],)], "ids array<int>"
    ).coalesce(1)
    expected = ["", "", codec.tokenizer.decode([500, 600])]
    assert [
        row[0] for row in ids_df.select(bpe.decoded("ids", vocabulary)).collect()
    ] == expected


def test_empty_table(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
