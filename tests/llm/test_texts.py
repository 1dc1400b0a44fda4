import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tieout.llm.texts import NOT_WHITE_SPACE, SLICE_BYTES, Words, slice_by_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé😀\x00 \n", max_size=70), max_size=5))
def test_tokens_and_offsets_match_reference_tokenizer(texts):
    tokens = Words(pa.array(texts, pa.string()), NOT_WHITE_SPACE)
    expected = [word for text in texts for word in split_words(text)]
    assert [
        word.decode() for word in tokens.spelled(np.arange(len(expected))).to_pylist()
    ] == expected
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    spans = zip(
        tokens.rows_at(tokens.starts),
        tokens.code_points(tokens.starts),
        tokens.code_points(tokens.ends),
    )
    assert [
        texts[row][start:end].replace("A", "a") for row, start, end in spans
    ] == expected


def test_only_equal_words_have_equal_hashes():
    distinct = [
        "a" * length + suffix for length in range(90) for suffix in ("a", "b", "b\x00")
    ]
    hashes = Words(
        pa.array([" ".join(distinct), "\n".join(distinct).upper()]), NOT_WHITE_SPACE
    ).hashes()
    assert hashes[: len(distinct)].tolist() == hashes[len(distinct) :].tolist()
    assert len(set(hashes)) == len(distinct)


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * 3 * SLICE_BYTES, "", *["y" * 1000] * 2000])
    slices = slice_by_bytes(texts)
    assert len(slices) > 3
    assert [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
