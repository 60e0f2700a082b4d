import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from capcurve.llm.words import WHITESPACE_BYTES, iter_batch_slices, split_words

WORD_STRATEGY = st.sampled_from(
    ["a", "b", "a\x00", "é", " ", "\n", "abcdefgh", "x" * 47, "😀"]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(WORD_STRATEGY, max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE_BYTES
    )
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    ngrams = [
        tuple(text_words[start : start + ngram_size])
        for text_words in expected
        for start in range(len(text_words))
    ]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert (
        len(set(ngrams))
        == len(set(words.runs(ngram_size)))
        == len(set(zip(ngrams, words.runs(ngram_size))))
    )


@given(TEXTS_STRATEGY, st.integers(1, 60))
def test_slices_cover_batch_and_exceed_byte_limit_only_for_single_text(
    texts, max_bytes
):
    chunks = [
        texts[batch_slice]
        for batch_slice in iter_batch_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) == 1 or len("".join(filter(None, chunk)).encode()) <= max_bytes
        for chunk in chunks
    )
