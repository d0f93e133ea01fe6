"""Check the vectorized text utilities shared by all operators against plain Python."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.llm.text import Words, iter_chunks, hash_ngrams
from dustline.llm.xxh64 import xxh64
from tests.llm.support import split_words

TEXTS = st.lists(st.text("ab é\n\x00", max_size=40) | st.text(max_size=20), max_size=6)


def to_sliced_arrow_array(texts):
    return pa.array(["a text before the slice", *texts], pa.large_string())[1:]


@settings(deadline=None)
@given(TEXTS)
def test_splits_and_hashes_words(texts):
    words = Words.split(to_sliced_arrow_array(texts))
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_filtering_after_split_matches_filtering_before_split(texts, rng):
    mask = np.array([rng.random() < 0.5 for _ in texts], bool)
    actual = Words.split(to_sliced_arrow_array(texts)).only(mask)
    expected = Words.split(to_sliced_arrow_array(texts).filter(mask))
    assert all(
        np.array_equal(*pair)
        for pair in zip(vars(actual).values(), vars(expected).values())
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.normalized(
        to_sliced_arrow_array(["“Déjà-VU”—l'été\u00a03.5", "漢字abc"])
    )
    assert words.strings().to_pylist() == [
        "déjà",
        "vu",
        "l",
        "été",
        "3",
        "5",
        "漢",
        "字",
        "abc",
    ]


def test_ngrams_do_not_cross_text_boundaries():
    words = Words.split(to_sliced_arrow_array(["a b c", "d", "", "a b c d"]))
    hashes, starts = hash_ngrams(words.hashes(), words.owners, 3)
    assert starts.tolist() == [0, 4, 5] and hashes[0] == hashes[1] != hashes[2]


def test_chunks_contain_whole_texts_in_order():
    actual = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(["aaaa", None, "b" * 22, "c", ""]), size=10)
    ]
    assert actual == [["aaaa", "", "b" * 22], ["c", ""]]


def test_xxh64_matches_xxhash_library_at_every_length():
    data = np.random.default_rng(0).integers(256, size=300, dtype=np.uint8)
    starts = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start : 2 * start].tobytes(), 42)
        for start in starts
    ]
    assert xxh64(data, starts, 2 * starts, 42).tolist() == expected
