"""Tests for word tokenization, hashing and the underlying array helpers."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ripplecast.llm.arrays import KeyIndex, mix, window_hashes
from ripplecast.llm.words import SLICE_BYTES, slice_ranges, split_words
from tests.llm.corpus import to_arrow_strings, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉé😀\0 \t\n\x0b\x85\xa0", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_python_reference(texts):
    words = split_words(to_arrow_strings("skipped", *texts)[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_word_hashes_depend_on_content_length_and_chunk_order():
    words = ["x" * 40, "x" * 39 + "y", "x" * 41, "x" * 8 + "a" * 8 + "b" * 8]
    assert (
        len(
            set(
                split_words(
                    to_arrow_strings(*words, "x" * 8 + "b" * 8 + "a" * 8)
                ).hashes()
            )
        )
        == 5
    )


def test_windows_do_not_cross_text_boundaries():
    words = split_words(to_arrow_strings("a b c", "", "b", "b c a"))
    hashes, offsets = window_hashes(words.hashes(), words.bounds, 2)
    assert offsets.tolist() == [0, 2, 2, 2, 4]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 3


def test_key_index_finds_only_indexed_keys():
    keys = mix(np.arange(6000))
    assert KeyIndex(keys[:5000]).find(keys).tolist() == [*range(5000), *[-1] * 1000]
    assert KeyIndex(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def test_slices_cover_every_row_once():
    slices = list(slice_ranges(np.array([10, 3 * SLICE_BYTES, 0, SLICE_BYTES, 5])))
    assert slices[0].start == 0 and slices[-1].stop == 5 and len(slices) == 3
    assert all(prev.stop == curr.start for prev, curr in pairwise(slices))
