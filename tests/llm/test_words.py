"""Test text splitting, hashing and chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.frames import chunk_bounds
from shelfcast.llm.words import Words, hash_shingles
from tests.llm.texts import split

TEXTS = st.lists(st.none() | st.text("ab\0é🙂 \t\n\x1c\x85", max_size=60), max_size=8)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def assert_hashes_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@hypothesis_settings
@given(TEXTS)
def test_word_splitting_hashes_and_offsets(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    vocabulary, indices = words.distinct()
    assert vocabulary.take(indices).to_pylist() == expected
    assert list(words.counts) == [len(split(text)) for text in texts]
    assert_hashes_one_to_one(expected, words.hashes())
    starts = words.code_point_starts(np.arange(len(expected)))
    source_texts = [text for text in texts for _ in split(text)]
    assert all(
        text.startswith(word, start)
        for text, word, start in zip(source_texts, expected, starts)
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_one_to_one(texts, length):
    word_lists = [split(text) for text in texts]
    expected = [
        tuple(words[i : i + length])
        for words in word_lists
        if words
        for i in range(max(len(words) - length + 1, 1))
    ]
    assert_hashes_one_to_one(
        expected, hash_shingles(Words.of(pa.array(texts, pa.string())), length)[0]
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * 50,
        "a" * 51,
        *("a" * i + "b" + "a" * (49 - i) for i in range(50)),
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_all_rows_and_isolate_oversized_texts():
    texts = pa.array(["ab", None, "cd", "x" * 9, "", "ef"])
    assert list(chunk_bounds(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
