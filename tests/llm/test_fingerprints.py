"""Tests for context-triggered piecewise hashing and its edit-distance similarity score."""

import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import fingerprints
from shelfcast.llm.arrays import GOLDEN_GAMMA, mix64
from shelfcast.llm.fingerprints import with_fingerprint, with_fingerprint_similarity
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
)

SIGNATURES = st.text("abc", max_size=64)


def likeness(spark, pairs):
    pairs_df = create_local_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    similarity_df = with_fingerprint_similarity(
        with_fingerprint(with_fingerprint(pairs_df, "a", "a"), "b", "b"), "a", "b"
    )
    return [row.likeness for row in sorted(similarity_df.collect())]


def count_pieces(text, block_size):
    """Count content-defined chunks by advancing a rolling hash one byte at a time."""
    window, halves = 0, []
    for byte in text.encode()[:-1]:
        window = window >> 8 | byte << 120
        halves.append(divmod(window, 2**64))
    high_hashes, low_hashes = mix64(np.array(halves, np.uint64).reshape(-1, 2)).T
    return bool(text) + np.count_nonzero(
        low_hashes * GOLDEN_GAMMA + high_hashes >= 2**64 - 2**64 // block_size
    )


def test_fingerprints_match_bytewise_rolling_hash_and_are_independent_of_adjacent_rows(
    spark,
):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 5000,
        *(random_text(rng, size) for size in (2, 9, 40, 300, 5000)),
    ] * 2
    for row in with_fingerprint(make_documents(spark, enumerate(texts))).collect():
        text, (block_size, fine, coarse, _) = row.text or "", row.fingerprint.split(":")
        assert (
            row.fingerprint
            == fingerprints._compute_fingerprints(pa.array([text]))[0][0].as_py()
        )
        assert 64 >= len(fine) == count_pieces(text, int(block_size)) and len(
            coarse
        ) == count_pieces(text, 2 * int(block_size))


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(12)
    texts = [random_text(rng, size) for size in (*range(100, 1000, 30), 300_000)]
    assert (
        min(
            likeness(
                spark, [(text, apply_random_edits(rng, text, 2)) for text in texts]
            )
        )
        > 0.8
    )
    assert (
        min(likeness(spark, [(text, text[len(text) // 4 :]) for text in texts])) > 0.6
    )
    # Unrelated signatures pass the common-substring check by chance about once in 10,000 comparisons.
    unrelated_scores = likeness(
        spark, itertools.combinations([random_text(rng, 140) for _ in range(80)], 2)
    )
    assert np.count_nonzero(unrelated_scores) <= 3 and max(unrelated_scores) < 0.4
    assert likeness(
        spark, [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), ("a", "b")]
    ) == [1] * (len(EDGE_CASE_TEXTS) + 1) + [0]


def test_only_compatible_block_sizes_are_compared(spark):
    cases = [
        ("6:abcdefgh:abcd:x", "12:abcd:zz:y", 1.0),
        ("12:abcdef:zz:y", "6:zzzz:abcd:x", 0.8),
        ("3:abcd:abcd:x", "12:abcd:abcd:y", 0.0),
        ("3:abcd:ab:x", None, None),
        ("no fingerprint", "no fingerprint", None),
    ]
    assert_rows_equal(
        with_fingerprint_similarity(
            create_local_dataframe(
                spark, [case[:2] for case in cases], "a string, b string"
            ),
            "a",
            "b",
        ),
        cases,
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SIGNATURES, SIGNATURES)
def test_similarity_matches_reference_edit_distance(left, right):
    distances = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_distances, distances = distances, [i]
        for j, right_char in enumerate(right):
            distances.append(
                prev_distances[j]
                if left_char == right_char
                else 1 + min(prev_distances[j + 1], distances[-1])
            )
    has_common_substring = any(
        left[start : start + 4] in right for start in range(len(left) - 3)
    )
    expected = 1 - distances[-1] / len(left + right) if has_common_substring else 0
    (actual,) = fingerprints._compute_similarity(
        pa.array([[f"3:{left}::x", f"3:{right}::y"]])
    )
    assert abs(actual[0].as_py() - expected) < 1e-12
