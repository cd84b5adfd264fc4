"""Test recompression-based substring deduplication against a brute-force scan of all windows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import mix64, run_offsets
from shelfcast.llm.recompression import find_anchors, recompress
from shelfcast.llm.substring_dedup import drop_duplicate_substrings, remove_repeats
from tests.checks import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    split,
)


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def make_corpus_with_duplicates():
    """Build a corpus with exact and near duplicates, a common passage, word runs, periodic texts and a tiny vocabulary."""
    rng = random.Random(1)
    common = random_text(rng, 55)
    base = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        *(apply_random_edits(rng, base, n_edits) for n_edits in range(1, 30)),
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))}\n{common}\t{random_text(rng, rng.randrange(30))}"
        for _ in range(60)
    ]
    texts += [
        " ".join(common.split()[start : start + size])
        for start in (0, 7)
        for size in (19, 20, 21)
    ]
    texts += [
        pattern * count
        for pattern in ("ha ", "ho hum ", "a b c a ")
        for count in (9, 19, 20, 21, 400)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(20)]
    for group in range(300):
        # Use a separate vocabulary per group so duplicates occur only within a text or its group.
        pattern = [
            f"{letter}{group}" for letter in rng.choices("abc", k=rng.randint(1, 12))
        ]
        for _ in range(1 + group % 3 // 2):
            texts.append(
                apply_random_edits(
                    rng, " ".join((pattern * 70)[: rng.randint(15, 70)]), group % 2
                )
            )
    long_text = random_text(rng, 200_000)
    texts += [f"{long_text} {long_text[500_000:501_000]}", long_text[700_000:700_400]]
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


@pytest.mark.parametrize("window", [1, 20, 50])
def test_matches_brute_force(spark, window):
    rows = make_corpus_with_duplicates()
    result = sorted(remove_repeats(make_documents(spark, rows, 7), window).collect())
    expected = list(brute_force_dedup(rows, window))
    assert [
        (row.doc_id, split(row.text), row.n_words, row.n_removed) for row in result
    ] == expected
    assert all(
        row.text == text for row, (_, text) in zip(result, rows) if not row.n_removed
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6)), min_size=1, max_size=60),
    st.integers(1, 30),
)
def test_anchors_are_independent_of_window_position(runs, window):
    hashes = mix64(np.repeat(*zip(*runs)).astype(np.uint64))
    starts = np.arange(max(len(hashes) - window + 1, 0))
    for start, anchor_hash, position in zip(
        starts, *find_anchors(hashes, starts, window)
    ):
        assert find_anchors(hashes[start : start + window], np.array([0]), window) == (
            anchor_hash,
            position - start,
        )


def test_recompression_shrinks_sequence_and_adjacent_windows_share_anchors():
    hashes = mix64(np.arange(1, 20_001, dtype=np.uint64))
    assert [len(level.names) for level in recompress(hashes, 2)] == pytest.approx(
        [20_000, 15_000, 11_250], rel=0.02
    )
    assert len(run_offsets(*find_anchors(hashes, np.arange(19_981), 20))) < 20_000 / 6


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, " a b c \n"),
        (2, "x\ty\n\na b c\nz  w "),
        (3, "a b c"),
        (4, None),
        (5, ""),
    ]
    assert_rows_equal(
        drop_duplicate_substrings(make_documents(spark, rows), 3),
        [rows[0], (2, "x\ty\n\nz  w"), *rows[3:]],
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [*[(2, "a b c a b")] * 4, (None, "c a z"), (7, "p q r"), (7, "p q s")]
    result = remove_repeats(make_documents(spark, rows), 2).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows_equal(
        result.where("doc_id IS NULL OR doc_id = 2"),
        [*[(2, "a b c", 2)] * 4, (None, "z", 2)],
    )
    assert sorted(row.n_removed for row in result.collect() if row.doc_id == 7) == [
        0,
        2,
    ]
