"""Test the containment search against a brute-force comparison of every benchmark item and document."""

import random
import re
import string

import pytest

from shelfcast.llm.decontamination import (
    MAX_INDEX_BYTES,
    drop_contaminated,
    find_contamination,
)
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    split,
)

ITEM_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text):
    return split(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
    )


def shingle_set(words, length):
    return set(zip(*(words[offset:] for offset in range(length))))


def brute_force_contamination(text, items):
    doc_shingles = {
        length: shingle_set(normalize_and_tokenize(text), length) for length in (3, 5)
    }
    for item_id, item in sorted(set(items)):
        if words := normalize_and_tokenize(item):
            length = min(len(words), 5)
            item_shingles = shingle_set(words, length)
            if (
                containment := len(item_shingles & doc_shingles[length])
                / len(item_shingles)
            ) >= 0.5:
                yield item_id, containment


@pytest.fixture(scope="module")
def planted():
    """Build items of varying length and documents with exact, edited, truncated, fragmented or uppercased copies."""
    rng = random.Random(5)
    items = [random_text(rng, size) for size in (3, 5, 6, 9, 14, 20, 37, 59, 130, 700)]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        " ".join(items),
        f"{random_text(rng, 150_000)} {items[4]} {random_text(rng, 20_000)}",
    ]
    for item in items:
        words = item.split()
        chunks = [
            " ".join(words[start : start + 12]) for start in range(0, len(words), 12)
        ]
        variants = [
            item.upper().replace(" ", ", "),
            apply_random_edits(rng, item, 2),
            f" {random_text(rng, 300)} ".join(chunks),
        ]
        variants += [" ".join(words[: len(words) // 2 + extra]) for extra in range(4)]
        texts += [
            f"{random_text(rng, rng.randrange(500))} {variant} {random_text(rng, rng.randrange(500))}"
            for variant in variants
        ]
    return list(enumerate(texts)), [
        *enumerate(items),
        (4, items[4]),
        (20, items[4]),
        (21, None),
        (22, " ?! "),
    ]


@pytest.mark.parametrize(
    "max_index_bytes", [MAX_INDEX_BYTES, 4000], ids=["one pass", "several passes"]
)
def test_matches_brute_force(spark, planted, max_index_bytes):
    rows, items = planted
    docs_df = make_documents(spark, rows)
    benchmark_df = create_local_dataframe(spark, items, ITEM_SCHEMA)
    actual = sorted(
        find_contamination(
            docs_df, benchmark_df, max_index_bytes=max_index_bytes
        ).collect()
    )
    expected = [list(brute_force_contamination(text, items)) for _, text in rows]
    assert [(row.matches, row.contaminated) for row in actual] == [
        (matches, bool(matches)) for matches in expected
    ]
    assert 30 < sum(map(bool, expected)) < len(rows) - 20


def test_handles_duplicate_rows_null_ids_and_empty_benchmark(spark):
    rows = [
        (1, "the cat sat on the mat"),
        (1, "the cat sat on the mat"),
        (None, "a dog"),
        (None, "a dog"),
        (2, None),
    ]
    benchmark_df = create_local_dataframe(
        spark, [(None, "Cat sat on the mat.")], ITEM_SCHEMA
    )
    assert_rows_equal(
        drop_contaminated(make_documents(spark, rows), benchmark_df), rows[2:]
    )
    assert_rows_equal(
        drop_contaminated(make_documents(spark, rows), benchmark_df.limit(0)), rows
    )
