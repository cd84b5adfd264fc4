"""Detect benchmark contamination in documents using a size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so their
MinHashes almost never collide. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et
al., 2016), and for each partition the document is split into segments no larger than its items.
For a given hash function, an item's minimum-hash shingle occurs in the document with probability
equal to the containment, and is then the minimum of its segment with probability at least 1/2. This
bound holds regardless of document length or how the item is scattered within it, and determines the
number of hash functions. Candidates are verified by exact shingle containment.

The benchmark index is broadcast, so documents are read once and never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    to_list_array,
    to_string_array,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    get_string_buffers,
)
from shelfcast.llm.frames import Columns, temp_column_name, with_computed_columns
from shelfcast.llm.words import Words, hash_shingles
from shelfcast.runtime import checkpoint_rows

MAX_INDEX_BYTES = 16 << 20
"""Target bytes of benchmark text per broadcast index. Larger benchmarks are searched in multiple passes."""

# Index overhead of one item's MinHashes, in equivalent bytes of text.
_ITEM_OVERHEAD = 256
_MAX_SEGMENT = 256
_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ContainmentRule:
    """A document matches an item if it contains at least a ``threshold`` fraction of the item's distinct shingles.

    A match at the threshold is found with a probability of at least ``recall``.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    recall: float = 0.99999

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and shingle_words above 0"
            )

    @property
    def hash_functions(self) -> int:
        return math.ceil(math.log(1 - self.recall, 1 - self.threshold / 2))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    text_col: str = "text",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``matches``, the ``items`` (``item_id``, ``text``) found in each document, and a ``contaminated`` flag.

    Each match holds an ``item_id`` and its exact ``containment``, and matches are sorted by id. Case and
    ASCII punctuation are ignored. An item shorter than one shingle must appear in full.

    Null or empty documents and items never match. Documents are evaluated independently, so duplicate
    rows get the same result. Items are deduplicated, and ``item_id`` may be null.
    """
    matches_col = temp_column_name()
    block_matches_col = temp_column_name()
    df = docs.withColumn(matches_col, array().cast(_MATCHES_TYPE))
    for block_idx, block in enumerate(_iter_item_blocks(items, max_index_bytes)):
        if block_idx:
            # Materialise the previous pass so a task never holds more than one index.
            df = checkpoint_rows(df)
        index = docs.sparkSession.sparkContext.broadcast(_ItemIndex(block, rule))
        df = with_computed_columns(
            df,
            col(text_col),
            partial(_match_chunk, index),
            f"{block_matches_col} {_MATCHES_TYPE}",
        )
        df = df.withColumn(matches_col, concat(matches_col, block_matches_col)).drop(
            block_matches_col
        )
    return df.withColumns(
        {"matches": sort_array(matches_col), "contaminated": size(matches_col) > 0}
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return (
        find_contamination(packed, items, rule)
        .where("NOT contaminated")
        .select("row.*")
    )


def _iter_item_blocks(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks of about ``max_bytes``, collecting one block at a time to the driver."""
    items = (
        items.select(col("item_id").cast("bigint"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / max_bytes)
    for block_idx in range(num_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()


def _match_chunk(index: Broadcast, texts: pa.Array) -> Columns:
    return [index.value.matches(texts)]


def _tokenize_normalized(texts: pa.Array) -> Words:
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    return Words.of(
        to_string_array(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
            offsets,
        )
    )


class _MinHashPartition:
    """MinHash lookup table for items with ``segment`` to ``2 * segment`` shingles (unbounded at ``_MAX_SEGMENT``)."""

    def __init__(
        self, segment: int, shingle_sets: dict[int, np.ndarray], multipliers: np.ndarray
    ) -> None:
        self.segment = segment
        starts = lengths_to_offsets(
            [len(shingles) for shingles in shingle_sets.values()]
        )[:-1]
        shingles = np.concatenate(list(shingle_sets.values())).astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        order = minhashes.argsort(axis=1)
        self._least = np.take_along_axis(minhashes, order, axis=1)
        self._items = np.fromiter(shingle_sets, np.int32)[order]
        # A prefilter on the low hash bits rejects nearly all segments before the binary search.
        self._mask = (1 << min(max(minhashes.size.bit_length() + 6, 16), 24)) - 1
        self._seen = np.zeros(self._mask + 1, bool)
        self._seen[minhashes & self._mask] = True

    def lookup(
        self, hash_idx: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (segment, item) index pairs whose MinHashes collide under the given hash function."""
        segments = np.flatnonzero(self._seen.take(minhashes & self._mask))
        starts, ends = (
            np.searchsorted(self._least[hash_idx], minhashes[segments], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(segments, ends - starts),
            self._items[hash_idx, concat_ranges(starts, ends - starts)],
        )


class _ItemIndex:
    """Index of benchmark item shingle sets, partitioned by shingle length and set size."""

    def __init__(self, items: pa.Table, rule: ContainmentRule) -> None:
        self._threshold = rule.threshold
        self._factors = odd_multipliers(rule.hash_functions)
        self._ids = items["item_id"].combine_chunks()
        words = _tokenize_normalized(items["text"].combine_chunks())
        hashes, offsets = hash_shingles(words, rule.shingle_words)
        self._sets = [
            np.unique(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
        ]

        groups: dict[int, dict[int, dict[int, np.ndarray]]] = {}
        for item_idx in np.flatnonzero(words.counts):
            shingle_length = min(
                int(words.offsets[item_idx + 1] - words.offsets[item_idx]),
                rule.shingle_words,
            )
            segment_size = min(
                1 << len(self._sets[item_idx]).bit_length() - 1, _MAX_SEGMENT
            )
            groups.setdefault(shingle_length, {}).setdefault(segment_size, {})[
                item_idx
            ] = self._sets[item_idx]
        self._partitions = {
            shingle_length: [
                _MinHashPartition(segment_size, by_size[segment_size], self._factors)
                for segment_size in sorted(by_size)
            ]
            for shingle_length, by_size in groups.items()
        }

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching item ids and containment scores for each text."""
        words = _tokenize_normalized(texts)
        verified_matches = sorted(
            match
            for shingle_length in self._partitions
            for match in self._verified(words, shingle_length)
        )
        text_indices, item_indices, containment = (
            np.array(verified_matches).reshape(-1, 3).T
        )
        item_ids = self._ids.take(item_indices.astype(int))
        entries = pa.StructArray.from_arrays(
            [item_ids, containment], ["item_id", "containment"]
        )
        return to_list_array(
            entries, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    def _verified(
        self, words: Words, shingle_length: int
    ) -> Iterator[tuple[int, int, float]]:
        hashes, offsets = hash_shingles(words, shingle_length)
        text_indices, item_indices = self._candidates(
            hashes, offsets, self._partitions[shingle_length]
        )
        group_offsets = run_offsets(text_indices)
        for start, end in zip(group_offsets, group_offsets[1:]):
            text_idx = text_indices[start]
            text_shingles = np.sort(hashes[offsets[text_idx] : offsets[text_idx + 1]])
            for item_idx in item_indices[start:end]:
                item_shingles = self._sets[item_idx]
                containment = np.mean(
                    text_shingles.take(
                        np.searchsorted(text_shingles, item_shingles), mode="clip"
                    )
                    == item_shingles
                )
                if containment >= self._threshold:
                    yield text_idx, item_idx, containment

    def _candidates(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        partitions: list[_MinHashPartition],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (text, item) index pairs where the item shares a MinHash with a segment of the text."""
        # Pad each text to whole grid columns by repeating its last shingle. Halving the rows doubles the segment size.
        max_segment_size = partitions[-1].segment
        columns_per_text = -(-np.diff(offsets) // max_segment_size)
        column_to_text = np.repeat(np.arange(len(columns_per_text)), columns_per_text)
        column_starts = offsets[column_to_text] + max_segment_size * concat_ranges(
            np.zeros_like(columns_per_text), columns_per_text
        )
        grid = hashes.astype(np.uint32)[
            np.minimum(
                column_starts + np.arange(max_segment_size)[:, None],
                offsets[column_to_text + 1] - 1,
            )
        ]

        encoded_pairs = np.empty(0, np.int64)
        for hash_idx, multiplier in enumerate(self._factors):
            minhashes = grid * multiplier
            for partition in partitions:
                while len(minhashes) * partition.segment > max_segment_size:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                segments, item_indices = partition.lookup(hash_idx, minhashes.ravel())
                encoded_pairs = np.union1d(
                    encoded_pairs,
                    column_to_text[segments % len(column_to_text)] * len(self._sets)
                    + item_indices,
                )
        return np.divmod(encoded_pairs, len(self._sets))
