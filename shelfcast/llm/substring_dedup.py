"""Substring deduplication across a corpus, based on recompression.

Consecutive windows that share one anchor (see ``recompression``) form a *span*, so about one row
per seven words is shuffled. Spans are grouped by anchor:

* a span with a unique anchor contains no duplicates;
* if a span equals an earlier one, all of its windows are duplicates;
* a span that shares its anchor with different spans, as at the boundary of a copied passage, is
  unresolved (``contested``), and only then are its windows compared individually.

Equality is verified with 128-bit fingerprints. Each chunk of texts is deduplicated locally and emits one
row per anchor for global comparison, so even a passage that makes up a third of the corpus causes no skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, rank, struct
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    to_string_array,
    combine_hashes,
    list_offsets,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from shelfcast.llm.frames import Columns, map_chunks, restore_input_rows, sortable_id
from shelfcast.llm.recompression import find_anchors
from shelfcast.llm.words import PhraseHasher, Words

WINDOW_WORDS = 20

# The variant is a text hash that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["id", "variant"]
_SPANS_SCHEMA = "meeting bigint, content bigint, id bigint, variant int, start int, windows int, repeated boolean, mixed boolean"
_RESULT_SCHEMA = "kept string, n_words bigint, n_removed bigint"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    The corpus is ordered by id, then by position in the text; windows are compared on the original input.
    Words are split on ASCII whitespace and compared without normalisation. Every row is returned with its
    remaining text, ``n_words`` and ``n_removed``. The whitespace after a retained word is preserved.

    Null and empty texts, and those shorter than a window, are unchanged. Rows with the same id
    and text count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last.
    """
    deduplicated = _deduplicate_substrings(docs, window, id_col, text_col)
    return restore_input_rows(
        deduplicated,
        **{text_col: col("kept")},
        n_words=col("n_words"),
        n_removed=col("n_removed"),
    )


def drop_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but keep only the input columns and drop rows that lose every word."""
    deduplicated = _deduplicate_substrings(docs, window, id_col, text_col)
    return restore_input_rows(
        deduplicated.where("n_removed = 0 OR n_removed < n_words"),
        **{text_col: col("kept")},
    )


def _deduplicate_substrings(
    docs: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """Return every input ``row`` with its deduplicated text (``kept``), ``n_words`` and ``n_removed``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = docs.select(
        sortable_id(id_col).alias("id"),
        F.hash(text_col).alias("variant"),
        struct("*").alias("row"),
    )
    texts = rows.select(*_DOCUMENT_KEY, col("row")[text_col].alias("text"))
    spans = _flag_duplicate_spans(
        map_chunks(
            texts, ["text"], partial(_extract_anchored_spans, window), _SPANS_SCHEMA
        )
    )

    # Both joins use full rows, so that they reuse one shuffle of the texts.
    candidates = rows.join(
        _group_spans_by_document(spans.where("repeated OR contested")), _DOCUMENT_KEY
    )
    windows = _flag_duplicate_spans(
        map_chunks(
            candidates,
            ["row", text_col],
            partial(_explode_unresolved_spans, window, text_col),
            _SPANS_SCHEMA,
        )
    )
    rows_with_spans = rows.join(
        _group_spans_by_document(windows.where("repeated")), _DOCUMENT_KEY, "left"
    )

    output_schema = StructType(
        [rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return map_chunks(
        rows_with_spans,
        ["row", text_col],
        partial(_remove_duplicate_spans, window, text_col),
        output_schema,
    )


def _flag_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Flag spans that duplicate an earlier one (``repeated``) or share a key with a different one (``contested``)."""
    key_window = Window.partitionBy("meeting")
    content_window = Window.partitionBy("meeting", "content").orderBy(
        *_DOCUMENT_KEY, "start"
    )
    content_differs = F.min("content").over(key_window) != F.max("content").over(
        key_window
    )
    ranked = spans.repartition("meeting").withColumn(
        "repeated", col("repeated") | (rank().over(content_window) > 1)
    )
    return ranked.withColumn(
        "contested", content_differs | F.max("mixed").over(key_window)
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans, so the list is bounded by text length even with duplicate rows."""
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "windows", "repeated")).alias("spans")
    )


def _extract_anchored_spans(window: int, chunk: pa.RecordBatch) -> Columns:
    chunk = _sort_and_deduplicate(chunk)
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchors, anchor_positions = find_anchors(hashes, window_starts, window)
    boundaries = run_offsets(anchors, anchor_positions)
    span_starts = window_starts[boundaries[:-1]]
    n_windows = np.diff(boundaries)
    content_hashes = PhraseHasher(hashes)(
        span_starts, span_starts + n_windows + window - 1
    )
    return _deduplicate_within_chunk(
        chunk, words, anchors[boundaries[:-1]], content_hashes, span_starts, n_windows
    )


def _explode_unresolved_spans(
    window: int, text_col: str, chunk: pa.RecordBatch
) -> Columns:
    """Explode unresolved spans into one row per window, and pass known duplicates through as spans."""
    chunk = _sort_and_deduplicate(chunk)
    words = Words.of(chunk["row"].field(text_col))
    span_starts, n_windows, is_duplicate = _flatten_spans(chunk, words)
    window_starts = np.unique(
        concat_ranges(span_starts[~is_duplicate], n_windows[~is_duplicate])
    )
    hashes = words.hashes()
    fingerprint = (
        PhraseHasher(hashes, base)(window_starts, window_starts + window)
        for base in PhraseHasher.BASES
    )
    window_rows = _deduplicate_within_chunk(
        chunk, words, *fingerprint, window_starts, np.ones_like(window_starts)
    )
    resolved_rows = _build_resolved_rows(
        chunk,
        words,
        span_starts[is_duplicate],
        n_windows[is_duplicate],
        is_duplicate[is_duplicate],
    )
    return [np.concatenate(parts) for parts in zip(window_rows, resolved_rows)]


def _deduplicate_within_chunk(
    chunk: pa.RecordBatch,
    words: Words,
    keys: np.ndarray,
    content_hashes: np.ndarray,
    span_starts: np.ndarray,
    n_windows: np.ndarray,
) -> Columns:
    """Build rows for spans given in corpus order, selecting one representative per key for cross-chunk comparison.

    Every other span is classified locally, as either a duplicate or ``contested``.
    """
    order = np.lexsort((content_hashes, keys))
    key_offsets = run_offsets(keys[order])
    content_offsets = run_offsets(keys[order], content_hashes[order])
    selected = order[key_offsets[:-1]]
    is_mixed = np.diff(np.searchsorted(content_offsets, key_offsets)) > 1
    is_duplicate = np.ones(len(keys), bool)
    is_local = np.ones(len(keys), bool)
    is_duplicate[order[content_offsets[:-1]]] = False
    is_local[selected] = False
    selected_rows = [
        keys[selected],
        content_hashes[selected],
        *_to_document_positions(chunk, words, span_starts[selected]),
        n_windows[selected],
        is_duplicate[selected],
        is_mixed,
    ]
    local_rows = _build_resolved_rows(
        chunk, words, span_starts[is_local], n_windows[is_local], is_duplicate[is_local]
    )
    return [np.concatenate(parts) for parts in zip(selected_rows, local_rows)]


def _build_resolved_rows(
    chunk: pa.RecordBatch,
    words: Words,
    span_starts: np.ndarray,
    n_windows: np.ndarray,
    is_duplicate: np.ndarray,
) -> Columns:
    """Build rows with unique shuffle keys for spans that are already classified, merging adjacent spans."""
    doc_indices = np.searchsorted(words.offsets, span_starts, "right")
    boundaries = run_offsets(
        span_starts - lengths_to_offsets(n_windows)[:-1], is_duplicate, doc_indices
    )
    ids, variants, starts = _to_document_positions(
        chunk, words, span_starts[boundaries[:-1]]
    )
    unique_keys = combine_hashes(
        combine_hashes(ids.astype(np.uint64), variants), starts
    )
    is_duplicate = is_duplicate[boundaries[:-1]]
    return [
        unique_keys,
        np.zeros_like(unique_keys),
        ids,
        variants,
        starts,
        segment_sums(n_windows, boundaries),
        is_duplicate,
        ~is_duplicate,
    ]


def _remove_duplicate_spans(
    window: int, text_col: str, chunk: pa.RecordBatch
) -> Columns:
    texts = chunk["row"].field(text_col)
    words = Words.of(texts)
    span_starts, n_windows, _ = _flatten_spans(chunk, words)
    size = words.offsets[-1] + 1
    coverage_deltas = np.bincount(span_starts, minlength=size) - np.bincount(
        span_starts + n_windows + window - 1, minlength=size
    )
    is_removed = coverage_deltas.cumsum()[:-1] > 0
    n_removed = segment_sums(is_removed, words.offsets, np.int64)
    return (
        chunk["row"],
        pc.if_else(n_removed > 0, _remove_words(words, is_removed), texts),
        words.counts,
        n_removed,
    )


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from each text, and trim the result."""
    doc_indices = owners(words.offsets)
    boundaries = run_offsets(is_removed, doc_indices)
    is_retained = ~is_removed[boundaries[:-1]]
    run_starts = boundaries[:-1][is_retained]
    run_ends = boundaries[1:][is_retained]
    is_last_run = np.diff(doc_indices[run_starts], append=-1) != 0
    byte_ends = np.where(
        is_last_run, words.ends[run_ends - 1], np.append(words.starts, 0)[run_ends]
    )
    segments = [
        words.data[start:end] for start, end in zip(words.starts[run_starts], byte_ends)
    ]
    offsets = lengths_to_offsets(byte_ends - words.starts[run_starts])[
        np.searchsorted(run_starts, words.offsets)
    ]
    return to_string_array(np.concatenate([words.data[:0], *segments]), offsets)


def _sort_and_deduplicate(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the chunk into corpus order and keep one row per document key."""
    ids, variants = (chunk[column].to_numpy() for column in _DOCUMENT_KEY)
    order = np.lexsort((variants, ids))
    return chunk.take(order[run_offsets(ids[order], variants[order])[:-1]])


def _to_document_positions(
    chunk: pa.RecordBatch, words: Words, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert chunk-relative word positions to id, variant and document-relative position."""
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    return (
        *(chunk[column].to_numpy()[doc_indices] for column in _DOCUMENT_KEY),
        positions - words.offsets[doc_indices],
    )


def _flatten_spans(
    chunk: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the ``spans`` column into chunk-relative start positions, window counts and duplicate flags."""
    starts, n_windows, is_duplicate = (
        field.to_numpy(zero_copy_only=False)
        for field in chunk["spans"].flatten().flatten()
    )
    return (
        words.offsets[owners(list_offsets(chunk["spans"]))] + starts,
        n_windows,
        is_duplicate,
    )
