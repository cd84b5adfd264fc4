"""Context-triggered piecewise hashing (Kornblum, 2006): short fuzzy fingerprints that tolerate local edits.

A rolling hash over the last 16 bytes triggers a content-defined boundary about once per *block size*.
Each piece is hashed to one character, so an edit only changes the characters of the pieces it touches.
The fingerprint format, ``block size:signature:signature at double block size:checksum``, is specific
to this library. The block size doubles until the signature of the whole text fits in 64 characters.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_string_array,
    sliding_uint64_view,
    mix64,
    get_string_buffers,
)
from shelfcast.llm.frames import Columns, with_computed_columns

MIN_BLOCK = 3
SIGNATURE_LENGTH = 64

COMMON_RUN = 4
"""Minimum common substring length for two signatures to count as similar. Filters out most chance matches."""

_ROLLING_WINDOW = 16
_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)
_SIGNATURE_PATTERN = f"[A-Za-z0-9+/]{{0,{SIGNATURE_LENGTH}}}"
_FINGERPRINT_PATTERN = f"^(?P<block>[0-9]{{1,18}}):(?P<fine>{_SIGNATURE_PATTERN}):(?P<coarse>{_SIGNATURE_PATTERN}):(?P<checksum>{_SIGNATURE_PATTERN})$"


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text. Identical texts get identical fingerprints, and null is treated as empty."""
    return with_computed_columns(
        docs, col(text_col), _compute_fingerprints, f"`{output_col}` string"
    )


def with_fingerprint_similarity(
    df: DataFrame, first_col: str, second_col: str, output_col: str = "likeness"
) -> DataFrame:
    """Add the similarity of two fingerprints, from 0 to 1, or null if either is null or malformed.

    Identical fingerprints score 1. Otherwise the score is 1 minus the normalised edit distance (insertions
    and deletions only) between the signatures at a common block size, or 0 if they have no size in common.
    """
    return with_computed_columns(
        df, array(first_col, second_col), _compute_similarity, f"`{output_col}` double"
    )


def _compute_fingerprints(texts: pa.Array) -> Columns:
    # Left-pad each text with zeros so its first windows don't overlap the previous text.
    padded = pc.binary_join_element_wise(
        bytes(_ROLLING_WINDOW - 1), texts.cast(pa.binary()).fill_null(b""), b""
    )
    data, offsets = get_string_buffers(padded)
    starts = offsets[:-1]
    ends = offsets[1:] - (_ROLLING_WINDOW - 1)
    half_window_hashes = mix64(sliding_uint64_view(data))
    rolling_hashes = half_window_hashes[:-8] * GOLDEN_GAMMA + half_window_hashes[8:]
    prefix_sums = np.zeros(len(rolling_hashes) + 1, np.uint64)
    np.cumsum(rolling_hashes ^ (rolling_hashes >> 29), out=prefix_sums[1:])

    # The block size is MIN_BLOCK * 2**level. A boundary at one level is also a boundary at all lower levels.
    levels = np.log2(
        np.maximum((ends - starts) / (MIN_BLOCK * SIGNATURE_LENGTH), 1)
    ).astype(np.uint64)
    boundaries = np.flatnonzero(
        rolling_hashes
        > np.repeat(_trigger_threshold(levels), np.diff(offsets))[: len(rolling_hashes)]
    )
    text_indices = np.searchsorted(offsets, boundaries, "right") - 1
    while True:
        is_boundary = (
            rolling_hashes[boundaries] > _trigger_threshold(levels)[text_indices]
        ) & (boundaries + 1 < ends[text_indices])
        boundaries, text_indices = boundaries[is_boundary], text_indices[is_boundary]
        exceeds_max_length = (
            np.bincount(text_indices, minlength=len(texts)) >= SIGNATURE_LENGTH
        )
        if not exceeds_max_length.any():
            break
        levels += exceeds_max_length

    coarse_boundaries = boundaries[
        rolling_hashes[boundaries] > _trigger_threshold(levels + 1)[text_indices]
    ]
    fine, coarse = (
        _build_signatures(prefix_sums, starts, ends, positions + 1)
        for positions in (boundaries, coarse_boundaries)
    )
    checksum_bytes = (
        mix64(prefix_sums[ends] - prefix_sums[starts]).astype("<u8").view(np.uint8)
    )
    checksums = to_string_array(
        _ALPHABET[checksum_bytes % 64], 8 * np.arange(len(texts) + 1)
    )
    block_sizes = pa.array(MIN_BLOCK << levels).cast(pa.string())
    return [pc.binary_join_element_wise(block_sizes, fine, coarse, checksums, ":")]


def _trigger_threshold(levels: np.ndarray) -> np.ndarray:
    """Return the threshold that the rolling hash exceeds once per block on average."""
    return ~(np.uint64(2**64 // MIN_BLOCK) >> levels)


def _build_signatures(
    prefix_sums: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    boundaries: np.ndarray,
) -> pa.Array:
    """Build each text's signature, with one character per piece derived from the sum of its window hashes."""
    is_non_empty = ends > starts
    piece_starts = np.sort(np.append(starts[is_non_empty], boundaries))
    piece_ends = np.sort(np.append(boundaries, ends[is_non_empty]))
    characters = _ALPHABET[
        mix64(prefix_sums[piece_ends] - prefix_sums[piece_starts]) % 64
    ]
    return to_string_array(
        characters, np.append(np.searchsorted(piece_starts, starts), len(characters))
    )


def _compute_similarity(pairs: pa.Array) -> Columns:
    fingerprints = pairs.flatten()
    parsed = pc.extract_regex(fingerprints, _FINGERPRINT_PATTERN)
    raw_block_sizes, fine, coarse, _ = parsed.flatten()
    block_sizes = raw_block_sizes.cast(pa.int64()).fill_null(0).to_numpy()
    signatures = [
        (block_sizes, _to_matrix(fine)),
        (2 * block_sizes, _to_matrix(coarse)),
    ]

    similarity = (
        pc.equal(fingerprints[0::2], fingerprints[1::2])
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        .astype(float)
    )
    for first_block_sizes, first in signatures:
        for second_block_sizes, second in signatures:
            comparable = np.flatnonzero(
                first_block_sizes[0::2] == second_block_sizes[1::2]
            )
            similarity[comparable] = np.maximum(
                similarity[comparable],
                _edit_similarity(first[2 * comparable], second[2 * comparable + 1]),
            )
    is_malformed = parsed.is_null().to_numpy(zero_copy_only=False)
    return [pa.array(similarity, mask=is_malformed[0::2] | is_malformed[1::2])]


def _to_matrix(signatures: pa.Array) -> np.ndarray:
    data, _ = get_string_buffers(
        pc.ascii_rpad(signatures.fill_null(""), SIGNATURE_LENGTH, "\0")
    )
    return data.reshape(-1, SIGNATURE_LENGTH)


def _edit_similarity(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Score zero-padded signatures row by row using bit-parallel longest common subsequence (64 cells per step)."""
    row_indices = np.arange(len(first))
    char_masks = np.zeros((len(first), 128), np.uint64)
    for position in range(SIGNATURE_LENGTH):
        char_masks[row_indices, first[:, position]] |= np.uint64(1 << position)
    char_masks[:, 0] = 0
    match_masks = np.take_along_axis(char_masks, second, axis=1)

    unmatched = np.full(len(first), 2**64 - 1, np.uint64)
    for match_mask in match_masks.T:
        candidate_bits = unmatched & match_mask
        unmatched = (unmatched + candidate_bits) | (unmatched - candidate_bits)
    common_runs = match_masks
    for _ in range(COMMON_RUN - 1):
        common_runs = common_runs[:, :-1] & (common_runs[:, 1:] >> 1)
    total_lengths = np.count_nonzero(first, axis=1) + np.count_nonzero(second, axis=1)
    return (
        common_runs.any(axis=1)
        * 2.0
        * np.bitwise_count(~unmatched)
        / np.maximum(total_lengths, 1)
    )
