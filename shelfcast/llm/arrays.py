"""NumPy helpers for hashing and for ragged arrays: flat arrays split by ``offsets`` into one segment per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered (hash, integer) pair."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 32-bit multipliers, each defining a permutation of the 32-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    ) | np.uint32(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of ``data`` whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    binary_array = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return an Arrow list array's offsets into its flattened values, treating nulls as empty lists."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
