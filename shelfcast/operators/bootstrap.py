"""Poisson bootstrap without materialized samples: each tree derives a row's draw count from the row's hash."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.operators.cell_keys import KeyField
from shelfcast.runtime import distribute_library
from shelfcast.spec import LABEL

ROW_HASH = "_row_hash"

# Small blocks keep Arrow batches small. Cells are padded to one of a few fixed sizes, and cells of
# the same size are processed as a matrix, in chunks that fit in the CPU cache.
_BLOCK_ROWS = 128
_CELL_SIZES = (1, 2, 3, 4, 6, 8, 11, 16, 23, 32, 45, 64, 90, _BLOCK_ROWS)
_RUN_ROWS = 100_000
_RUN_CELLS = 25_000
_BLOCK_SCHEMA = "codes binary, sizes binary, labels binary, hashes binary"

# At a sampling rate of at most 1, the probability of more draws per row is too small to represent in 32 bits.
_MAX_DRAWS = 13
_COMMON_DRAWS = 5


@dataclass(frozen=True)
class CellRows:
    """Rows of equal-sized cells, grouped by cell, with their ``labels`` and the two 32-bit halves of their ``hashes``.

    Smaller cells are padded with zero-hash rows, which are never sampled.

    Attributes:
        codes: For each predictor, the level index or bin index of each cell.
        starts: The index of each cell's first row.
    """

    codes: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray

    @cached_property
    def squares(self) -> np.ndarray:
        return self.labels**2

    def take(self, cell_indices: np.ndarray) -> CellRows:
        """Select the cells at ``cell_indices``, which must be strictly increasing."""
        num_cells = len(self.starts)
        if len(cell_indices) == num_cells:
            return self
        labels = self.labels.reshape(num_cells, -1).take(cell_indices, axis=0).ravel()
        hashes = (
            self.hashes.reshape(2, num_cells, -1)
            .take(cell_indices, axis=1)
            .reshape(2, -1)
        )
        return CellRows(
            self.codes.take(cell_indices, axis=1),
            self.starts[: len(cell_indices)],
            labels,
            hashes,
        )

    def draws(self, salt: int, share: float) -> np.ndarray:
        """Return an independent Poisson draw count with mean ``share`` for each row.

        Each random 64-bit ``salt`` produces a different sample.
        """
        uniform = self.hashes[0] * np.uint32(salt % 2**32 | 1)
        uniform += self.hashes[1] * np.uint32(salt >> 32)
        thresholds = _draw_thresholds(share)
        counts = np.add.reduce(
            (uniform >= thresholds[:_COMMON_DRAWS, None]).view(np.uint8), dtype=np.uint8
        )
        (tail_indices,) = (counts == _COMMON_DRAWS).nonzero()
        counts[tail_indices] = thresholds.searchsorted(uniform[tail_indices], "right")
        return counts

    def by_cell(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row ``values`` by cell."""
        cell_size = len(values) // len(self.starts)
        return (
            values
            if cell_size == 1
            else values.reshape(-1, cell_size) @ np.ones(cell_size, values.dtype)
        )

    def sample(self, salt: int, share: float, values: np.ndarray) -> np.ndarray:
        """Sum the per-row ``values`` by cell, weighting each row by its draw count."""
        return self.by_cell(self.draws(salt, share) * values)


def pack_rows(records: DataFrame, codes: Sequence[KeyField]) -> DataFrame:
    """Pack rows into binary blocks, storing each cell's codes once per block.

    Each input record holds arrays of per-row key words, labels and hashes. Partitions must be
    bounded in size, and duplicate rows must be in the same partition.
    """
    key_cols = sorted({field.word for field in codes})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (nonempty := [batch for batch in batches if batch.num_rows]):
            return
        labels, hashes, *keys = (
            pc.list_flatten(column).to_numpy()
            for column in pa.Table.from_batches(nonempty).columns
        )
        order = np.lexsort([hashes, *keys])
        labels = labels[order]
        hashes = hashes[order]
        keys = np.stack(keys).take(order, axis=1)
        is_cell_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        is_cell_start[::_BLOCK_ROWS] = True
        cell_starts = np.flatnonzero(is_cell_start)
        block_starts = np.arange(0, len(labels), _BLOCK_ROWS)
        cell_keys = dict(zip(key_cols, keys.take(cell_starts, axis=1)))
        block_cell_offsets = np.searchsorted(cell_starts, block_starts)
        block_columns = {
            "codes": np.split(
                np.column_stack([field.values(cell_keys) for field in codes]),
                block_cell_offsets[1:],
            ),
            "sizes": np.split(
                np.diff(cell_starts, append=len(labels)).astype(np.int32),
                block_cell_offsets[1:],
            ),
            "labels": np.split(labels.astype(np.float64), block_starts[1:]),
            "hashes": np.split(
                _rehash_duplicates(hashes.view(np.uint64)), block_starts[1:]
            ),
        }
        yield pa.record_batch(
            {
                name: [block.tobytes() for block in blocks]
                for name, blocks in block_columns.items()
            }
        )

    distribute_library(records.sparkSession)
    return records.select(LABEL, ROW_HASH, *key_cols).mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


def unpack_rows(blocks: pa.RecordBatch) -> Iterator[CellRows]:
    """Unpack a batch of blocks from ``pack_rows`` into ``CellRows``, bucketed by padded cell size."""
    if not blocks.num_rows:
        return
    codes, sizes, labels, hashes = (
        np.frombuffer(pa.concat_arrays([column]).buffers()[-1], dtype)
        for column, dtype in zip(
            blocks.columns, (np.int32, np.int32, np.float64, np.uint64)
        )
    )
    codes = codes.reshape(len(sizes), -1)
    starts = np.cumsum(sizes) - sizes
    buckets = np.searchsorted(_CELL_SIZES, sizes)
    for bucket, size in enumerate(_CELL_SIZES):
        if not len(bucket_cells := np.flatnonzero(buckets == bucket)):
            continue
        for cells in np.array_split(
            bucket_cells,
            math.ceil(len(bucket_cells) / min(_RUN_CELLS, _RUN_ROWS // size)),
        ):
            row_indices, is_valid = (
                starts[cells, None] + np.arange(size),
                np.arange(size) < sizes[cells, None],
            )
            padded_labels, padded_hashes = (
                (values.take(row_indices, mode="clip") * is_valid).ravel()
                for values in (labels, hashes)
            )
            codes_by_predictor = np.ascontiguousarray(
                codes.take(cells, axis=0).T, np.intp
            )
            hash_halves = padded_hashes.view(np.uint32).reshape(-1, 2).T.copy()
            yield CellRows(
                codes_by_predictor,
                np.arange(len(cells)) * size,
                padded_labels,
                hash_halves,
            )


@cache
def _draw_thresholds(share: float) -> np.ndarray:
    """Return the Poisson CDF scaled to 32 bits: the thresholds for drawing a row at least once, twice, and so on."""
    scaled_pmf = (
        2**32 * math.exp(-share) * share**count / math.factorial(count)
        for count in range(_MAX_DRAWS)
    )
    return np.array(
        [
            threshold
            for threshold in map(round, accumulate(scaled_pmf))
            if threshold < 2**32
        ],
        np.uint32,
    )


def _rehash_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Give adjacent duplicate rows independent hashes by applying SplitMix64 to the hash and duplicate index."""
    indices = np.arange(len(hashes), dtype=np.uint64)
    duplicate_indices = indices - np.maximum.accumulate(
        indices * np.append(True, hashes[1:] != hashes[:-1])
    )
    mixed = hashes + duplicate_indices * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(multiplier)
    return mixed
