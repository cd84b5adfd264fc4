"""Recompression: a locally consistent parse of word sequences, which treats equal passages alike at any position.

Each round replaces every run of one symbol by a new symbol, partitions the alphabet into left and
right symbols, and replaces every left-right pair by a new symbol (Jez, "Recompression: a simple
and powerful technique for word equations", 2016). A symbol's name is a hash of what it replaces
and its side is one bit of a hash, so all tasks agree on both without exchanging a dictionary.

Every symbol records its *context*, the range of words it depends on. The same words always produce
the same symbol. Equal windows therefore have the same *interior* symbols, those whose context lies
within the window, and can deterministically select one of them as their *anchor*.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import combine_hashes, lengths_to_offsets, run_offsets
from shelfcast.llm.words import PhraseHasher

# Context bound for symbols that depend on a sequence boundary, so that their context fits in no window.
_POSITION_SENTINEL = 1 << 40
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Symbols(NamedTuple):
    """One level of the parse. Context starts and ends are both sorted in ascending order."""

    names: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def regrouped(
        self, names: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> Symbols:
        """Build symbols whose contexts cover the current ones from ``first_indices`` to ``last_indices`` inclusive."""
        starts = np.append(self.context_starts, -_POSITION_SENTINEL)
        ends = np.append(self.context_ends, _POSITION_SENTINEL)
        return Symbols(names, starts[first_indices], ends[last_indices])


def compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol. Its context includes both neighbours, as they delimit the run."""
    boundaries = run_offsets(symbols.names)
    names = symbols.names[boundaries[:-1]]
    lengths = np.diff(boundaries)
    repeated = lengths > 1
    names[repeated] = combine_hashes(names[repeated], lengths[repeated])
    return symbols.regrouped(names, boundaries[:-1] - 1, boundaries[1:])


def compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Replace each adjacent left-right pair with one symbol. An unpaired symbol's context includes one neighbour."""
    is_right = combine_hashes(symbols.names, -round_number) >= np.uint64(1 << 63)
    is_boundary = np.ones(len(is_right) + 1, bool)
    is_boundary[1:-1] = is_right[:-1] | ~is_right[1:]
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    names = symbols.names[first]
    names = np.where(last > first, combine_hashes(names, symbols.names[last]), names)
    return symbols.regrouped(names, first - is_right[first], last + ~is_right[last])


def recompress(word_hashes: np.ndarray, rounds: int) -> list[Symbols]:
    """Return all levels of the parse: the input words, then the symbols after each round."""
    positions = np.arange(len(word_hashes))
    levels = [Symbols(word_hashes, positions, positions + 1)]
    for round_number in range(rounds):
        levels.append(compress_pairs(compress_runs(levels[-1]), round_number))
    return levels


def rounds_for_window(window: int) -> int:
    """Return the number of rounds after which a context covers about half a window.

    Contexts of that length are selective but still fit inside many windows. Each round lengthens
    symbols by a third, which makes contexts about ``8.5 * (4/3)^rounds - 7.5`` words long.
    """
    return max(1, math.floor(math.log((window / 2 + 7.5) / 8.5, 4 / 3)))


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each start: a hash of its symbol and context, and the context's start.

    The anchor is the highest-level interior symbol with the largest hash; ties go to the last one. Equal
    windows therefore have the same anchor at the same offset, and adjacent windows usually share one.
    """
    hasher = PhraseHasher(word_hashes)
    anchors = np.zeros(len(word_hashes), np.uint64)
    positions = np.zeros(len(word_hashes), np.int64)
    is_pending = np.zeros(len(word_hashes), bool)
    is_pending[starts] = True
    for level in reversed(recompress(word_hashes, rounds_for_window(window))):
        if not is_pending.any():
            break
        candidates = np.flatnonzero(level.context_ends - level.context_starts <= window)
        first = np.maximum(level.context_ends[candidates] - window, 0)
        last = level.context_starts[candidates]
        pending_prefix_sums = lengths_to_offsets(is_pending)
        covers_pending = pending_prefix_sums[last + 1] > pending_prefix_sums[first]
        names, context_starts, context_ends = (
            column[candidates[covers_pending]] for column in level
        )
        names = combine_hashes(names, hasher(context_starts, context_ends))
        ranks = names & ~_LOW_32_MASK | np.arange(1, len(names) + 1, dtype=np.uint64)
        max_ranks = _max_over_covering_ranges(
            ranks, first[covers_pending], last[covers_pending], len(anchors), window
        )
        resolved = np.flatnonzero(is_pending & (max_ranks > 0))
        best_indices = (max_ranks[resolved] & _LOW_32_MASK) - 1
        anchors[resolved], positions[resolved], is_pending[resolved] = (
            names[best_indices],
            context_starts[best_indices],
            False,
        )
    return anchors[starts], positions[starts]


def _max_over_covering_ranges(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, max_width: int
) -> np.ndarray:
    """Return the maximum value among the closed ranges that cover each position, or zero if none does.

    As in a sparse table, each range is the union of two blocks whose width is a power of two.
    Each block propagates its value down to its two halves.
    """
    maxima = np.zeros(size, np.uint64)
    widths = last - first + 1
    for power in reversed(range(max_width.bit_length())):
        block_size = 1 << power
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        range_indices = np.flatnonzero(widths >> power == 1)
        np.maximum.at(maxima, first[range_indices], values[range_indices])
        np.maximum.at(
            maxima, last[range_indices] - block_size + 1, values[range_indices]
        )
    return maxima
