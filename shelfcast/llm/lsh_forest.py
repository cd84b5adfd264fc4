"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a single sorted table.

Each tree labels a set with a string of MinHash digits. The probability that two sets match on a
digit equals their Jaccard similarity. Sorted by label, a tree is a prefix trie in which the sets
under a node are contiguous. Each set starts from the longest prefix that meets the target recall,
and the prefix is shortened further as long as its node stays small. Dense regions of a trie, such
as those caused by boilerplate, are therefore searched only as widely as the target requires, while
sparse regions have almost no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    to_list_array,
    combine_hashes,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)

# A label is stored as a hash of its leading digits (the stem) and an integer packing the rest (the branch).
_STEM_DIGITS = 4
_BRANCH_DIGITS = 4
_DIGIT_BITS = 15


@dataclass(frozen=True)
class LshForest:
    """LSH index in which two sets with similarity ``threshold`` share a node with probability at least ``recall``.

    Prefixes are shortened further as long as the resulting node has at most ``small_node`` sets.
    """

    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32
    small_node: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall_at(1) < self.recall:
            raise ValueError(
                "the threshold must lie in (0, 1], with enough trees to reach the recall there"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of length ``depth`` in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The maximum prefix length that meets the target recall. Further digits are never computed."""
        lengths = range(_STEM_DIGITS + _BRANCH_DIGITS, 0, -1)
        return next(depth for depth in lengths if self.recall_at(depth) >= self.recall)

    def labels(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Compute one stem and branch per tree for each set of hashes. Empty sets get empty lists."""
        is_non_empty = np.diff(offsets) > 0
        starts, hashes = offsets[:-1][is_non_empty], hashes.astype(np.uint32)
        stems = np.repeat(
            np.arange(self.trees, dtype=np.uint64)[:, None], len(starts), axis=1
        )
        branches = np.zeros_like(stems)
        for digit_index, multipliers in enumerate(
            odd_multipliers(self.depth * self.trees).reshape(self.depth, self.trees)
        ):
            digits = np.stack(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            if digit_index < _STEM_DIGITS:
                stems = combine_hashes(stems, digits)
            else:
                branches = (
                    branches << _DIGIT_BITS
                    | mix64(digits.astype(np.uint64)) >> 64 - _DIGIT_BITS
                )
        label_offsets = lengths_to_offsets(is_non_empty * self.trees)
        return to_list_array(
            stems.T.ravel().view(np.int64), label_offsets
        ), to_list_array(branches.T.ravel().view(np.int64), label_offsets)

    def shared_nodes(self, labelled_df: DataFrame) -> DataFrame:
        """Group ``(member, stems, branches)`` rows by shared trie node, returning ``(node, members)`` rows.

        Large nodes are split across multiple rows, each holding at most one Arrow batch of members.
        """
        entries_df = labelled_df.selectExpr(
            "inline(arrays_zip(stems, branches)) AS (stem, branch)", "member"
        )
        sorted_df = entries_df.repartitionByRange(
            *entries_df.columns
        ).sortWithinPartitions(*entries_df.columns)
        return sorted_df.mapInArrow(
            self._sweep, "node bigint, members array<bigint>"
        ).distinct()

    def _sweep(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, branches, members = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            node_offsets = run_offsets(stems, branches)
            # The first and last nodes may span batches. Key them by prefix so all their fragments share a node id.
            boundary_nodes = np.unique([0, len(node_offsets) - 2])
            yield _build_node_batch(
                combine_hashes(
                    stems[node_offsets[boundary_nodes]],
                    branches[node_offsets[boundary_nodes]],
                ),
                members,
                node_offsets,
                boundary_nodes,
            )

            node_offsets = self._shortened(stems, branches, node_offsets)
            is_shared = np.diff(node_offsets) > 1
            is_shared[[0, -1]] &= np.diff(node_offsets)[[0, -1]] <= self.small_node
            # Key nodes by a hash of their members so identical nodes from different trees are deduplicated.
            yield _build_node_batch(
                segment_sums(mix64(members), node_offsets)[is_shared],
                members,
                node_offsets,
                np.flatnonzero(is_shared),
            )

    def _shortened(
        self, stems: np.ndarray, branches: np.ndarray, node_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets after merging each node into its highest ancestor with at most ``small_node`` members."""
        for dropped_digits in range(1, self.depth - _STEM_DIGITS + 1):
            parent_offsets = run_offsets(
                stems, branches >> dropped_digits * _DIGIT_BITS
            )
            parent_sizes = np.diff(parent_offsets)[
                np.searchsorted(parent_offsets, node_offsets[:-1], "right") - 1
            ]
            node_offsets = np.union1d(
                parent_offsets, node_offsets[:-1][parent_sizes > self.small_node]
            )
        return node_offsets


def _build_node_batch(
    node_ids: np.ndarray,
    members: np.ndarray,
    node_offsets: np.ndarray,
    node_indices: np.ndarray,
) -> pa.RecordBatch:
    sizes = np.diff(node_offsets)[node_indices]
    node_members = members[concat_ranges(node_offsets[node_indices], sizes)].view(
        np.int64
    )
    node_members = node_members[
        np.lexsort((node_members, np.repeat(node_indices, sizes)))
    ]
    return pa.record_batch(
        [
            node_ids.view(np.int64),
            to_list_array(node_members, lengths_to_offsets(sizes)),
        ],
        ["node", "members"],
    )
