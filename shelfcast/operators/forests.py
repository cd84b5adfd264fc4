"""Random forests trained from per-node histograms, with one Spark aggregation per tree depth.

MLlib caches one value per feature and one per tree for every row, and scans a third of all one-hot
features for each row and tree. However, a row has only one level per categorical predictor, and all rows
in a cell follow the same path. Each task here therefore samples its rows, aggregates them by cell, and
adds each cell to one histogram slot per predictor. Only the histograms are shuffled, and their size
is independent of the row count.

Most splits are unbalanced, so only the smaller child's histogram is computed from rows. The larger
child's is derived by subtracting it from the parent's (histogram subtraction).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.operators.blocks import total
from shelfcast.operators.bootstrap import CellRows, unpack_rows
from shelfcast.operators.features import FeatureLayout
from shelfcast.presets import Forest

# If the pending nodes need more histogram values than this, they are batched into several aggregations.
_MAX_SUMS = 3_000_000
_MASK_BITS = 64
_FRONTIER_BATCH_SIZE = 32

# Subtraction inherits its operands' rounding errors, so cap their magnitude at this multiple of the result.
_MAX_CANCELLATION = 64

# Relative tolerances within which differences in means and gains are treated as rounding error.
_MEAN_TOLERANCE = 1e-13
_GAIN_TOLERANCE = 1e-9


@dataclass
class TreeNode:
    """A node in a tree's flat node list. Its children are at indices ``left`` and ``left + 1``.

    Attributes:
        path: For each ancestor split, the slot and whether this node's rows match the split condition.
        draws: The number of sampled rows that reach this node.
        labels: The sum of their labels.
        squares: The sum of their squared labels.
        feature: The index of the split feature, or -1 for a leaf.
        threshold: The maximum feature value routed to the left child.
        gain: The reduction in squared error from the split.
    """

    path: tuple[tuple[int, bool], ...] = ()
    draws: float = 0.0
    labels: float = 0.0
    squares: float = 0.0
    feature: int = -1
    threshold: float = 0.0
    gain: float = 0.0
    left: int = -1


@dataclass(eq=False)
class _Tree:
    settings: Forest
    random: np.random.Generator
    salt: int
    nodes: list[TreeNode] = field(default_factory=lambda: [TreeNode()])


class _HistogramLayout:
    """Layout of a node histogram: one slot per level or bin of each predictor, plus a final slot for the total.

    Attributes:
        spans: The slot range of each predictor.
        numeric: The spans of the binned numeric predictors.
        feature: The feature index of each slot, or the layout's width if the slot has no feature.
    """

    def __init__(self, layout: FeatureLayout) -> None:
        self.width = layout.width
        self.spans = []
        self.numeric = []
        features = []
        for column in layout.spec.predictors:
            positions = layout.positions(column)
            start = len(features)
            if column in layout.levels:
                features += [*positions, layout.width]
            else:
                features += [positions.start] * (len(layout.edges[column]) + 2)
                self.numeric.append(slice(start, len(features)))
            self.spans.append(slice(start, len(features)))
        self.feature = np.array([*features, layout.width])

    def offered(self, rng: np.random.Generator) -> np.ndarray:
        """Return a mask selecting the slots of a random third of the features, plus the total slot."""
        selected = np.zeros(self.width + 1, bool)
        selected[rng.choice(self.width, math.ceil(self.width / 3), replace=False)] = (
            True
        )
        return np.append(selected[self.feature[:-1]], True)

    def span_of(self, slot: int) -> slice:
        return next(span for span in self.spans if slot < span.stop)

    def masks(self, nodes: Sequence[TreeNode]) -> np.ndarray:
        """Return a bitmask per slot marking the nodes that rows with that level or bin can reach."""
        masks = np.full(
            len(self.feature),
            2 ** len(nodes) - 1,
            np.min_scalar_type(2 ** len(nodes) - 1),
        )
        for node_index, node in enumerate(nodes):
            clear_mask = ~masks.dtype.type(1 << node_index)
            for slot, matches in node.path:
                span = self.span_of(slot)
                first_slot = span.start if span in self.numeric else slot
                for start, stop in (
                    [(span.start, first_slot), (slot + 1, span.stop)]
                    if matches
                    else [(first_slot, slot + 1)]
                ):
                    masks[start:stop] &= clear_mask
        return masks


@dataclass(frozen=True)
class _Frontier:
    """Task inputs for aggregating ``count`` nodes of one tree, none of which is an ancestor of another."""

    salt: int
    share: float
    count: int
    masks: np.ndarray


@dataclass(frozen=True)
class _SiblingGroup:
    """A root node or a pair of siblings whose histograms are pending.

    Attributes:
        parent: The parent histogram, if the larger sibling's is to be derived by subtraction.
        scale: The magnitude of the directly aggregated label sums from which the parent histogram originates.
    """

    tree: _Tree
    nodes: list[TreeNode]
    parent: np.ndarray | None = None
    scale: float = 0.0

    @property
    def derived(self) -> TreeNode | None:
        return None if self.parent is None else _get_larger_sibling(self.nodes)


def grow_forests(
    blocks: DataFrame, layout: FeatureLayout, forests: Sequence[Forest]
) -> list[list[list[TreeNode]]]:
    """Train forests on blocks from ``pack_rows`` and return their nodes, grouped by forest and tree.

    The blocks must contain at least one row. Forests share scans but are otherwise trained independently.
    On very small inputs a tree's bootstrap sample may be empty, in which case it is resampled.
    """
    trees_by_forest = [_init_trees(settings) for settings in forests]
    trees = [tree for forest_trees in trees_by_forest for tree in forest_trees]
    slots = _HistogramLayout(layout)
    # Every task emits a full set of histograms, so more tasks than cores would only increase shuffle size.
    blocks = blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
    batch_size = max(1, _MAX_SUMS // (4 * len(slots.feature)))
    pending = [_SiblingGroup(tree, tree.nodes[:1]) for tree in trees]
    while pending:
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        for tree, node, histogram, scale in _aggregate_node_histograms(
            blocks, batch, slots
        ):
            settings, slot_mask = tree.settings, slots.offered(tree.random)
            node.draws, node.labels = histogram[-1].tolist()
            if not node.draws:
                tree.salt = tree.random.bit_generator.random_raw()
                pending.append(_SiblingGroup(tree, [node]))
            elif settings.max_depth:
                children = _split_node(
                    tree,
                    node,
                    np.where(slot_mask[:, None], histogram, 0),
                    slots,
                    settings.min_leaf_rows,
                )
                if children and len(node.path) + 1 < settings.max_depth:
                    # Retain parent histograms only for the next aggregation to bound memory usage.
                    can_subtract = len(
                        pending
                    ) < batch_size and scale < _MAX_CANCELLATION * abs(
                        _get_larger_sibling(children).labels
                    )
                    pending.append(
                        _SiblingGroup(
                            tree, children, histogram if can_subtract else None, scale
                        )
                    )

    leaves = [(tree, node) for tree in trees for node in tree.nodes if node.feature < 0]
    aggregate_fn = partial(_sum_squared_labels, _frontiers(leaves, slots), slots.spans)
    for (_, leaf), sum_of_squares in zip(
        leaves, total(blocks, aggregate_fn, len(leaves)).tolist()
    ):
        leaf.squares = sum_of_squares
    for tree in trees:
        for node in reversed(tree.nodes):
            if node.feature >= 0:
                node.squares = (
                    tree.nodes[node.left].squares + tree.nodes[node.left + 1].squares
                )
    return [[tree.nodes for tree in forest_trees] for forest_trees in trees_by_forest]


def _init_trees(settings: Forest) -> list[_Tree]:
    seeds = np.random.SeedSequence([settings.seed % 2**64, settings.num_trees]).spawn(
        settings.num_trees
    )
    return [
        _Tree(settings, rng, rng.bit_generator.random_raw())
        for rng in map(np.random.default_rng, seeds)
    ]


def _get_larger_sibling(siblings: Sequence[TreeNode]) -> TreeNode:
    return max(siblings, key=lambda node: node.draws)


def _aggregate_node_histograms(
    blocks: DataFrame, sibling_groups: Sequence[_SiblingGroup], slots: _HistogramLayout
) -> Iterator[tuple[_Tree, TreeNode, np.ndarray, float]]:
    """Aggregate sample counts and label sums per slot in one pass, yielding ``(tree, node, histogram, scale)``."""
    direct_nodes = [
        (group.tree, node)
        for group in sibling_groups
        for node in group.nodes
        if node is not group.derived
    ]
    aggregate_fn = partial(
        _compute_partial_histograms, _frontiers(direct_nodes, slots), slots.spans
    )
    histograms = iter(
        total(blocks, aggregate_fn, 2 * len(direct_nodes) * len(slots.feature)).reshape(
            len(direct_nodes), -1, 2
        )
    )
    for group in sibling_groups:
        group_histograms = [
            None if node is group.derived else next(histograms) for node in group.nodes
        ]
        for node, histogram, sibling_histogram in zip(
            group.nodes, group_histograms, reversed(group_histograms)
        ):
            if histogram is None:
                difference = group.parent - sibling_histogram
                yield group.tree, node, np.where(
                    difference[:, :1] > 0, difference, 0
                ), group.scale
            else:
                yield group.tree, node, histogram, max(
                    np.abs(histogram[span, 1]).sum() for span in slots.spans
                )


def _frontiers(
    entries: Sequence[tuple[_Tree, TreeNode]], slots: _HistogramLayout
) -> list[_Frontier]:
    frontiers = []
    for tree, tree_entries in groupby(entries, lambda entry: entry[0]):
        while nodes := [node for _, node in islice(tree_entries, _MASK_BITS)]:
            frontiers.append(
                _Frontier(
                    tree.salt, tree.settings.row_share, len(nodes), slots.masks(nodes)
                )
            )
    return frontiers


def _route_cells_to_nodes(
    frontiers: Sequence[_Frontier], spans: Sequence[slice], blocks: pa.RecordBatch
) -> Iterator[tuple[_Frontier, CellRows, np.ndarray, np.ndarray]]:
    """Yield ``(frontier, chunk, matching cell indices, node indices)``, with nodes indexed across all frontiers."""
    node_offsets = np.cumsum([0, *(frontier.count for frontier in frontiers)])
    batches = [
        slice(offset, offset + _FRONTIER_BATCH_SIZE)
        for offset in range(0, len(frontiers), _FRONTIER_BATCH_SIZE)
    ]
    mask_tables = [
        np.column_stack([frontier.masks for frontier in frontiers[batch]])
        for batch in batches
    ]
    for chunk in unpack_rows(blocks):
        for batch, masks in zip(batches, mask_tables):
            reachable = masks[spans[0]].take(chunk.codes[0], axis=0)
            for span, codes in zip(spans[1:], chunk.codes[1:]):
                reachable &= masks[span].take(codes, axis=0)
            for frontier, offset, bits in zip(
                frontiers[batch], node_offsets[batch], reachable.T.copy()
            ):
                (cell_indices,) = (bits != 0).nonzero()
                if len(cell_indices):
                    node_indices = np.bitwise_count(
                        (bits if len(cell_indices) == len(bits) else bits[cell_indices])
                        - 1
                    )
                    yield frontier, chunk, cell_indices, offset + node_indices


def _compute_partial_histograms(
    frontiers: Sequence[_Frontier], spans: Sequence[slice], blocks: pa.RecordBatch
) -> np.ndarray:
    """Compute the sample count and label sum per node and slot for a batch of blocks.

    The two values are packed into one complex number so that a single addition updates both.
    """
    num_slots = spans[-1].stop + 1
    histograms = np.zeros(
        (sum(frontier.count for frontier in frontiers), num_slots), complex
    )
    flat_histograms = histograms.ravel()
    for frontier, chunk, cell_indices, node_indices in _route_cells_to_nodes(
        frontiers, spans, blocks
    ):
        rows = chunk.take(cell_indices)
        weights = rows.draws(frontier.salt, frontier.share).astype(float)
        cell_sums = np.empty(len(node_indices), complex)
        offsets = node_indices * num_slots
        cell_sums.real = rows.by_cell(weights)
        weights *= rows.labels
        cell_sums.imag = rows.by_cell(weights)
        for span, codes in zip(spans, rows.codes):
            np.add.at(flat_histograms[span.start :], offsets + codes, cell_sums)
    histograms[:, -1] = histograms[:, spans[0]].sum(axis=1)
    return flat_histograms.view(np.float64)


def _sum_squared_labels(
    frontiers: Sequence[_Frontier], spans: Sequence[slice], blocks: pa.RecordBatch
) -> np.ndarray:
    """Compute the sum of squared labels per node for a batch of blocks."""
    sums = np.zeros(sum(frontier.count for frontier in frontiers))
    cached_chunk, sample_params = None, None
    for frontier, chunk, cell_indices, node_indices in _route_cells_to_nodes(
        frontiers, spans, blocks
    ):
        # A deep tree's leaves span several frontiers, which can reuse the same bootstrap sample.
        if chunk is not cached_chunk or sample_params != (
            frontier.salt,
            frontier.share,
        ):
            cached_chunk = chunk
            sample_params = (frontier.salt, frontier.share)
            cell_sums = chunk.sample(*sample_params, chunk.squares)
        np.add.at(sums, node_indices, cell_sums[cell_indices])
    return sums


def _split_node(
    tree: _Tree,
    node: TreeNode,
    histogram: np.ndarray,
    slots: _HistogramLayout,
    min_leaf_rows: int,
) -> list[TreeNode]:
    """Apply the highest-gain split to a node and return its children, if any. Ties go to the first slot."""
    sums_in = histogram[:-1].copy()
    for span in slots.numeric:
        sums_in[span] = sums_in[span].cumsum(axis=0)
    sums_out = histogram[-1] - sums_in
    (valid_slots,) = np.nonzero(
        np.minimum(sums_in[:, 0], sums_out[:, 0]) >= min_leaf_rows
    )
    (count_in, label_sum_in), (count_out, label_sum_out) = (
        sums_in[valid_slots].T,
        sums_out[valid_slots].T,
    )
    mean_diff = np.abs(label_sum_in / count_in - label_sum_out / count_out)
    exceeds_tolerance = mean_diff > _MEAN_TOLERANCE * abs(node.labels) / np.minimum(
        count_in, count_out
    )
    if not exceeds_tolerance.any():
        return []
    gains = np.where(
        exceeds_tolerance, count_in * count_out / node.draws * mean_diff**2, 0
    )
    best_index = np.argmax(gains >= gains.max() * (1 - _GAIN_TOLERANCE))
    slot = int(valid_slots[best_index])
    span = slots.span_of(slot)
    children = [
        TreeNode((*node.path, (slot, True)), *sums_in[slot].tolist()),
        TreeNode((*node.path, (slot, False)), *sums_out[slot].tolist()),
    ]
    node.feature, node.gain, node.left = (
        int(slots.feature[slot]),
        float(gains[best_index]),
        len(tree.nodes),
    )
    # Numeric splits send the lower bins left, whereas one-hot splits send the matching rows right.
    node.threshold = slot - span.start + 0.5 if span in slots.numeric else 0.5
    tree.nodes += children if span in slots.numeric else children[::-1]
    return children
