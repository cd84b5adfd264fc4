"""Extract node structure and per-tree predictions from fitted tree models."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, zip_with

from shelfcast.functions.nested import array_literal
from shelfcast.operators.mllib_model import MLlibModel

LEAVES = "leaves"
TREE_PREDICTIONS = "tree_predictions"

# PySpark only exposes tree nodes through the debug string, one per line in pre-order.
_NODE_LINE_PATTERN = re.compile(
    r"If \(feature (?P<position>\d+) (?:<= (?P<bin>\S+)|in \{(?P<side>\S+)\})\)|Predict: (?P<value>\S+)"
)


@dataclass(frozen=True)
class Node:
    """A tree node, with its threshold in the units of the raw predictor.

    The root is number 1. Node ``k`` routes rows with ``feature <= threshold`` to ``2k`` and the
    others to ``2k + 1``. Only leaves have a ``prediction``, and they have no feature or threshold.
    """

    number: int
    feature: str | None = None
    threshold: float | None = None
    prediction: float | None = None

    @property
    def path(self) -> list[int]:
        """The node numbers on the path from the root to this node."""
        return [
            self.number >> levels_up
            for levels_up in reversed(range(self.number.bit_length()))
        ]


def get_tree_nodes(model: MLlibModel) -> list[list[Node]]:
    """Return the nodes of each tree in a tree, forest or boosted model; empty if it had no training rows."""
    if model.regressor is None:
        return []
    features = model.layout.features
    feature_names = model.layout.names
    node_matches = _NODE_LINE_PATTERN.finditer(model.regressor.toDebugString)

    def parse_subtree(node_id: int, node_match: re.Match) -> Iterator[Node]:
        if node_match["value"]:
            yield Node(node_id, prediction=float(node_match["value"]))
            return
        feature_index = int(node_match["position"])
        threshold = float(node_match["bin"] or 0.5)
        if bin_edges := model.layout.edges.get(features[feature_index][0]):
            threshold = bin_edges[math.floor(threshold) - 1]
        yield Node(node_id, feature_names[feature_index], threshold)
        # MLlib may list the branch where the indicator is 1 first.
        for branch in (1, 0) if node_match["side"] == "1.0" else (0, 1):
            yield from parse_subtree(2 * node_id + branch, next(node_matches))

    return [list(parse_subtree(1, root_match)) for root_match in node_matches]


def get_tree_leaves(model: MLlibModel) -> list[list[Node]]:
    """Return the leaves of each tree, ordered by the leaf index that ``with_leaves`` assigns."""
    return [
        [node for node in nodes if node.feature is None]
        for nodes in get_tree_nodes(model)
    ]


def with_leaves(model: MLlibModel, encoded_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``leaves`` (the row's leaf index in each tree) to encoded rows."""
    regressor = model.regressor
    is_single_tree = isinstance(regressor, DecisionTreeRegressionModel)
    leaves = array(LEAVES) if is_single_tree else vector_to_array(col(LEAVES))
    return regressor.transform(encoded_df, {regressor.leafCol: LEAVES}).withColumn(
        LEAVES, leaves.cast("array<int>")
    )


def with_tree_predictions(model: MLlibModel, encoded_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``tree_predictions`` to rows encoded for a forest or a boosted model.

    For a forest, the prediction is the mean of the array. For a boosted model, the array holds each
    tree's weighted contribution and the prediction is their sum.
    """
    if model.regressor is None:
        return model.predict(encoded_df).withColumn(
            TREE_PREDICTIONS, lit(None).cast("array<double>")
        )
    leaf_values = [
        [weight * leaf.prediction for leaf in leaves]
        for weight, leaves in zip(model.regressor.treeWeights, get_tree_leaves(model))
    ]
    tree_predictions = zip_with(
        array_literal(leaf_values, "array<double>"),
        LEAVES,
        lambda tree, leaf: tree[leaf],
    )
    return (
        with_leaves(model, encoded_df)
        .withColumn(TREE_PREDICTIONS, tree_predictions)
        .drop(LEAVES)
    )


def sum_tree_predictions(num_trees: int) -> Column:
    """Sum the first ``num_trees`` elements of each row's ``tree_predictions``."""
    return expr(
        f"aggregate(slice({TREE_PREDICTIONS}, 1, {num_trees}), 0D, (total, step) -> total + step)"
    )
