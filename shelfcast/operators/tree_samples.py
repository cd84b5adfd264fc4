"""Training sample counts of fitted trees, read from the JVM because PySpark does not expose them."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.ml import Model
from pyspark.ml.regression import DecisionTreeRegressionModel


def get_first_tree_leaf_counts(regressor: Model | None) -> list[int]:
    """Return the training row count of each leaf in the model's first tree, including bootstrap duplicates."""
    if regressor is None:
        return []
    tree = (
        regressor
        if isinstance(regressor, DecisionTreeRegressionModel)
        else regressor.trees[0]
    )
    return list(_iter_leaf_counts(tree._java_obj.rootNode()))


def _iter_leaf_counts(node: JavaObject) -> Iterator[int]:
    if node.numDescendants():
        yield from _iter_leaf_counts(node.leftChild())
        yield from _iter_leaf_counts(node.rightChild())
    else:
        yield _get_node_row_count(node)


def _get_node_row_count(node: JavaObject) -> int:
    return round(node.impurityStats().count())
