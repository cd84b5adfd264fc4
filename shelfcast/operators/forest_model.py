"""Convert trained trees to a standard MLlib random forest via MLlib's model persistence format."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from shelfcast.operators.forests import TreeNode
from shelfcast.runtime import create_local_dataframe, new_work_folder
from shelfcast.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def to_mllib_forest(
    spark: SparkSession,
    trees: Sequence[Sequence[TreeNode]],
    num_features: int,
    estimator: RandomForestRegressor,
) -> RandomForestRegressionModel:
    """Build an MLlib model from ``trees`` over ``num_features`` features that reports the params of ``estimator``."""
    base_meta = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "defaultParamMap": {},
    }
    tree_meta = base_meta | {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "paramMap": {},
    }
    forest_meta = base_meta | {
        "class": "org.apache.spark.ml.regression.RandomForestRegressionModel",
        "paramMap": {
            param.name: value for param, value in estimator.extractParamMap().items()
        },
        "numFeatures": num_features,
        "numTrees": len(trees),
    }
    tree_rows = [(tree_id, json.dumps(tree_meta), 1.0) for tree_id in range(len(trees))]
    node_rows = [
        (tree_id, _to_node_data(i, node))
        for tree_id, tree in enumerate(trees)
        for i, node in enumerate(tree)
    ]
    path = new_work_folder(spark, "forest")
    files.write_text(spark, f"{path}/metadata/part-00000", json.dumps(forest_meta))
    create_local_dataframe(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    create_local_dataframe(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    return RandomForestRegressionModel.load(path)


def _to_node_data(node_id: int, node: TreeNode) -> tuple:
    mean = node.labels / node.draws
    impurity_stats = [node.draws, node.labels, node.squares]
    node_stats = (
        node_id,
        mean,
        max(node.squares / node.draws - mean * mean, 0.0),
        impurity_stats,
        round(node.draws),
    )
    if node.feature < 0:
        return (*node_stats, -1.0, -1, -1, (-1, [], -1))
    return (
        *node_stats,
        node.gain / node.draws,
        node.left,
        node.left + 1,
        (node.feature, [node.threshold], -1),
    )
