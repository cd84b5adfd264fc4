"""Tree and forest reports: node tables, depth sweeps, prediction ranges and feature importance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col

from shelfcast.functions.nested import array_literal
from shelfcast.operators.cells import (
    Cells,
    cell_accuracy,
    split_cells,
    build_training_cells,
)
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.tree_structure import (
    LEAVES,
    TREE_PREDICTIONS,
    get_tree_leaves,
    get_tree_nodes,
    with_leaves,
    with_tree_predictions,
)
from shelfcast.presets import Tree
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import LABEL, PREDICTION, FeatureSpec


def fit_tree_table(df: DataFrame, spec: FeatureSpec, settings: Tree) -> DataFrame:
    """Fit a single tree and return its nodes with the row count and mean label of each."""
    cells = build_training_cells(df, spec, [settings])
    model, node_rows = cells.fit(settings), []
    if model.regressor:
        counts, means = _compute_node_statistics(model, cells)
        node_rows = [
            (
                node.number,
                node.feature,
                node.threshold,
                counts[node.number],
                means[node.number],
            )
            for node in get_tree_nodes(model)[0]
        ]
    schema = (
        "node int, feature string, threshold double, n_rows bigint, prediction double"
    )
    return create_local_dataframe(df.sparkSession, sorted(node_rows), schema)


def sweep_tree_depths(
    df: DataFrame, spec: FeatureSpec, held_out: Column, depths: Sequence[int]
) -> DataFrame:
    """Compute the training and hold-out R-squared of a single tree at each depth.

    Truncating a greedily grown tree at a given depth is equivalent to training it to that depth, so
    only the deepest tree is fitted.
    """
    schema = "max_depth int, n_train bigint, n_holdout bigint, n_leaves int, train_r2 double, r2 double"
    settings = Tree(max_depth=max(depths))
    train, holdout = split_cells(df, spec, [settings], held_out)
    if not train.count_rows():
        placeholder_rows = [
            (depth, 0, holdout.count_rows(), 0, None, None) for depth in depths
        ]
        return create_local_dataframe(df.sparkSession, placeholder_rows, schema)
    model = train.fit(settings)
    _, means = _compute_node_statistics(model, train)
    paths = [leaf.path for leaf in get_tree_leaves(model)[0]]
    pruned_leaves = [[path[: depth + 1][-1] for path in paths] for depth in depths]
    leaf_index = col(LEAVES)[0]
    predictions = [
        array_literal([means[node] for node in leaves], "double")[leaf_index]
        for leaves in pruned_leaves
    ]
    train_scores, holdout_scores = (
        cell_accuracy(with_leaves(model, cells.table), predictions)
        for cells in (train, holdout)
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                depth,
                train_score.n,
                holdout_score.n,
                len(set(leaves)),
                train_score.r2,
                holdout_score.r2,
            )
            for depth, leaves, train_score, holdout_score in zip(
                depths, pruned_leaves, train_scores, holdout_scores
            )
        ],
        schema,
    )


def build_node_table(spark: SparkSession, model: MLlibModel) -> DataFrame:
    """Return one row per node of each tree, with its split threshold in raw units or its leaf value."""
    node_rows = [
        (tree_index, node.number, node.feature, node.threshold, node.prediction)
        for tree_index, tree_nodes in enumerate(get_tree_nodes(model))
        for node in tree_nodes
    ]
    return create_local_dataframe(
        spark,
        node_rows,
        "tree int, node int, feature string, threshold double, prediction double",
    )


def predict_with_tree_range(
    forest: MLlibModel, df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the forest's prediction and the min and max per-tree predictions for each scorable row."""
    scored_df = with_tree_predictions(forest, forest.layout.featurize(df))
    return scored_df.select(
        *keep_columns,
        PREDICTION,
        array_min(TREE_PREDICTIONS).alias("tree_min"),
        array_max(TREE_PREDICTIONS).alias("tree_max"),
    )


def compute_feature_importance(spark: SparkSession, model: MLlibModel) -> DataFrame:
    """Return each feature's share of the squared error reduction from splits, averaged over the trees."""
    importances = (
        model.regressor.featureImportances.toArray().tolist()
        if model.regressor
        else [0.0] * model.layout.width
    )
    columns = [column for column, _ in model.layout.features]
    return create_local_dataframe(
        spark,
        zip(model.layout.names, columns, importances),
        "feature string, column_name string, importance double",
    )


def _compute_node_statistics(
    tree: MLlibModel, cells: Cells
) -> tuple[dict[int, int], dict[int, float]]:
    """Roll up per-leaf aggregates into row counts and mean labels, keyed by node number."""
    by_leaf = with_leaves(tree, cells.table).groupBy(col(LEAVES)[0])
    leaves = get_tree_leaves(tree)[0]
    counts, label_sums = Counter(), Counter()
    for leaf, count, label_sum in by_leaf.agg(
        F.sum("cell_rows"), F.sum(col("cell_rows") * col(LABEL))
    ).collect():
        for node in leaves[leaf].path:
            counts[node] += count
            label_sums[node] += label_sum
    return counts, {node: label_sums[node] / counts[node] for node in counts}
