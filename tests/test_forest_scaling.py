"""Tests that forests fit exact greedy trees on bootstrap samples and no built-in model passes unaggregated rows to MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import expr

from shelfcast.jobs.csv_models import compare_on_csv
from shelfcast.jobs.forest_sweep import resumable_forest_sweep
from shelfcast.operators import cells, forests
from shelfcast.operators.blending import stack_models
from shelfcast.operators.bootstrap import CellRows, unpack_rows
from shelfcast.operators.cells import build_training_cells
from shelfcast.operators.comparison import compare_models
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import fit_model
from shelfcast.operators.tree_samples import get_first_tree_leaf_counts
from shelfcast.operators.tree_structure import get_tree_nodes
from shelfcast.operators.tree_validation import cross_validate_forests
from shelfcast.presets import RIDGE, Boosted, Forest, Tree
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import FeatureSpec

SHOPS_SPEC = FeatureSpec("y", ("x", "shop"), ("shop",), key="id")
N_ROWS, N_CELLS = 6_000, 40


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id", "pmod(hash(id), 10) AS x", "string(pmod(hash(id, 1), 4)) AS shop"
    )
    return usable_rows(
        df.withColumn("y", expr("x * int(shop) * 9 + pmod(hash(id, 2), 90)")),
        SHOPS_SPEC,
    )


@pytest.fixture
def mllib_inputs(monkeypatch):
    """Record the row count of each DataFrame used to fit an MLlib regressor."""
    original_fit, row_counts = JavaEstimator._fit, []

    def spy_fit(estimator, df):
        if estimator.hasParam("labelCol"):
            row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return row_counts


@pytest.fixture
def checkpoint_sizes(rows, monkeypatch):
    """Record the row count of each checkpointed DataFrame."""
    original_checkpoint = type(rows).checkpoint
    row_counts = []

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(rows), "checkpoint", spy_checkpoint)
    return row_counts


@pytest.fixture
def forest_passes(monkeypatch):
    """Record the number of sums computed in each aggregation pass during forest training."""
    original_total, sizes = forests.total, []
    monkeypatch.setattr(
        forests,
        "total",
        lambda blocks, partial_fn, size: sizes.append(size)
        or original_total(blocks, partial_fn, size),
    )
    return sizes


def test_comparison_with_forest_passes_only_aggregated_rows_to_mllib(
    rows, mllib_inputs
):
    scores = compare_models(
        rows, SHOPS_SPEC, is_held_out(SHOPS_SPEC), [Forest(3), Tree(), Boosted(2)]
    ).scores
    assert mllib_inputs == [N_CELLS, N_CELLS]
    assert all(score.n_train + score.n_holdout == N_ROWS for score in scores.values())


def test_tree_without_feature_subsampling_matches_mllib_on_same_sample(
    spark, rows, monkeypatch
):
    salts = set()
    original_frontiers = forests._frontiers
    monkeypatch.setattr(
        forests._HistogramLayout,
        "offered",
        lambda self, _: np.append(self.feature[:-1] < self.width, True),
    )
    monkeypatch.setattr(
        forests,
        "_frontiers",
        lambda nodes, layout: salts.add(nodes[0][0].salt)
        or original_frontiers(nodes, layout),
    )
    train = build_training_cells(rows, SHOPS_SPEC, [Forest()])
    (fitted_tree,) = train.fit(
        Forest(1, 4, min_leaf_rows=200, row_share=0.8)
    ).regressor.trees

    (salt,), sampled_rows = salts, []
    for block in (
        block
        for batch in train._blocks.toArrow().to_batches()
        for block in unpack_rows(batch)
    ):
        n_rows = len(block.labels)
        codes = np.repeat(block.codes, np.diff(block.starts, append=n_rows), axis=1)
        sample_counts = CellRows(
            codes, np.arange(n_rows), block.labels, block.hashes
        ).sample(salt, 0.8, np.ones(n_rows, int))
        sampled_rows += np.repeat(
            np.vstack([codes, block.labels]).T, sample_counts, axis=0
        ).tolist()
    encoded_df = create_local_dataframe(
        spark, sampled_rows, "x_bin double, shop_index double, label double"
    )
    sample_df = cells._with_features(train.layout, encoded_df)
    mllib_tree = DecisionTreeRegressor(maxDepth=4, minInstancesPerNode=200).fit(
        sample_df
    )
    actual, expected = (
        [row.prediction for row in tree.transform(sample_df).collect()]
        for tree in (fitted_tree, mllib_tree)
    )
    assert (
        actual == pytest.approx(expected)
        and fitted_tree.numNodes == mllib_tree.numNodes > 7
    )
    assert fitted_tree.featureImportances.toArray() == pytest.approx(
        mllib_tree.featureImportances.toArray()
    )
    assert fitted_tree._java_obj.rootNode().impurity() == pytest.approx(
        mllib_tree._java_obj.rootNode().impurity()
    )


def test_duplicate_rows_are_sampled_independently(spark):
    spec = FeatureSpec("y", ("x",))
    duplicates_df = usable_rows(
        spark.range(1_000).selectExpr("1 AS x", "id % 2 AS y"), spec
    )
    forest = build_training_cells(duplicates_df, spec, [Forest()]).fit(
        Forest(200, max_depth=0)
    )
    means = [root.prediction for (root,) in get_tree_nodes(forest)]
    assert np.std(means) == pytest.approx(0.5 / np.sqrt(1_000), rel=0.2)


def test_forest_is_independent_of_node_batching(rows, monkeypatch):
    train = build_training_cells(rows, SHOPS_SPEC, [Forest()])
    preset = Forest(3, 4)
    expected = get_tree_nodes(train.fit(preset))
    monkeypatch.setattr(forests, "_MAX_SUMS", 200)
    monkeypatch.setattr(forests, "_MASK_BITS", 3)
    assert get_tree_nodes(train.fit(preset)) == expected


def test_large_forest_stores_no_per_row_per_tree_state(rows, mllib_inputs):
    forest = fit_model(rows, SHOPS_SPEC, Forest(200, 1)).regressor
    assert (
        forest.getNumTrees == 200 and not forest.getCacheNodeIds() and not mllib_inputs
    )
    assert (
        build_training_cells(rows, SHOPS_SPEC, [Forest(200)])._blocks.toArrow().nbytes
        < 20 * N_ROWS
    )


def test_sweep_packs_rows_once_for_all_forest_sizes(
    rows, mllib_inputs, monkeypatch, tmp_path
):
    original_pack_rows = cells.pack_rows
    pack_calls = []
    monkeypatch.setattr(
        cells,
        "pack_rows",
        lambda df, codes: pack_calls.append(df) or original_pack_rows(df, codes),
    )
    candidates = [Forest(num_trees, 1) for num_trees in (2, 3, 4)]
    assert (
        resumable_forest_sweep(
            rows, SHOPS_SPEC, is_held_out(SHOPS_SPEC), candidates, f"{tmp_path}/sweep"
        ).count()
        == 3
    )
    assert len(pack_calls) == 1 and not mllib_inputs


def test_comparison_predicts_each_holdout_cell_once(rows, monkeypatch):
    original_predict = MLlibModel.predict
    row_counts = []
    monkeypatch.setattr(
        MLlibModel,
        "predict",
        lambda self, df: row_counts.append(df.count()) or original_predict(self, df),
    )
    (score,) = compare_models(
        rows, SHOPS_SPEC, is_held_out(SHOPS_SPEC), [Forest(2, 1)]
    ).scores.values()
    assert (
        row_counts == [N_CELLS]
        and score.n_holdout == rows.where(is_held_out(SHOPS_SPEC)).count()
    )


def test_stacking_folds_do_not_checkpoint_or_boost_unaggregated_rows(
    rows, mllib_inputs, checkpoint_sizes
):
    base_models = {"ridge": RIDGE, "forest": Forest(2, 1), "boosted": Boosted(2, 1)}
    held_out = is_held_out(SHOPS_SPEC)
    holdout_df = stack_models(
        rows, SHOPS_SPEC, held_out, base_models, 2, ["id"]
    ).holdout.select("id", "label")
    assert mllib_inputs == [N_CELLS] * 3 and max(checkpoint_sizes) < N_ROWS / 50
    assert sorted(holdout_df.collect()) == sorted(
        rows.where(held_out).select("id", "label").collect()
    )


def test_csv_comparison_passes_only_aggregated_rows_to_mllib(
    spark, rows, mllib_inputs, tmp_path
):
    rows.selectExpr("id", "x", "shop", "label AS y").toPandas().to_csv(
        tmp_path / "train.csv", index=False
    )
    comparison = compare_on_csv(
        spark, str(tmp_path), SHOPS_SPEC, [Tree(1), Forest(2, 1)]
    )
    assert mllib_inputs == [N_CELLS] and comparison.record_counts["n_used"] == N_ROWS


@pytest.mark.parametrize("least", [400, N_ROWS // 2 + 1])
def test_min_leaf_size_counts_rows_when_training_on_cells(rows, mllib_inputs, least):
    preset = Tree(min_leaf_rows=least)
    train = build_training_cells(rows, SHOPS_SPEC, [preset])
    tree = train.fit(preset).regressor
    assert mllib_inputs == [N_CELLS]
    assert (tree.getMinInstancesPerNode(), tree.getMinWeightFractionPerNode()) == (
        least,
        0,
    )
    assert sorted(get_first_tree_leaf_counts(tree)) == sorted(
        get_first_tree_leaf_counts(preset.estimator().fit(train.table))
    )


def test_grid_search_folds_do_not_checkpoint_unaggregated_rows(
    rows, mllib_inputs, checkpoint_sizes
):
    fold_scores = cross_validate_forests(
        rows, SHOPS_SPEC, [Forest(2, 8)], folds=2
    ).collect()
    assert sum(row.n_holdout for row in fold_scores) == N_ROWS
    assert not mllib_inputs and max(checkpoint_sizes) < N_ROWS / 50


def test_histogram_subtraction_recomputes_only_smaller_child(rows, monkeypatch):
    train = build_training_cells(rows, SHOPS_SPEC, [Forest()])
    preset = Forest(6, 4)
    blocks = train._blocks.toArrow()
    original_total = forests.total
    sample_counts = []
    sums_per_node = 2 * len(forests._HistogramLayout(train.layout).feature)

    def spy_total(_, partial_fn, size):
        sums = original_total(blocks, partial_fn, size)
        if partial_fn.func is forests._compute_partial_histograms:
            sample_counts.append(sums.reshape(-1, sums_per_node)[:, -2].sum())
        return sums

    monkeypatch.setattr(forests, "total", spy_total)
    nodes_with_subtraction = get_tree_nodes(train.fit(preset))
    assert len(sample_counts) == 4 and max(sample_counts[1:]) <= sample_counts[0] / 2
    monkeypatch.setattr(forests, "_MAX_CANCELLATION", 0)
    assert get_tree_nodes(train.fit(preset)) == nodes_with_subtraction


def test_compared_forests_share_passes_and_match_independent_fits(rows, forest_passes):
    candidates = [Forest(3, 2), Forest(4, 1, min_leaf_rows=300, row_share=0.5)]
    held_out = is_held_out(SHOPS_SPEC)
    trials = compare_models(rows, SHOPS_SPEC, held_out, candidates).trials
    assert len(forest_passes) == 3
    train, _ = cells.split_cells(rows, SHOPS_SPEC, candidates, held_out)
    for preset in candidates:
        assert get_tree_nodes(trials[preset].model) == get_tree_nodes(train.fit(preset))


def test_encoder_fit_hashes_each_key_once(rows, monkeypatch):
    original_first, plans = type(rows).first, []

    def spy_first(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(type(rows), "first", spy_first)
    cells.CellEncoder.fit(rows, SHOPS_SPEC, ~is_held_out(SHOPS_SPEC))
    assert [plan.count("md5(") for plan in plans] == [1]


def test_grid_search_pass_count_per_fold_matches_deepest_forest(rows, forest_passes):
    grid = [
        Forest(num_trees, max_depth) for num_trees in (2, 3) for max_depth in (1, 2)
    ]
    assert cross_validate_forests(rows, SHOPS_SPEC, grid, folds=2).count() == 8
    assert len(forest_passes) == 2 * 3


def collect_packed_cells(train):
    """Return the encoded features of each cell or cell fragment in the packed training blocks."""
    blocks = (
        block
        for batch in train._blocks.toArrow().to_batches()
        for block in unpack_rows(batch)
    )
    return [tuple(codes) for block in blocks for codes in block.codes.T.tolist()]


def test_unskewed_cells_are_rarely_fragmented_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(cells, "_CELL_BUCKETS", 128)
    df = spark.range(30_000).selectExpr(
        "id", "id % 20 AS x", "string(id DIV 20 % 100) AS shop", "id % 7 AS y"
    )
    packed_cells = collect_packed_cells(
        build_training_cells(usable_rows(df, SHOPS_SPEC), SHOPS_SPEC, [Forest()])
    )
    assert len(set(packed_cells)) == 2_000 and len(packed_cells) < 2_500


def test_grid_search_sends_unaggregated_rows_to_python_once_for_all_folds(
    rows, monkeypatch
):
    original_map_in_arrow = type(rows).mapInArrow
    row_counts = []

    def spy_map_in_arrow(df, func, schema):
        row_counts.append(df.count())
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    cross_validate_forests(rows, SHOPS_SPEC, [Forest(1, 1)], folds=3)
    assert [count for count in row_counts if count > N_ROWS / 50] == [N_ROWS]


def test_grid_search_scores_all_forests_in_one_pass_per_fold(rows, monkeypatch):
    original_cell_accuracy = cells.cell_accuracy
    model_counts = []
    monkeypatch.setattr(
        cells,
        "cell_accuracy",
        lambda df, predictions: model_counts.append(len(predictions))
        or original_cell_accuracy(df, predictions),
    )
    cross_validate_forests(
        rows, SHOPS_SPEC, [Forest(1, 1), Forest(2, 1), Forest(3, 1)], folds=2
    )
    assert model_counts == [3, 3]


def test_feature_codes_spanning_multiple_packed_keys_are_preserved(spark):
    spec = FeatureSpec("y", tuple(f"x{i}" for i in range(12)), key="id")
    feature_exprs = [f"hash(id, '{name}') AS {name}" for name in spec.predictors]
    df = usable_rows(
        spark.range(300).selectExpr("id", "id % 7 AS y", *feature_exprs), spec
    )
    train = build_training_cells(
        df, spec, [Forest()], {"side": expr("nullif(id % 3, 0)")}
    ).where("side IS NULL")
    expected = sorted(
        map(
            tuple,
            train.layout.coded(df.where("id % 3 = 0"))
            .select(train.layout.codes)
            .collect(),
        )
    )
    assert sorted(collect_packed_cells(train)) == expected
    assert (
        sorted(map(tuple, train.table.select(train.layout.codes).collect())) == expected
    )
