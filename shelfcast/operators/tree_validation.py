"""Select and validate tree models across folds and seeds, reusing one set of aggregated cells."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.cells import CellEncoder, build_training_cells
from shelfcast.operators.comparison import (
    Score,
    evaluate_linear_models,
    evaluate_on_cells,
)
from shelfcast.operators.moments import MomentTable, compute_cell_statistics
from shelfcast.operators.splitting import assign_fold, is_held_out
from shelfcast.operators.subsets import SUBSET
from shelfcast.presets import Boosted, Forest, Linear, Tree
from shelfcast.runtime import run_concurrently, create_local_dataframe
from shelfcast.spec import FeatureSpec


def cross_validate_forests(
    df: DataFrame, spec: FeatureSpec, forests: Sequence[Forest], folds: int
) -> DataFrame:
    """Run k-fold cross-validation and return each forest's R-squared per fold.

    ``chosen`` marks the forest with the highest mean; ties are broken by fewer trees, then lower depth.
    """
    spark = df.sparkSession
    cells = build_training_cells(df, spec, forests, {"fold": assign_fold(spec, folds)})
    fold_trials = run_concurrently(
        spark,
        lambda fold: evaluate_on_cells(*cells.split(col("fold") == fold), forests),
        range(folds),
    )
    scores = {
        forest: [trials[forest].score for trials in fold_trials] for forest in forests
    }
    valid_r2 = {
        forest: [score.r2 for score in scores[forest] if score.r2 is not None]
        for forest in forests
    }
    best_forest = min(
        (forest for forest in forests if valid_r2[forest]),
        key=lambda forest: (
            -fmean(valid_r2[forest]),
            forest.num_trees,
            forest.max_depth,
        ),
        default=None,
    )
    return create_local_dataframe(
        spark,
        [
            (
                forest.num_trees,
                forest.max_depth,
                fold,
                score.n_holdout,
                score.r2,
                forest == best_forest,
            )
            for forest in forests
            for fold, score in enumerate(scores[forest])
        ],
        "num_trees int, max_depth int, fold int, n_holdout bigint, r2 double, chosen boolean",
    )


def compare_across_seeds(
    df: DataFrame,
    spec: FeatureSpec,
    seeds: Sequence[int],
    linear: Linear,
    tree: Tree | Boosted,
) -> DataFrame:
    """Compare the hold-out R-squared of a linear and a tree model on each seed's split.

    Rows are grouped by cell once, with conditional aggregates for every training and hold-out set,
    so adding seeds requires no extra scans or shuffle keys.
    """
    spark = df.sparkSession
    holdout_filters = [is_held_out(spec, seed=seed) for seed in seeds]
    subset_filters = [
        condition for held_out in holdout_filters for condition in (~held_out, held_out)
    ]
    table = MomentTable(
        compute_cell_statistics(df, spec, subsets=subset_filters), spec, [SUBSET]
    )
    cells = CellEncoder.fit(df, spec).merged_cells(df, {}, subset_filters)

    def evaluate_split(split_index: int) -> tuple[Score, Score]:
        subsets = (2 * split_index, 2 * split_index + 1)
        trials = evaluate_linear_models(
            *(table.moments(table[SUBSET] == subset) for subset in subsets), [linear]
        )
        trials |= evaluate_on_cells(
            *(cells.where(col(SUBSET) == subset) for subset in subsets), [tree]
        )
        return trials[linear].score, trials[tree].score

    scores = run_concurrently(spark, evaluate_split, range(len(seeds)))
    results = [
        (seed, linear_score.n_holdout, linear_score.r2, tree_score.r2)
        for seed, (linear_score, tree_score) in zip(seeds, scores)
    ]
    return create_local_dataframe(
        spark, results, "seed int, n_holdout bigint, linear_r2 double, tree_r2 double"
    )
