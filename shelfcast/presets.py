"""Model hyperparameters and the thirteen presets used in model comparisons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)

SEED = 12345


@dataclass(frozen=True)
class Linear:
    """Settings for linear regression with an intercept and an elastic-net penalty on standardised coefficients.

    The objective matches MLlib's. With ``w = coefficient * sd(feature)``, the model minimises
    ``MSE / 2 + reg_param * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / (2 * sd(label)))``.
    """

    reg_param: float = 0.0
    l1_ratio: float = 0.0

    def __post_init__(self) -> None:
        if self.reg_param < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                "reg_param must not be negative, and l1_ratio must lie in [0, 1]"
            )

    def penalties(self, label_sd: float) -> tuple[float, float]:
        """Return the L1 weight on ``sum|w|`` and L2 weight on ``sum(w^2) / 2``; L2 is 0 for a constant label."""
        l2_penalty = self.reg_param * (1 - self.l1_ratio)
        return self.reg_param * self.l1_ratio, (
            float(l2_penalty / label_sd) if label_sd else 0.0
        )

    def estimator(self) -> LinearRegression:
        return LinearRegression(regParam=self.reg_param, elasticNetParam=self.l1_ratio)


@dataclass(frozen=True)
class Tree:
    """Settings for a regression tree with greedy squared-error splits.

    Each leaf contains at least ``min_leaf_rows`` rows and predicts their mean label.
    """

    max_depth: int = 5
    min_leaf_rows: int = 1

    @property
    def num_trees(self) -> int:
        return 1

    def estimator(self) -> DecisionTreeRegressor:
        return DecisionTreeRegressor(
            maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf_rows, seed=SEED
        )


@dataclass(frozen=True)
class Forest:
    """Settings for a random forest that considers a third of the features at each split.

    Each tree is trained on a bootstrap sample of about ``row_share`` times the training set size.
    """

    num_trees: int = 20
    max_depth: int = 5
    seed: int = SEED
    min_leaf_rows: int = 1
    row_share: float = 1.0

    def __post_init__(self) -> None:
        if min(self.num_trees, self.min_leaf_rows) < 1 or not 0 < self.row_share <= 1:
            raise ValueError(
                "num_trees and min_leaf_rows must be positive, and row_share must lie in (0, 1]"
            )

    def estimator(self) -> RandomForestRegressor:
        # MLlib disables feature subsampling for a single-tree forest unless the strategy is set explicitly.
        return RandomForestRegressor(
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy="onethird",
            seed=self.seed,
        )


@dataclass(frozen=True)
class Boosted:
    """Settings for gradient-boosted trees. The first tree fits the label and later trees fit pseudo-residuals."""

    num_trees: int = 10
    max_depth: int = 5
    step_size: float = 0.1
    min_leaf_rows: int = 1

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=self.step_size,
            seed=SEED,
        )


TreeSettings = Tree | Forest | Boosted
Settings = Linear | TreeSettings

# Default regularisation settings and forest sizes.
OLS = Linear()
RIDGE = Linear(reg_param=10.0, l1_ratio=0.0)
LASSO = Linear(reg_param=13.0, l1_ratio=1.0)
FOREST_SIZES = (5, 10, 15, 20, 25, 30, 35, 200)
SCORING_FOREST = Forest(num_trees=5)

LINEAR_PRESETS: dict[str, Linear] = {"ols": OLS, "ridge": RIDGE, "lasso": LASSO}
TREE_PRESETS: dict[str, TreeSettings] = {
    "tree": Tree(),
    **{f"forest_{size}": Forest(num_trees=size) for size in FOREST_SIZES},
    "boosted": Boosted(),
}
ALL_PRESETS: dict[str, Settings] = LINEAR_PRESETS | TREE_PRESETS
