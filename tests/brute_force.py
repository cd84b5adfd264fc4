"""Brute-force reference implementations of the models and encodings, using dense matrices and no Spark."""

import csv
import hashlib
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TARGET = "item_outlet_sales"
NUMERIC_COLUMNS = ["item_visibility", "item_mrp"]
CATEGORICAL_COLUMNS = [
    "item_type",
    "outlet_identifier",
    "outlet_location_type",
    "outlet_type",
]
PREDICTORS = ["item_visibility", "item_type", "item_mrp", *CATEGORICAL_COLUMNS[1:]]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas(
        integer_object_nulls=True
    )


def filter_valid_rows(df: pd.DataFrame) -> pd.DataFrame:
    is_finite = np.isfinite(df[[TARGET, *NUMERIC_COLUMNS]].astype(float)).all(axis=1)
    return df[is_finite & df[CATEGORICAL_COLUMNS].notna().all(axis=1)].reset_index(
        drop=True
    )


def read_history(data_dir: str) -> pd.DataFrame:
    return filter_valid_rows(table(data_dir, "sales_history"))


def read_requests(data_dir: str) -> pd.DataFrame:
    return (
        table(data_dir, "score_requests")
        .drop_duplicates("request_id")
        .reset_index(drop=True)
    )


def read_labeled_requests(data_dir: str) -> pd.DataFrame:
    """Join each request to its latest sales report, dropping requests without one."""
    reports_df = (
        table(data_dir, "reported_sales")
        .dropna(subset="request_id")
        .astype({"request_id": int})
    )
    latest_df = reports_df.sort_values(["reported_at", "report_id"]).drop_duplicates(
        "request_id", keep="last"
    )
    return read_requests(data_dir).merge(latest_df, on="request_id")


def read_csv_records(data_dir: str, name: str) -> pd.DataFrame:
    """Parse a table of raw lines with the ``csv`` module and return the well-formed records."""
    lines_df = table(data_dir, name)
    columns = lines_df.line[lines_df.line_no == 1].iloc[0].lower().split(",")
    parsed = [
        (row.file_name, *next(csv.reader([row.line]), []))
        for row in lines_df[lines_df.line_no > 1].itertuples()
    ]
    well_formed = [
        [field or None for field in fields]
        for fields in parsed
        if len(fields) == len(columns) + 1
    ]
    records_df = pd.DataFrame(well_formed, columns=["file_name", *columns])
    for column in {TARGET, *NUMERIC_COLUMNS} & set(columns):
        matches = [
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "")
            for text in records_df[column]
        ]
        records_df[column] = [float(match[0]) if match else np.nan for match in matches]
    return records_df


def hash_buckets(keys, modulus: int = 100, seed: int = 12345) -> np.ndarray:
    return np.array(
        [
            int(hashlib.md5(f"{seed}|{key}".encode()).hexdigest()[:8], 16) % modulus
            for key in keys
        ]
    )


def r2(y: np.ndarray, prediction: np.ndarray) -> float | None:
    if len(set(y)) < 2:
        return None
    return float(1 - np.sum((y - prediction) ** 2) / np.sum((y - y.mean()) ** 2))


class DesignMatrix:
    """Dense design matrix ``x`` and labels ``y``, built from valid rows."""

    def __init__(self, df: pd.DataFrame):
        self.rows = df
        self.features = []
        for column in PREDICTORS:
            counts = Counter(df[column])
            levels = sorted(counts, key=lambda level: (-counts[level], level))[:-1]
            self.features += (
                [(column, None)]
                if column in NUMERIC_COLUMNS
                else [(column, level) for level in levels]
            )
        self.names = [
            column if level is None else f"{column}={level}"
            for column, level in self.features
        ]
        self.columns = np.array([column for column, _ in self.features])
        self.x = self.encode(df)
        self.y = df[TARGET].to_numpy(float)

    def encode(self, df: pd.DataFrame) -> np.ndarray:
        columns = [
            df[column] if level is None else df[column] == level
            for column, level in self.features
        ]
        return np.column_stack(columns).astype(float)

    def scorable(self, df: pd.DataFrame) -> pd.DataFrame:
        has_known_levels = np.all(
            [df[column].isin(self.rows[column]) for column in CATEGORICAL_COLUMNS],
            axis=0,
        )
        return df[
            has_known_levels & np.isfinite(df[NUMERIC_COLUMNS]).all(axis=1)
        ].reset_index(drop=True)

    def held_out(self, key: str = "row_id", seed: int = 12345) -> np.ndarray:
        return hash_buckets(self.rows[key], seed=seed) >= 80

    def format_mean_r2(self, holdout_mask: np.ndarray) -> float:
        """Return the holdout R-squared of a baseline that predicts the training mean per outlet type."""
        means = self.rows[~holdout_mask].groupby("outlet_type")[TARGET].mean()
        predicted = (
            self.rows.outlet_type[holdout_mask]
            .map(means)
            .fillna(self.y[~holdout_mask].mean())
        )
        return r2(self.y[holdout_mask], predicted.to_numpy())


@dataclass
class LinearPredictor:
    coefficients: np.ndarray
    intercept: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        # Sum row by row so that identical rows get exactly equal predictions.
        return (x * self.coefficients).sum(axis=1) + self.intercept


def fit_linear(
    x: np.ndarray, y: np.ndarray, reg_param: float = 10.0, l1_ratio: float = 0.0
) -> LinearPredictor:
    """Fit least squares by SVD, ridge by the normal equations, or lasso/elastic net by coordinate descent."""
    has_variance = np.ptp(x, axis=0) > 0
    coefficients = np.zeros(x.shape[1])
    if np.ptp(y) > 0 and has_variance.any():
        sd = x[:, has_variance].std(axis=0)
        z = (x[:, has_variance] - x[:, has_variance].mean(axis=0)) / sd
        y_centered = y - y.mean()
        l2 = reg_param * (1 - l1_ratio) / y.std()
        if reg_param == 0:
            weights = np.linalg.lstsq(z, y_centered, rcond=1e-8)[0]
        elif l1_ratio == 0:
            weights = np.linalg.solve(
                z.T @ z + len(y) * l2 * np.eye(len(sd)), z.T @ y_centered
            )
        else:
            weights = coordinate_descent(
                z.T @ z / len(y), z.T @ y_centered / len(y), reg_param * l1_ratio, l2
            )
        coefficients[has_variance] = weights / sd
    return LinearPredictor(
        coefficients, float(y.mean() - x.mean(axis=0) @ coefficients)
    )


def coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    weights = np.zeros(len(target))
    for _ in range(100_000):
        prev_weights = weights.copy()
        for j in range(len(target)):
            rho = target[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (gram[j, j] + l2)
        if np.abs(weights - prev_weights).max() < 1e-10 * np.abs(target).max():
            break
    return weights


def lasso_objective(
    x: np.ndarray, y: np.ndarray, model: LinearPredictor, reg_param: float
) -> float:
    return float(
        np.mean((y - model(x)) ** 2) / 2
        + reg_param * np.abs(model.coefficients * x.std(axis=0)).sum()
    )


def split_candidates(x: np.ndarray) -> list[tuple[int, float]]:
    """Return (feature, threshold) pairs: 0.5 for binary features, exact 1/32 quantiles for numeric ones."""
    candidates = []
    for feature, values in enumerate(x.T):
        quantiles = np.quantile(values, np.arange(1, 32) / 32, method="inverted_cdf")
        candidates += [
            (feature, threshold)
            for threshold in ([0.5] if set(values) <= {0, 1} else np.unique(quantiles))
        ]
    return candidates


def split_gains(left_masks: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the reduction in squared error for each candidate split (a column of ``left_masks``)."""
    n_left = left_masks.sum(axis=0)
    sum_left = (y - y.mean()) @ left_masks
    size_products = n_left * (len(y) - n_left)
    return np.where(
        size_products > 0, sum_left**2 * len(y) / np.maximum(size_products, 1), 0
    )


def tree(
    x: np.ndarray, y: np.ndarray, train_mask: np.ndarray, max_depth: int = 5
) -> np.ndarray:
    """Fit a greedy regression tree on the rows in ``train_mask`` and return predictions for all rows."""
    left_masks = np.column_stack(
        [
            x[:, feature] <= threshold
            for feature, threshold in split_candidates(x[train_mask])
        ]
    )
    prediction = np.zeros(len(x))

    def grow_subtree(node_mask: np.ndarray, remaining_depth: int) -> None:
        node_train_mask = node_mask & train_mask
        prediction[node_mask] = y[node_train_mask].mean()
        gains = (
            split_gains(left_masks[node_train_mask], y[node_train_mask])
            if remaining_depth
            else [0]
        )
        if max(gains) > 1e-9:
            left_mask = left_masks[:, np.argmax(gains)]
            grow_subtree(node_mask & left_mask, remaining_depth - 1)
            grow_subtree(node_mask & ~left_mask, remaining_depth - 1)

    grow_subtree(np.ones(len(x), bool), max_depth)
    return prediction


def predict_boosting_stages(
    x: np.ndarray, y: np.ndarray, train_mask: np.ndarray, num_trees: int = 10
) -> list[np.ndarray]:
    """Return the predictions for all rows after each boosting iteration."""
    stages = [tree(x, y, train_mask)]
    while len(stages) < num_trees:
        stages.append(stages[-1] + 0.1 * tree(x, 2 * (y - stages[-1]), train_mask))
    return stages


def forest_importance(
    x: np.ndarray, y: np.ndarray, num_trees: int = 100, max_depth: int = 5
) -> np.ndarray:
    """Return each feature's mean share of the squared error reduction in an independently seeded random forest."""
    rng = np.random.default_rng(0)
    candidates = split_candidates(x)
    features = np.array([feature for feature, _ in candidates])
    left_masks = np.column_stack(
        [x[:, feature] <= threshold for feature, threshold in candidates]
    )

    def sum_gains(rows: np.ndarray, remaining_depth: int) -> np.ndarray:
        feature_gains = np.zeros(x.shape[1])
        eligible_splits = np.flatnonzero(
            np.isin(features, rng.permutation(x.shape[1])[: -(-x.shape[1] // 3)])
        )
        gains = (
            split_gains(left_masks[rows][:, eligible_splits], y[rows])
            if remaining_depth
            else [0]
        )
        if max(gains) > 1e-9:
            best_split = eligible_splits[np.argmax(gains)]
            feature_gains[features[best_split]] = max(gains)
            left_mask = left_masks[rows, best_split]
            feature_gains += sum_gains(
                rows[left_mask], remaining_depth - 1
            ) + sum_gains(rows[~left_mask], remaining_depth - 1)
        return feature_gains

    gains_per_tree = [
        sum_gains(rng.integers(len(y), size=len(y)), max_depth)
        for _ in range(num_trees)
    ]
    return np.mean(
        [tree_gains / tree_gains.sum() for tree_gains in gains_per_tree], axis=0
    )
