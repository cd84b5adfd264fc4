"""Sparse and low-rank scatter matrices for one-hot features that avoid quadratic memory use."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.operators.blocks import total


class SymmetricMatrix(Protocol):
    """A symmetric matrix that does not have to be materialised in memory."""

    def __matmul__(self, vector: np.ndarray) -> np.ndarray: ...

    def dense(self) -> np.ndarray: ...


@dataclass(frozen=True, eq=False)
class SparseSymmetricMatrix:
    """The matrix ``A + A.T``, with ``A`` stored as COO entries ``(first, second, value)`` in Spark or in memory."""

    entries: DataFrame | pa.Table
    size: int

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            row_idx, col_idx, values = (column.to_numpy() for column in batch.columns)
            size = len(vector)
            return np.bincount(row_idx, values * vector[col_idx], size) + np.bincount(
                col_idx, values * vector[row_idx], size
            )

        return total(self.entries, multiply_batch, self.size)

    def dense(self) -> np.ndarray:
        size = self.size

        def densify_batch(batch: pa.RecordBatch) -> np.ndarray:
            row_idx, col_idx, values = (column.to_numpy() for column in batch.columns)
            return np.bincount(row_idx * size + col_idx, values, size * size)

        matrix = total(self.entries, densify_batch, size * size).reshape(size, size)
        return matrix + matrix.T


@dataclass(frozen=True, eq=False)
class OuterProduct:
    """The outer product of a vector with itself."""

    factor: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self.factor * (self.factor @ vector)

    def dense(self) -> np.ndarray:
        return np.outer(self.factor, self.factor)


@dataclass(frozen=True, eq=False)
class LinearCombination:
    """A weighted sum of matrices, with row and column ``i`` each multiplied by ``scale[i]``."""

    terms: tuple[tuple[float, SymmetricMatrix], ...]
    scale: np.ndarray

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self.scale * sum(
            weight * (matrix @ (self.scale * vector)) for weight, matrix in self.terms
        )

    def dense(self) -> np.ndarray:
        return np.outer(self.scale, self.scale) * sum(
            weight * matrix.dense() for weight, matrix in self.terms
        )


def scale_matrix(matrix: SymmetricMatrix, scale: np.ndarray) -> SymmetricMatrix:
    """Return ``matrix`` with row and column ``i`` each multiplied by ``scale[i]``."""
    return LinearCombination(((1.0, matrix),), scale)
