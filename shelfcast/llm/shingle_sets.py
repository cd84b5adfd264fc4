"""Exact Jaccard similarity between the shingle sets of a block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import owners, run_offsets
from shelfcast.llm.words import Words, hash_shingles

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """An inverted index: ``holders`` concatenates the posting lists of ``elements``, with lengths ``n_holders``."""

    elements: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        hashes, offsets = hash_shingles(Words.of(texts), shingle_words)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        set_ids = owners(offsets)[order]
        unique_indices = run_offsets(hashes, set_ids)[:-1]
        hashes = hashes[unique_indices]
        set_ids = set_ids[unique_indices]
        boundaries = run_offsets(hashes)
        return cls(
            hashes[boundaries[:-1]],
            np.diff(boundaries),
            set_ids,
            np.bincount(set_ids, minlength=len(texts)),
        )

    def majority(self) -> np.ndarray:
        """Return the elements that occur in more than half of the sets."""
        return self.elements[2 * self.n_holders > len(self.sizes)]

    def elements_of(self, set_id: int) -> np.ndarray:
        return np.repeat(self.elements, self.n_holders)[self.holders == set_id]

    def similarities(self, other: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each set with ``other``, an array of distinct elements."""
        in_other = np.repeat(
            np.isin(self.elements, other, assume_unique=True), self.n_holders
        )
        overlap = np.bincount(self.holders[in_other], minlength=len(self.sizes))
        return overlap / (self.sizes + len(other) - overlap)

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of pairs with Jaccard similarity >= ``threshold``, excluding self-pairs."""
        is_shared = self.n_holders > 1
        n_shared = np.count_nonzero(is_shared)
        set_ids = self.holders[np.repeat(is_shared, self.n_holders)]
        columns = np.repeat(np.arange(n_shared), self.n_holders[is_shared])
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, n_shared, _MATRIX_COLUMNS):
            batch = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            matrix = np.zeros(
                (len(self.sizes), min(_MATRIX_COLUMNS, n_shared - start)), np.float32
            )
            matrix[set_ids[batch], columns[batch] - start] = 1
            overlap += matrix[left] @ matrix[right].T
        return (
            overlap / (self.sizes[left, None] + self.sizes[right] - overlap)
            >= threshold
        ) & (left[:, None] != right)
