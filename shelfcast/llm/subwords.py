"""Feature hashing for whole words and their character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import odd_multipliers, get_string_buffers, segment_sums
from shelfcast.llm.words import Words

_STEP, _SPREAD = odd_multipliers(2)


@dataclass(frozen=True)
class Subwords:
    """Hashed features of an array of words, as bucket indices below ``size``.

    ``points`` holds the code points of the words, each prefixed with a space, and ``offsets`` delimits them.
    ``grams`` has one row per n-gram length with the bucket of the n-gram at each position. Spaces mark
    both word boundaries, and an n-gram that would extend past them gets the sentinel index ``size``.
    """

    points: np.ndarray
    offsets: np.ndarray
    wholes: np.ndarray
    grams: np.ndarray
    size: int

    @classmethod
    def of(
        cls, words: pa.Array, ngram_lengths: Sequence[int], bucket_bits: int
    ) -> Subwords:
        """Hash the features of ``words`` into ``2 ** bucket_bits`` buckets. Words must not contain whitespace."""
        data, _ = get_string_buffers(pc.binary_join_element_wise("", words, " "))
        padded = data.tobytes().decode(errors="replace") + " " * max(ngram_lengths)
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        n_chars = len(code_points) - max(ngram_lengths)
        offsets = np.flatnonzero(code_points[: n_chars + 1] == ord(" "))
        remaining_chars = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(
            n_chars
        )

        ngram_buckets = []
        rolling_hash = np.ones(n_chars, np.uint32)
        for length in range(1, max(ngram_lengths) + 1):
            rolling_hash = (
                rolling_hash * _STEP + code_points[length - 1 : n_chars + length - 1]
            )
            if length in ngram_lengths:
                ngram_buckets.append(
                    np.where(
                        remaining_chars >= length,
                        rolling_hash * _SPREAD >> 32 - bucket_bits,
                        1 << bucket_bits,
                    )
                )
        word_buckets = Words.of(words).hashes() >> 64 - bucket_bits
        return cls(
            code_points[:n_chars],
            offsets,
            word_buckets.astype(np.intp),
            np.array(ngram_buckets, np.intp),
            1 << bucket_bits,
        )

    def word_totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each word; ``weights`` has one entry per bucket."""
        padded = np.append(weights, weights.dtype.type(0))
        return weights[self.wholes] + segment_sums(
            padded.take(self.grams).sum(axis=0), self.offsets
        )

    def word_sizes(self) -> np.ndarray:
        """Count the features of each word."""
        return 1 + segment_sums((self.grams < self.size).sum(axis=0), self.offsets)

    def bag(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and occurrence count of every feature, given the count of each word."""
        is_valid = self.grams < self.size
        ngram_counts = np.broadcast_to(
            np.repeat(word_counts, np.diff(self.offsets)), self.grams.shape
        )
        return np.append(self.wholes, self.grams[is_valid]), np.append(
            word_counts, ngram_counts[is_valid]
        )
