"""Word tokenization and shingle hashing for a chunk of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    to_string_array,
    combine_hashes,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    get_string_buffers,
    segment_sums,
)

# Separates consecutive texts and keeps 8-byte reads of the last word in bounds.
_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` begins at byte ``text_starts[t]`` and spans word indices ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), _PADDING, b""
        )
        data, text_offsets = get_string_buffers(padded)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def code_point_starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the code point offset of each given word within its text."""
        text_starts = self.text_starts[
            np.searchsorted(self.offsets, word_indices, "right") - 1
        ]
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        starts = self.starts[word_indices]
        return (
            starts
            - text_starts
            - (
                np.searchsorted(continuations, starts)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths,
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        segment_ids = owners(tail_offsets)
        word_indices = long_words[segment_ids]
        byte_offsets = 8 * (
            np.arange(1, tail_offsets[-1] + 1) - tail_offsets[segment_ids]
        )
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            combine_hashes(mix64(tail_blocks), -byte_offsets), tail_offsets
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        words_and_gaps = to_string_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class PhraseHasher:
    """Polynomial rolling hash of any range of word hashes, in constant time and independent of position."""

    # Two independent odd bases, for 128-bit fingerprints.
    BASES = (0xD1342543DE82EF95, 0xF1357AEA2E62A9C5)

    def __init__(self, word_hashes: np.ndarray, base: int = BASES[0]) -> None:
        num_words = len(word_hashes)
        self._totals = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(num_words, base, np.uint64).cumprod(),
            out=self._totals[1:],
        )
        self._unshift = np.full(
            num_words + 1, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._totals[ends] - self._totals[starts]) * self._unshift[starts]
        )


def hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``shingle_size`` words, in order, and each text's offset into them.

    A text with fewer words produces a single shingle; a text without words produces none.
    """
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return PhraseHasher(words.hashes())(
        starts, starts + np.repeat(widths, counts)
    ), lengths_to_offsets(counts)
