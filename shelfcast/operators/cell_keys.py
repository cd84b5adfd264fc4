"""Bit-pack a cell's codes into a few 64-bit words, which are cheaper to shuffle, sort and store."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft, shiftright

from shelfcast.operators.features import FeatureLayout

_WORD_BITS = 63


@dataclass(frozen=True)
class KeyField:
    """A bit field that stores the code ``name`` in column ``word``, at bit offset ``shift`` with width ``bits``."""

    name: str
    word: str
    shift: int
    bits: int

    def column(self) -> Column:
        """Extract the code from the columns produced by ``pack_key_words``."""
        return (
            shiftright(self.word, self.shift)
            .bitwiseAND(2**self.bits - 1)
            .cast("int")
            .alias(self.name)
        )

    def values(self, words: Mapping[str, np.ndarray]) -> np.ndarray:
        """Extract the code from NumPy arrays of the words produced by ``pack_key_words``."""
        return (words[self.word] >> self.shift & 2**self.bits - 1).astype(np.int32)


def build_key_fields(layout: FeatureLayout) -> list[KeyField]:
    """Allocate a bit field for each of the ``codes`` in a binned layout."""
    fields, word_index, shift = [], 0, 0
    for column, name in zip(layout.spec.predictors, layout.codes):
        bits = (
            len(layout.levels[column])
            if column in layout.levels
            else len(layout.edges[column]) + 1
        ).bit_length()
        if shift + bits > _WORD_BITS:
            word_index, shift = word_index + 1, 0
        fields.append(KeyField(name, f"_cell_key_{word_index}", shift, bits))
        shift += bits
    return fields


def pack_key_words(fields: Sequence[KeyField]) -> dict[str, Column]:
    """Return the packed key expressions by column name. Rows must be scorable and have their ``codes`` columns."""
    return {
        word: reduce(
            operator.add,
            (
                shiftleft(col(field.name).cast("bigint"), field.shift)
                for field in word_fields
            ),
        )
        for word, word_fields in groupby(fields, lambda field: field.word)
    }
