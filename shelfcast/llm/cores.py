"""Find the core and the singletons of large candidate groups without pairwise comparisons.

Candidate groups (``crowds``) are rows of ``(home, blocks, member, text)``, where ``home`` is the group
key and ``blocks`` is the number of bounded-size blocks it is split into. A centre is computed from one
block, then every text in the group is compared with it once, using exact similarity. A poor centre
only shrinks the core; it never causes false positives. Singletons became candidates through shared
boilerplate, but have too much unique content to match any other text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, pmod

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.shingle_sets import ShingleSets

# Prevents floating-point rounding from accepting a pair just below the threshold.
_MARGIN = 1e-9


def cliques(crowds: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the ``member`` ids of one clique per group, in which every pair has similarity >= ``threshold``.

    Jaccard distance obeys the triangle inequality, so texts within half the allowed distance of any one set qualify.
    """
    return _filter_near_centre(
        crowds, ShingleSets.majority, (1 + threshold) / 2 + _MARGIN, shingle_words
    )


def stars(crowds: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the ``member`` ids of texts with similarity >= ``threshold`` to their group's representative text.

    They share a connected component, though not every pair need match. A star has twice the radius of a clique.
    """
    return _filter_near_centre(crowds, _select_representative, threshold, shingle_words)


def loners(crowds: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the ``member`` ids of texts guaranteed to have similarity < ``threshold`` to all others in any group.

    The fraction of a text's shingles that occur elsewhere is an upper bound on its similarity. Document
    frequencies are pre-aggregated per block, so boilerplate is shuffled once per block, not once per text.
    """

    def count_doc_frequencies(block: pa.Table) -> pa.Table:
        sets = ShingleSets.of(block["text"].combine_chunks(), shingle_words)
        first_doc_indices = sets.holders[lengths_to_offsets(sets.n_holders)[:-1]]
        columns = [
            sets.elements.view(np.int64),
            sets.n_holders,
            block["member"].take(first_doc_indices),
            sets.sizes[first_doc_indices],
        ]
        return pa.table(columns, ["shingle", "holders", "member", "size"])

    block_frequencies = (
        _assign_blocks(crowds)
        .groupBy("home", "block")
        .applyInArrow(
            count_doc_frequencies,
            "shingle bigint, holders bigint, member bigint, size bigint",
        )
    )
    doc_frequencies = block_frequencies.groupBy("shingle").agg(
        F.sum("holders").alias("holders"),
        first("member").alias("member"),
        first("size").alias("size"),
    )
    unique_shingle_counts = (
        doc_frequencies.where("holders = 1").groupBy("member", "size").count()
    )
    return unique_shingle_counts.where(
        (col("size") - col("count")) / col("size") < threshold
    ).select("member")


def _assign_blocks(crowds: DataFrame) -> DataFrame:
    return crowds.select(
        "home",
        "blocks",
        pmod("member", "blocks").cast("int").alias("block"),
        "member",
        "text",
    )


def _select_representative(sets: ShingleSets) -> np.ndarray:
    return sets.elements_of(sets.similarities(sets.majority()).argmax())


def _filter_near_centre(
    crowds: DataFrame,
    select_centre: Callable[[ShingleSets], np.ndarray],
    min_similarity: float,
    shingle_words: int,
) -> DataFrame:
    def compute_centre(block: pa.Table) -> pa.Table:
        centre = select_centre(
            ShingleSets.of(
                block.sort_by("member")["text"].combine_chunks(), shingle_words
            )
        )
        centre_array = pa.array([centre.view(np.int64)], pa.list_(pa.int64()))
        return block.select(["home", "blocks"])[:1].append_column(
            "centre", centre_array
        )

    def filter_block(block: pa.Table, centre_table: pa.Table) -> pa.Table:
        # A group with a few very long texts may have empty blocks, including the one that supplies the centre.
        if not (len(block) and len(centre_table)):
            return pa.table({"member": pa.array([], pa.int64())})
        centre = centre_table["centre"][0].values.to_numpy().view(np.uint64)
        similarities = ShingleSets.of(
            block["text"].combine_chunks(), shingle_words
        ).similarities(centre)
        return block.select(["member"]).filter(similarities >= min_similarity)

    texts = _assign_blocks(crowds)
    centres = (
        texts.where("block = 0")
        .groupBy("home")
        .applyInArrow(compute_centre, "home bigint, blocks int, centre array<bigint>")
    )
    replicated_centres = centres.selectExpr(
        "home", "explode(sequence(0, blocks - 1)) AS block", "centre"
    )
    cogrouped = texts.groupBy("home", "block").cogroup(
        replicated_centres.groupBy("home", "block")
    )
    return cogrouped.applyInArrow(filter_block, "member bigint")
