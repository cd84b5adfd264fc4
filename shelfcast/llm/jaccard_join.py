"""Cluster near-duplicate texts with a self-join on the Jaccard similarity of their word shingles.

1. Exact duplicates are merged, and each distinct text is indexed in an LSH forest.
2. Each text is assigned a *home* group, keyed by the minimum member across its LSH nodes, so similar
   texts usually share a group. Groups are split into blocks of bounded size.
3. Groups with multiple blocks are pruned (see ``cores``). *Core* texts are close to the group's centre
   and are known to be linked. Outliers (*loners*) have too many unique shingles to match a text in any
   multi-block group. Both are moved to their own groups, separate from the remaining *fringe* texts.
4. Every other pair of blocks that shares a node forms a *tile*, whose exact similarities take one matrix
   product. A text pair occurs in at most one tile, which emits only a link count and a root per text.
5. The roots are merged into connected components.

Large near-duplicate clusters are therefore spread across many tasks without materialising their pairs
as rows. The cost is linear in group size for tight clusters and for texts that share only boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.components import find_connected_components
from shelfcast.llm.cores import cliques, loners, stars
from shelfcast.llm.frames import (
    MAX_ID,
    Columns,
    map_chunks,
    restore_input_rows,
    salt,
    sortable_id,
    with_group_aggregates,
)
from shelfcast.llm.lsh_forest import LshForest
from shelfcast.llm.shingle_sets import ShingleSets
from shelfcast.llm.words import Words, hash_shingles
from shelfcast.runtime import checkpoint_rows

SHINGLE_WORDS = 5

BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 400_000
"""Soft limits on the number of texts and shingles per block."""

# Large blocks reduce text replication. Medium-sized groups use smaller blocks to increase parallelism.
_FINE_BLOCK_TEXTS = 256
_MAX_FINE_BLOCKS = 12
_LABELS_SCHEMA = "id bigint, digest binary, salt int, size int, stems array<bigint>, branches array<bigint>"
_VERTEX_TYPE = "struct<id: bigint, digest: binary>"
# Text roles. The only text in a core may also be an outlier, in which case the higher value takes precedence.
_UNCROWDED, _FRINGE, _LONER, _CORE = range(4)


def similarity_classes(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows with similarity >= ``forest.threshold``.

    A class is a connected component of the similarity graph, identified by its minimum id. Words are
    split on ASCII whitespace and not normalised; a text shorter than a shingle counts as one shingle.

    A null, empty or blank text has no links and forms its own class. Duplicate rows are linked to each
    other. Ids need not be unique; a class whose ids are all null has a null ``class_id``.
    """
    classified_df = _assign_similarity_classes(
        docs, forest, shingle_words, id_col, text_col, cliques
    )
    min_id = coalesce("root.id", "id")
    return restore_input_rows(
        classified_df,
        class_id=when(min_id < MAX_ID, min_id),
        n_links=coalesce("n_links", lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each class defined by ``similarity_classes``.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    classified_df = _assign_similarity_classes(
        docs, forest, shingle_words, id_col, text_col, stars
    )
    representatives_df = classified_df.where(
        "root IS NULL OR (root.id = id AND root.digest = digest)"
    )
    return representatives_df.dropDuplicates(["digest", "salt", "id"]).select("row.*")


def _assign_similarity_classes(
    docs: DataFrame,
    forest: LshForest,
    shingle_words: int,
    id_col: str,
    text_col: str,
    find_cores: Callable[[DataFrame, float, int], DataFrame],
) -> DataFrame:
    """Return each input ``row`` with its class ``root`` and ``n_links``, both null for a text without words.

    All texts in a core are treated as linked, so ``n_links`` is exact when the cores are cliques.
    """
    keyed_df = docs.select(
        sortable_id(id_col).alias("id"),
        unhex(md5(coalesce(text_col, lit("")))).alias("digest"),
        salt(id_col).alias("salt"),
        col(text_col).alias("text"),
        struct("*").alias("row"),
    )
    labelled_df = map_chunks(
        keyed_df.drop("row"),
        ["text"],
        partial(_compute_lsh_labels, forest, shingle_words),
        _LABELS_SCHEMA,
    )
    deduplicated_df = (
        labelled_df.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            collect_set("salt").alias("salts"),
            *(first(column).alias(column) for column in ("size", "stems", "branches")),
        )
    )
    texts_df = checkpoint_rows(deduplicated_df.withColumn("member", xxhash64("digest")))

    links_df = _find_similarity_links(
        texts_df,
        keyed_df.select("id", "digest", "text"),
        forest,
        shingle_words,
        find_cores,
    )
    roots_df = find_connected_components(links_df.where("vertex != root"))

    partial_results_df = (
        texts_df.selectExpr(
            "digest", "struct(id, digest) AS root", "copies - 1 AS n_links", "salts"
        )
        .unionByName(
            links_df.select("vertex.digest", "n_links"), allowMissingColumns=True
        )
        .unionByName(roots_df.select("vertex.digest", "root"), allowMissingColumns=True)
    )
    classes_df = partial_results_df.groupBy("digest").agg(
        F.min("root").alias("root"),
        F.sum("n_links").alias("n_links"),
        explode(F.max("salts")).alias("salt"),
    )
    return keyed_df.join(classes_df, ["digest", "salt"], "left")


def _compute_lsh_labels(
    forest: LshForest, shingle_words: int, chunk: pa.RecordBatch
) -> Columns:
    hashes, offsets = hash_shingles(Words.of(chunk["text"]), shingle_words)
    return (
        chunk["id"],
        chunk["digest"],
        chunk["salt"],
        np.diff(offsets),
        *forest.labels(hashes, offsets),
    )


def _find_similarity_links(
    texts_df: DataFrame,
    contents_df: DataFrame,
    forest: LshForest,
    shingle_words: int,
    find_cores: Callable[[DataFrame, float, int], DataFrame],
) -> DataFrame:
    """Return a ``(vertex, root, n_links)`` row for each core or tile in which a text has links."""
    nodes_df = checkpoint_rows(forest.shared_nodes(texts_df))
    assignments_df = checkpoint_rows(
        _assign_home_groups(nodes_df).join(
            texts_df.drop("salts", "stems", "branches"), "member"
        )
    )
    with_text_df = _with_block_counts(assignments_df.drop("nodes")).join(
        contents_df, ["id", "digest"]
    )
    candidates = checkpoint_rows(with_text_df.dropDuplicates(["id", "digest"]))

    large_groups_df = candidates.where("blocks > 1")
    roles_df = large_groups_df.select("member", lit(_FRINGE).alias("role"))
    for role, find_members in ((_LONER, loners), (_CORE, find_cores)):
        roles_df = roles_df.union(
            checkpoint_rows(
                find_members(large_groups_df, forest.threshold, shingle_words)
            ).withColumn("role", lit(role))
        )
    reassigned_df = checkpoint_rows(
        _with_block_counts(_split_by_role(assignments_df, roles_df))
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, forest.threshold, shingle_words)

    tiles_df = _in_tiles(
        _with_candidate_groups(reassigned_df, nodes_df).join(
            candidates.select("member", "text"), "member"
        )
    )
    verified_df = tiles_df.groupBy("low", "high").applyInArrow(
        verify, f"vertex {_VERTEX_TYPE}, root {_VERTEX_TYPE}, n_links bigint"
    )
    return checkpoint_rows(verified_df).unionByName(
        checkpoint_rows(_build_core_links(reassigned_df.where(col("role") == _CORE)))
    )


def _assign_home_groups(nodes_df: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``nodes`` and its group key ``home``, the minimum member across those nodes."""
    node_minima_df = with_group_aggregates(
        nodes_df, "node", "members", home=F.min(array_min("members"))
    )
    exploded_df = node_minima_df.select(
        "node", "home", explode("members").alias("member")
    )
    return exploded_df.groupBy("member").agg(
        F.min("home").alias("home"), collect_set("node").alias("nodes")
    )


def _split_by_role(assignments_df: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Add each text's ``role`` and split every home group into one group per role."""
    with_role_df = assignments_df.join(
        roles_df.groupBy("member").agg(F.max("role").alias("role")), "member", "left"
    )
    return with_role_df.fillna({"role": _UNCROWDED}).withColumn(
        "home", xxhash64("home", "role")
    )


def _with_block_counts(assignments_df: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks in each text's home group."""
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_TEXTS))
    required_blocks = ceil(F.sum(least(block_fraction, lit(1)).cast("decimal(8,7)")))
    fine_blocks = least(ceil(count("*") / _FINE_BLOCK_TEXTS), lit(_MAX_FINE_BLOCKS))
    return with_group_aggregates(
        assignments_df,
        "home",
        "member",
        blocks=greatest(required_blocks, fine_blocks).cast("int"),
    )


def _with_candidate_groups(assignments_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add ``partners``: the home groups that share a node with each text, with their block counts and roles."""
    partner = struct("home", "blocks", "role").alias("partner")
    node_groups_df = assignments_df.select(
        explode("nodes").alias("node"), partner
    ).distinct()
    # Salt the join to avoid skew on large nodes, replicating each node's groups across its salt values.
    salted_nodes_df = nodes_df.withColumn("piece", salt("members"))
    replicated_groups_df = node_groups_df.join(
        salted_nodes_df.select("node", "piece").distinct(), "node"
    )
    partners_df = salted_nodes_df.join(replicated_groups_df, ["node", "piece"]).select(
        explode("members").alias("member"), "partner"
    )
    return assignments_df.join(
        partners_df.groupBy("member").agg(collect_set("partner").alias("partners")),
        "member",
    )


def _build_core_links(cores_df: DataFrame) -> DataFrame:
    """Link each text to every other text in its core, including their exact duplicates in ``n_links``."""
    vertices_df = cores_df.select(
        "home", struct("id", "digest").alias("vertex"), "copies"
    )
    totals_df = with_group_aggregates(
        vertices_df, "home", "vertex", root=F.min("vertex"), all_copies=F.sum("copies")
    )
    return totals_df.selectExpr("vertex", "root", "all_copies - copies AS n_links")


def _in_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each text once per block it must be compared with; block ids ``low`` and ``high`` form the tile key."""
    block_count_expr = "filter(partners, partner -> partner.home = home)[0].blocks"
    roles = col("role"), col("partner.role")
    is_known_match = (col("role") == _CORE) & (col("partner.home") == col("home"))
    is_known_non_match = lit(_LONER).isin(*roles) & ~lit(_UNCROWDED).isin(*roles)
    return (
        candidates.withColumn(
            "own", expr(f"xxhash64(home, int(pmod(member, {block_count_expr})))")
        )
        .withColumn("partner", explode("partners"))
        .where(~is_known_match & ~is_known_non_match)
        .withColumn("block", expr("explode(sequence(0, partner.blocks - 1))"))
        .withColumn("other", xxhash64("partner.home", "block"))
        .selectExpr(
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own",
            "id",
            "digest",
            "copies",
            "text",
        )
    )


def _verify_tile(tile: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    """Return each linked text's number of matching rows and the minimum vertex of its component within the tile."""
    tile = (
        tile.sort_by([("id", "ascending"), ("digest", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    block_ids = tile["own"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = ShingleSets.of(tile["text"], shingle_words).links(
        left, right, threshold
    )
    directions = [(left, right, adjacency), (right, left, adjacency.T)]

    n_links = np.zeros(len(block_ids), np.int64)
    for src, dst, links in directions:
        n_links[src] = links @ copies[dst]
    roots = np.arange(len(block_ids), dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for src, dst, links in directions:
            min_neighbour_roots = np.broadcast_to(roots[dst], links.shape).min(
                axis=1, where=links, initial=len(block_ids)
            )
            roots[src] = roots[np.minimum(roots[src], min_neighbour_roots)]
    vertices = tile.select(["id", "digest"]).to_struct_array()
    linked_indices = np.flatnonzero(n_links)
    return pa.table(
        {
            "vertex": vertices.take(linked_indices),
            "root": vertices.take(roots[linked_indices]),
            "n_links": n_links[linked_indices],
        }
    )
