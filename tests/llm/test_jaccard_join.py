"""Tests for the Jaccard join: LSH forest recall, exact candidate verification and connected-component clustering."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, size

from shelfcast.llm import jaccard_join
from shelfcast.llm.arrays import mix64
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.cores import cliques, loners, stars
from shelfcast.llm.jaccard_join import drop_near_duplicates, similarity_classes
from shelfcast.llm.lsh_forest import LshForest
from shelfcast.runtime import create_local_dataframe, distribute_library
from tests.checks import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    split,
)


def brute_force(rows, threshold=0.8):
    """Return each document's cluster ID and neighbor count by comparing all pairs that share a shingle."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = split(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    inverted_index, neighbors = defaultdict(list), {}
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for a, shingles in shingle_sets.items():
        overlaps = Counter(
            b for shingle in shingles for b in inverted_index[shingle] if b != a
        )
        neighbors[a] = [
            b
            for b, overlap in overlaps.items()
            if overlap / (len(shingles) + len(shingle_sets[b]) - overlap) >= threshold
        ]
    cluster_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a skewed corpus in which a third of the documents are near-duplicates of one text.

    It also contains exact duplicates, a long chain of overlapping texts and shared boilerplate.
    """
    rng = random.Random(2)
    base = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 20,
        base.replace(" ", "\n"),
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 8)) for _ in range(100)]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(40))}" for _ in range(60)]
    chain_words = random_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 400, 10)]
    texts += [random_text(rng, rng.randrange(1, 99)) for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force(spark, corpus, threshold):
    actual_df = similarity_classes(make_documents(spark, corpus), LshForest(threshold))
    assert_rows_equal(actual_df.drop("text"), brute_force(corpus, threshold))


def test_groups_larger_than_block_or_arrow_batch_match_brute_force(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    try:
        docs_df = make_documents(spark, corpus)
        expected = brute_force(corpus)
        assert_rows_equal(similarity_classes(docs_df).drop("text"), expected)
        assert_rows_equal(
            drop_near_duplicates(docs_df).select("doc_id"),
            {(cluster_id,) for _, cluster_id, _ in expected},
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many rows each join replicates into tiles for pairwise comparison."""
    counts = []
    original_in_tiles = jaccard_join._in_tiles

    def spy_in_tiles(candidates_df):
        tiles_df = original_in_tiles(candidates_df)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_in_tiles", spy_in_tiles)
    return counts


def test_dense_cluster_skips_pairwise_comparison(spark, tile_rows):
    num_docs = 20_000
    template = random_text(random.Random(5), 60)
    docs_df = spark.range(num_docs).select(
        col("id").alias("doc_id"), concat(lit(f"{template} "), "id").alias("text")
    )
    assert similarity_classes(docs_df).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, num_docs - 1, num_docs)]
    assert drop_near_duplicates(docs_df).collect() == [(0, f"{template} 0")]
    assert tile_rows == [0, 0]


def test_texts_that_share_only_boilerplate_are_not_compared(spark, tile_rows):
    rng = random.Random(7)
    boilerplate = random_text(rng, 100)
    docs_df = make_documents(
        spark,
        [(doc_id, f"{boilerplate} {random_text(rng, 30)}") for doc_id in range(6000)],
    )
    # With a single tree, the boilerplate produces a single oversized bucket.
    actual_df = similarity_classes(docs_df, LshForest(recall=0.7, trees=1))
    assert actual_df.where("class_id = doc_id AND n_links = 0").count() == 6000
    assert tile_rows[0] < 300


def test_preserves_matches_within_and_outside_boilerplate_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 16)
    rng = random.Random(8)
    boilerplate = random_text(rng, 60)
    texts = [f"{boilerplate} {random_text(rng, 25)}" for _ in range(300)]
    rows = list(
        enumerate(texts + [f"{text} {random_text(rng, 12)}" for text in texts[:150]])
    )
    assert_rows_equal(
        similarity_classes(make_documents(spark, rows)).drop("text"), brute_force(rows)
    )


def test_isolated_documents_share_too_few_shingles_across_all_buckets(spark):
    distribute_library(spark)
    texts = [
        "a b c d",
        "a b c d e",
        "a b c d f g",
        "a b h i j",
        "h i j",
        "a a a a a a a a k",
        "l",
    ]
    rows = [(member % 2, 3, member, text) for member, text in enumerate(texts)]
    buckets_df = create_local_dataframe(
        spark, rows, "home bigint, blocks int, member bigint, text string"
    )
    assert_rows_equal(loners(buckets_df, 0.8, 1), [(2,), (5,), (6,)])


def test_clique_is_fully_connected_and_star_forms_one_cluster(spark):
    rng = random.Random(6)
    base = random_text(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(1, 12)) for _ in range(150)]
    unrelated_rows = [(2, 15, 150 + i, random_text(rng, 20)) for i in range(9)]
    sparse_bucket_rows = [(3, 9, 901, base), (3, 9, 902, base)]
    rows = (
        [(1, 4, *doc) for doc in enumerate(texts)] + unrelated_rows + sparse_bucket_rows
    )
    buckets_df = create_local_dataframe(
        spark, rows, "home bigint, blocks int, member bigint, text string"
    )
    clique, star = (
        {row.member for row in find_members(buckets_df, 0.8, 5).collect()}
        for find_members in (cliques, stars)
    )

    # In the other buckets, only document 150 is near a center: it is alone in the block that center is built from.
    assert clique - set(range(150)) == star - set(range(150)) == {150}
    clique, star = clique - {150}, star - {150}
    assert 10 < len(clique) < len(star) < 150
    assert {
        degree
        for *_, degree in brute_force((doc_id, texts[doc_id]) for doc_id in clique)
    } == {len(clique) - 1}
    assert {
        root for _, root, _ in brute_force((doc_id, texts[doc_id]) for doc_id in star)
    } == {min(star)}


def test_pairs_exactly_at_the_threshold_reach_the_target_recall(spark):
    forest = LshForest(recall=0.9, trees=8)
    num_pairs = 2000
    # Each pair of sets shares 80 of 100 elements, for a Jaccard similarity of 0.8.
    elements = (
        100 * np.arange(num_pairs)[:, None]
        + np.append(np.arange(90), np.arange(10, 100))
    ).ravel()
    stems, branches = forest.labels(
        mix64(elements.astype(np.uint64) + 1), 90 * np.arange(2 * num_pairs + 1)
    )
    labels_df = spark.createDataFrame(
        pa.table(
            {"member": np.arange(2 * num_pairs), "stems": stems, "branches": branches}
        )
    )

    def measure_recall(lsh_forest):
        nodes_df = lsh_forest.shared_nodes(labels_df).select("members").distinct()
        return nodes_df.where(size("members") == 2).count() / num_pairs

    assert forest.recall_at(forest.depth) >= 0.9 > forest.recall_at(forest.depth + 1)
    fixed_depth_forest = LshForest(recall=0.9, trees=8, small_node=0)
    assert measure_recall(fixed_depth_forest) == pytest.approx(
        forest.recall_at(forest.depth), abs=0.02
    )
    assert measure_recall(forest) > 0.975


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rng = random.Random(3)
    a, b, c, d = (random_text(rng, 100) for _ in range(4))
    rows = [
        (5, a),
        (5, a),
        (6, f"{a} more"),
        (None, a),
        (8, b),
        (8, c),
        (None, d),
        (None, d),
        (1, None),
        (2, ""),
    ]
    docs_df = make_documents(spark, rows)
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(5, a), (8, b), (8, c), (None, d), (1, None), (2, "")],
    )
    actual = Counter(
        (row.class_id, row.n_links) for row in similarity_classes(docs_df).collect()
    )
    assert actual == {(5, 3): 4, (8, 0): 2, (None, 1): 2, (1, 0): 1, (2, 0): 1}


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    expected = [(vertex, 0) for vertex in range(1, 200)] + [
        (vertex, 500) for vertex in (*range(501, 600), 999)
    ]
    assert_rows_equal(
        find_connected_components(
            create_local_dataframe(spark, edges * 2, "vertex bigint, root bigint")
        ),
        expected,
    )


def test_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="enough trees"):
        LshForest(threshold=0.1, trees=4)
