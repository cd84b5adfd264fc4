"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.cells import build_training_cells
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.moments import compute_cell_statistics
from shelfcast.operators.splitting import is_held_out
from shelfcast.plans import diagnostics, encoding, ingest
from shelfcast.presets import Forest, Tree
from shelfcast.runtime import TooLargeError, collect_at_most, ensure_min_partitions
from shelfcast.sources.retail import SALES, read_training_history


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(formatted_plan):
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", formatted_plan)[1])
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (encoding.train_test_split, ["row_id"]),
        (encoding.string_index_apply, ["request_id", *SALES.categories]),
        (encoding.approx_bin_edges, SALES.numbers),
        (encoding.featurize_requests, ["request_id", *SALES.predictors]),
        (
            diagnostics.holdout_error_by_segment,
            ["row_id", SALES.target, *SALES.predictors],
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_dir, plan, query, columns):
    assert get_scanned_columns(plan(query(spark, odd_dir), "formatted")) == set(columns)


def test_training_uses_column_pruning_and_predicate_pushdown(spark, odd_dir, plan):
    plan_text = plan(
        compute_cell_statistics(read_training_history(spark, odd_dir), SALES),
        "formatted",
    )
    assert get_scanned_columns(plan_text) == {SALES.target, *SALES.predictors}
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(item_mrp", plan_text)
    assert "partial_count" in plan_text


@pytest.mark.parametrize(
    "query",
    [encoding.train_test_split, encoding.string_index_apply, encoding.one_hot_encode],
)
def test_splitting_and_encoding_avoid_shuffles_joins_and_python_udfs(
    spark, odd_dir, plan, query
):
    assert not re.search("Exchange|Join|Python", plan(query(spark, odd_dir)))


def test_each_csv_line_is_parsed_once(spark, odd_dir, plan):
    assert (
        plan(
            ingest.csv_scan(spark, odd_dir).where("item_mrp > 0 AND item_id > 0")
        ).count("from_csv")
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(diagnostics.largest_residuals(spark, odd_dir)),
    )
    assert "TakeOrderedAndProject" in plan(ingest.preview(spark, odd_dir))


def test_deciles_avoid_single_partition_shuffle(spark, odd_dir, plan):
    assert not re.search(
        "SinglePartition|Window", plan(diagnostics.calibration_deciles(spark, odd_dir))
    )


@pytest.mark.parametrize("query", [diagnostics.r2_score, encoding.category_nesting])
def test_uses_single_scan_and_no_joins(spark, odd_dir, plan, query):
    plan_text = plan(query(spark, odd_dir))
    assert plan_text.count("FileScan") == 1 and not re.search(
        "Join|Cartesian", plan_text
    )


@pytest.mark.parametrize("settings", [Tree(), Forest()], ids=["merged cells", "rows"])
def test_training_cells_are_read_from_checkpoint(spark, odd_dir, plan, settings):
    plan_text = plan(
        build_training_cells(
            read_training_history(spark, odd_dir), SALES, [settings]
        ).table
    )
    assert "ExistingRDD" in plan_text and not re.search("FileScan|InMemory", plan_text)


def test_multiple_seeds_do_not_add_shuffle_keys(spark, odd_dir, plan):
    holdout_conditions = [is_held_out(SALES, seed=seed) for seed in range(3)]
    plan_text = plan(
        compute_cell_statistics(
            read_training_history(spark, odd_dir), SALES, subsets=holdout_conditions
        )
    )
    (shuffle_keys,) = re.findall(r"hashpartitioning\((.*?)\)", plan_text)
    assert shuffle_keys.count("#") == len(SALES.categories)


def test_lookup_join_distributes_skewed_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    skewed_df = session.range(80_000, numPartitions=64).selectExpr(key_expr)
    lookup_df = session.range(40_000).selectExpr("id AS key", "id + 1 AS value")
    joined = (
        join_lookup(skewed_df, lookup_df, "key", "entry")
        .select("key", "entry.value", spark_partition_id())
        .collect()
    )
    assert len(joined) == 80_000
    assert all(
        value == (key + 1 if key is not None and 0 <= key < 40_000 else None)
        for key, value, _ in joined
    )
    assert all(
        len({partition_id for key, _, partition_id in joined if key == hot_key}) == 8
        for hot_key in (0, -1, None)
    )


def test_ensure_min_partitions_skips_unneeded_repartition(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_min_partitions(df) is df


def test_collect_at_most_returns_all_rows_or_raises(spark):
    assert len(collect_at_most(spark.range(5), 5, "ids")) == 5
    with pytest.raises(TooLargeError, match="more than 4 ids"):
        collect_at_most(spark.range(5), 4, "ids")
