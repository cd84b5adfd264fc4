"""Test that stored parts, upsert tables and models survive crashes, retries and restarts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array, col, explode, lit

from shelfcast.jobs.deployment import export_pipeline, score_with_stored_model
from shelfcast.jobs.forest_sweep import resumable_forest_sweep
from shelfcast.jobs.promotion import ModelRegistry, promote_if_better
from shelfcast.jobs.retraining import LabeledRequests
from shelfcast.operators.cells import Cells
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import fit_model
from shelfcast.presets import LASSO, RIDGE, SCORING_FOREST, Boosted, Forest, Tree
from shelfcast.runtime import create_local_dataframe, new_work_folder, get_shared_dir
from shelfcast.sources import files
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.parts import PartFolder
from shelfcast.sources.retail import REPORTS, REQUESTS, SALES, read_training_history
from shelfcast.sources.tables import read_table
from shelfcast.sources.upserts import UpsertTable
from shelfcast.spec import FeatureSpec
from tests.checks import assert_rows_equal


def test_part_is_committed_only_after_successful_write(spark, tmp_path):
    parts = PartFolder(spark, str(tmp_path))

    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError):
        parts.write_once("v1.5", write_then_fail)
    assert parts.finished() == {}
    path = parts.write_once("v1.5", spark.range(2).write.parquet)
    assert parts.write_once("v1.5", write_then_fail) == path
    assert parts.finished() == {"v1.5": path} and spark.read.parquet(path).count() == 2


def test_upsert_keeps_highest_version_across_snapshots(spark, tmp_path):
    schema = "key string, version int, value string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ("key",), ("version",), max_changes=2
    )
    assert table.read().collect() == []
    batches = [
        [("a", 2, "new"), ("a", 1, "old"), (None, 1, "no key")],
        [("a", 1, "late"), ("b", 1, "first")],
        [],
        [("b", 2, None)],
        [("b", 1, "first"), ("c", 1, "last")],
    ]
    for batch in batches:
        table.upsert(create_local_dataframe(spark, batch, schema))
        assert_rows_equal(table.read().where("key = 'a'"), [("a", 2, "new")])
        assert not any(
            path in file
            for path in table.superseded_paths()
            for file in table.read().inputFiles()
        )
    assert_rows_equal(
        table.read(),
        [("a", 2, "new"), (None, 1, "no key"), ("b", 2, None), ("c", 1, "last")],
    )
    written_dirs = {
        str(path)
        for kind in ("changes", "merged")
        for path in tmp_path.glob(f"*/{kind}")
    }
    live_dirs = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert set(table.superseded_paths()) == written_dirs - live_dirs and len(
        live_dirs
    ) < len(batches) < len(written_dirs)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, version int",
        ("id",),
        ("version",),
        max_changes=2,
    )
    base_files = set(
        table.upsert(
            spark.range(200_000).selectExpr("xxhash64(id) AS id", "0 AS version")
        ).inputFiles()
    )
    for version in range(1, 7):
        table.upsert(
            spark.range(1).selectExpr("xxhash64(id) AS id", f"{version} AS version")
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(base_files) + 4
    )
    assert_rows_equal(table.read().groupBy("version").count(), [(0, 199_999), (6, 1)])


def test_filesystem_calls_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    calls, original_open = [], files._open
    monkeypatch.setattr(
        files, "_open", lambda *args: calls.append(args) or original_open(*args)
    )

    def count_calls_per_batch(n_parts):
        table_dir = tmp_path / str(n_parts)
        (table_dir / "_finished").mkdir(parents=True)
        (table_dir / "earlier").mkdir()
        (table_dir / "earlier" / "live.json").write_text("{}")
        for part_number in range(1, n_parts + 1):
            (table_dir / "_finished" / f"{part_number:012d}").write_text("earlier")
        table = UpsertTable(
            spark, str(table_dir), "id bigint, version int", ("id",), ("version",)
        )
        for _ in range(2):
            calls.clear()
            table.upsert(spark.range(1).selectExpr("id", "1 AS version"))
        PartFolder(spark, str(table_dir)).write_once("named", lambda path: None)
        assert (table_dir / "_finished" / f"{n_parts + 2:012d}").exists()
        return len(calls)

    assert count_calls_per_batch(20) == count_calls_per_batch(2000)


def test_report_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    requests = read_table(spark, odd_dir, REQUESTS)
    reports = read_table(spark, odd_dir, REPORTS)
    single_batch, incremental = (
        LabeledRequests(spark, f"{tmp_path}/{name}", SALES) for name in "ab"
    )
    single_batch.merge(requests, reports)
    for bucket in (2, 0, 1, 2):
        incremental.merge(requests, reports.where(col("report_id") % 3 == bucket))
    assert_rows_equal(
        incremental.table.read(), single_batch.table.read().collect(), tolerance=0
    )


@pytest.mark.parametrize(
    "make_settings",
    [
        lambda: LASSO,
        Tree,
        lambda: SCORING_FOREST,
        lambda: Boosted(num_trees=2),
        GeneralizedLinearRegression,
    ],
    ids=["linear", "tree", "forest", "boosted", "any regressor"],
)
def test_model_round_trip_preserves_predictions(
    spark, odd_dir, tmp_path, make_settings
):
    model = fit_model(read_training_history(spark, odd_dir), SALES, make_settings())
    requests = read_table(spark, odd_dir, REQUESTS)
    save_model(spark, model, f"{tmp_path}/model")
    actual = score_with_stored_model(requests, f"{tmp_path}/model", ["request_id"])
    assert_rows_equal(
        actual.drop("scorable"),
        model.score(requests).select("request_id", "prediction").collect(),
        0,
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, f"{tmp_path}/model")


@pytest.mark.parametrize("settings", [LASSO, SCORING_FOREST], ids=["linear", "forest"])
def test_exported_pipeline_matches_model_including_at_bin_edges(
    spark, odd_dir, tmp_path, settings
):
    model = fit_model(read_training_history(spark, odd_dir), SALES, settings)
    export_pipeline(spark, model, f"{tmp_path}/model")
    prices = array("item_mrp", *map(lit, model.layout.edges.get("item_mrp", ())))
    requests = read_table(spark, odd_dir, REQUESTS).withColumn(
        "item_mrp", explode(prices)
    )
    columns = ["request_id", "item_mrp", "prediction"]
    expected = (
        model.score(requests).select(*columns).dropna(subset="prediction").collect()
    )
    assert_rows_equal(
        PipelineModel.load(f"{tmp_path}/model").transform(requests).select(*columns),
        expected,
        1e-12,
    )
    assert not any(
        b"shelfcast" in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_promotes_candidate_only_if_better_and_fully_saved(
    spark, tmp_path, monkeypatch
):
    spec = FeatureSpec("y", ("x",))

    def make_sales(offset):
        df = spark.range(100).selectExpr(
            "timestamp_seconds(id * 86400) AS at", "id % 7 AS x", f"x + {offset} AS y"
        )
        return usable_rows(df, spec)

    def run_promotion(offset):
        return promote_if_better(
            ModelRegistry(spark, str(tmp_path)),
            make_sales(0),
            make_sales(offset),
            spec,
            RIDGE,
            "at",
        )

    registry = ModelRegistry(spark, str(tmp_path))
    rejected_result = run_promotion("IF(id < 71, 50, 0)")
    initial_version = registry.active()
    assert not rejected_result.promoted and rejected_result.deployed.n_test == 29
    assert list(registry.versions().values()) == [
        rejected_result.deployed,
        rejected_result.candidate,
    ]
    assert initial_version == min(registry.versions())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        run_promotion(50)
    assert registry.active() == initial_version
    assert (
        run_promotion(50).promoted
        and load_model(spark, registry.active()).n_train == 171
    )
    assert not run_promotion(50).promoted and len(registry.versions()) == 4


def test_scoring_validates_input_schema(spark, odd_dir, tmp_path):
    save_model(
        spark,
        fit_model(read_training_history(spark, odd_dir), SALES, RIDGE),
        f"{tmp_path}/model",
    )
    requests = (
        read_table(spark, odd_dir, REQUESTS)
        .drop("outlet_type")
        .withColumn("item_mrp", lit("12"))
    )
    with pytest.raises(
        ValueError, match="item_mrp is string, not a number; outlet_type is missing"
    ):
        score_with_stored_model(requests, f"{tmp_path}/model", ["request_id"])


def test_resumed_sweep_skips_completed_fits(spark, odd_dir, tmp_path, monkeypatch):
    df = read_training_history(spark, odd_dir)
    forests = [Forest(2), Forest(3), Forest(4)]
    expected = resumable_forest_sweep(
        df, SALES, is_held_out(SALES), forests, f"{tmp_path}/unbroken"
    ).collect()
    original_fit = Cells.fit
    fitted_sizes = []
    failing_sizes = {3}

    def spy_fit(cells, forest):
        if forest.num_trees in failing_sizes:
            raise OSError("stopped")
        fitted_sizes.append(forest.num_trees)
        return original_fit(cells, forest)

    monkeypatch.setattr(Cells, "fit", spy_fit)
    with pytest.raises(OSError):
        resumable_forest_sweep(
            df, SALES, is_held_out(SALES), forests, f"{tmp_path}/stopped"
        )
    failing_sizes.clear()
    resumed_df = resumable_forest_sweep(
        df.limit(0), SALES, is_held_out(SALES), forests, f"{tmp_path}/stopped"
    )
    assert sorted(fitted_sizes) == [2, 3, 4]
    assert_rows_equal(resumed_df, expected, tolerance=1e-12)


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_folder_uses_configured_checkpoint_dir():
    assert new_work_folder(
        make_stub_session("yarn", "hdfs:///scratch/"), "load"
    ).startswith("hdfs:///scratch/shelfcast/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, None))
