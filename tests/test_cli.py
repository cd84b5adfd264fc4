"""Test the command-line interface end to end."""

import pytest

from shelfcast.cli import main, get_builtin_queries
from shelfcast.streaming.scoring import CsvFileScoring
from tests import made_up
from tests.checks import assert_rows_equal

TABLES = made_up.make_edge_case_tables()


@pytest.fixture
def csv_folders(spark, tmp_path):
    return [
        made_up.write_csv_files(tmp_path / name, TABLES[f"{name}_csv_lines"])
        for name in ("train", "score")
    ]


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_builtin_queries())
    assert (
        "ridge_fit" in get_builtin_queries()
        and "read_table" not in get_builtin_queries()
    )


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "csv_validated_load",
            odd_dir,
            "--folder",
            f"{tmp_path}/table",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count() == 4
        and (tmp_path / "table").is_dir()
    )
    with pytest.raises(SystemExit, match="takes no --folder"):
        main(["query", "preview", odd_dir, "--folder", f"{tmp_path}/table"])


def test_compare_prints_a_leaderboard(csv_folders, capsys):
    main(
        [
            "compare",
            csv_folders[0],
            "--models",
            "linear",
            "--predictors",
            "Item_MRP",
            "Outlet_Type",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("ols", "ridge", "lasso", "reg_param=13.0", "rank")
    )


def test_export_and_watch_predictions_match(spark, csv_folders, tmp_path):
    main(["export", *csv_folders, f"{tmp_path}/out"])
    main(["watch", *csv_folders, f"{tmp_path}/job"])
    exported = spark.read.csv(f"{tmp_path}/out", "prediction double").collect()
    assert exported
    assert_rows_equal(
        CsvFileScoring(spark, f"{tmp_path}/job").predictions().select("prediction"),
        exported,
    )


def test_train_then_score(spark, odd_dir, tmp_path):
    main(
        [
            "train",
            f"{odd_dir}/sales_history.parquet",
            f"{tmp_path}/model",
            "--model",
            "ridge",
        ]
    )
    main(
        [
            "score",
            f"{tmp_path}/model",
            f"{odd_dir}/score_requests.parquet",
            f"{tmp_path}/out",
            "--keep",
            "request_id",
        ]
    )
    scored = spark.read.parquet(f"{tmp_path}/out")
    assert scored.columns == ["request_id", "scorable", "prediction"]
    assert scored.count() == len(TABLES["score_requests"])
    with pytest.raises(SystemExit, match="will not be overwritten"):
        main(["train", f"{odd_dir}/sales_history.parquet", f"{tmp_path}/model"])
