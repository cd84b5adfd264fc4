"""Test that streaming jobs match the batch results regardless of arrival order and restarts."""

import random
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.plans import streams, streams_sql
from shelfcast.presets import RIDGE
from shelfcast.sources.models import load_model
from shelfcast.sources.retail import SALES
from shelfcast.sources.tables import stream_table
from shelfcast.streaming.copies import deduplicate_stream
from shelfcast.streaming.job import ROCKSDB_STATE_CONFIG
from shelfcast.streaming.refit import LinearRefit
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_matches_sql, assert_rows_equal, delete_last_commit


def with_predictions(data_dir, df):
    design = slow.DesignMatrix(slow.read_history(data_dir))
    scorable_df = design.scorable(df)
    return scorable_df.assign(
        prediction=slow.fit_linear(design.x, design.y)(design.encode(scorable_df))
    )


def answers(data_dir):
    requests = slow.read_requests(data_dir)
    predictions = (
        with_predictions(data_dir, requests).set_index("request_id").prediction
    )
    return [
        (request_id, predictions.get(request_id)) for request_id in requests.request_id
    ]


def latest_predictions(data_dir):
    scored_df = with_predictions(
        data_dir, slow.read_requests(data_dir).dropna(subset="item_id")
    )
    key_columns = ["item_id", "outlet_identifier"]
    latest_df = scored_df.sort_values(["requested_at", "request_id"]).drop_duplicates(
        key_columns, keep="last"
    )
    return latest_df[[*key_columns, "request_id", "prediction"]].itertuples(index=False)


def ridge_terms(data_dir):
    design = slow.DesignMatrix(slow.read_history(data_dir))
    model = slow.fit_linear(design.x, design.y)
    terms = zip([*design.names, "intercept"], [*model.coefficients, model.intercept])
    return [(*term, len(design.y)) for term in terms]


def weekly_scores(data_dir):
    scored_df = with_predictions(
        data_dir, slow.filter_valid_rows(slow.read_labeled_requests(data_dir))
    )
    return [
        (
            week.start_time.date(),
            len(group),
            np.sqrt(np.mean((group[slow.TARGET] - group.prediction) ** 2)),
            slow.r2(group[slow.TARGET], group.prediction),
        )
        for week, group in scored_df.groupby(
            scored_df.requested_at.dt.to_period("W-SUN")
        )
    ]


JOBS = [
    (streams.stream_score_requests, answers, ["score_requests"]),
    (streams.stream_latest_prediction, latest_predictions, ["score_requests"]),
    (streams.stream_ridge_refit, ridge_terms, ["sales_history"]),
    (streams.stream_live_r2, weekly_scores, ["score_requests", "reported_sales"]),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "expected", "streamed"), JOBS, ids=[job[0].__name__ for job in JOBS]
)


def run_incrementally(spark, job, streamed_tables, tmp_path):
    """Run a job after each of three randomly ordered input batches, replaying the second batch."""
    tables = made_up.make_edge_case_tables()
    input_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    made_up.write_tables(
        input_dir,
        {name: rows for name, rows in tables.items() if name not in streamed_tables},
    )
    for name in streamed_tables:
        random.Random(1).shuffle(tables[name])
    for batch_id in range(3):
        for name in streamed_tables:
            made_up.write_table(
                input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                tables[name][batch_id::3],
            )
        result = job(spark, str(input_dir), str(job_dir))
        if batch_id == 0:
            # Empty the processed input files to verify that they are never read again.
            for name in {"sales_history", *streamed_tables}:
                path = input_dir / f"{name}.parquet"
                made_up.write_table(
                    path / "0.parquet" if name in streamed_tables else path, name, []
                )
        if batch_id == 1:
            delete_last_commit(job_dir)
    return result


@parametrize_jobs
def test_final_result_matches_batch(spark, data_dir, job, expected, streamed):
    assert_rows_equal(job(spark, data_dir), expected(data_dir))


@parametrize_jobs
def test_result_is_unaffected_by_arrival_order_restarts_and_replays(
    spark, odd_dir, tmp_path, job, expected, streamed
):
    assert_rows_equal(
        run_incrementally(spark, job, streamed, tmp_path), expected(odd_dir)
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)


def test_unseen_levels_are_not_counted_twice(spark, odd_dir, tmp_path):
    counts = run_incrementally(
        spark, streams.stream_unseen_levels, ["score_requests"], tmp_path
    )
    assert_matches_sql(counts, streams_sql.UNSEEN_LEVELS_PER_DAY, odd_dir)


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    is_duplicate = "id % 3 = 0"
    df = spark.range(60_000, numPartitions=2).selectExpr(
        f"IF({is_duplicate}, 0, id) AS key", f"IF({is_duplicate}, NULL, 0.5D) AS x"
    )
    df.write.parquet(f"{tmp_path}/queue.parquet")
    writer = deduplicate_stream(
        stream_table(spark, tmp_path, "queue"), ["key"]
    ).writeStream.trigger(availableNow=True)
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), df.distinct().collect())
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_publishes_model_after_each_batch(spark, tmp_path):
    # Sort by outlet so that each batch introduces new category levels.
    history = sorted(
        made_up.make_edge_case_tables()["sales_history"],
        key=lambda row: str(row["outlet_identifier"]),
    )
    for batch_id, start in enumerate(range(0, len(history), 250)):
        path = tmp_path / "sales_history.parquet" / f"{batch_id}.parquet"
        made_up.write_table(path, "sales_history", history[start : start + 250])
    job = LinearRefit(spark, f"{tmp_path}/job", interval="1 second")
    query = job.start(
        stream_table(spark, tmp_path, "sales_history", files_per_batch=1), SALES, RIDGE
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    models = [load_model(spark, path) for path in job.model_paths()]
    assert len(models) == 3
    assert models[0].n_train < models[1].n_train < models[2].n_train
    assert models[0].layout.width < models[2].layout.width
    assert_rows_equal(models[2].coefficient_table(spark), ridge_terms(str(tmp_path)))


def test_week_is_removed_when_its_only_report_is_retracted(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    item_features = {"item_visibility": 0.1, "item_type": "tea", "item_mrp": 50.0}
    outlet_features = {
        "outlet_identifier": "hub",
        "outlet_location_type": "city",
        "outlet_type": "market",
    }
    request = {
        "request_id": 1,
        **item_features,
        **outlet_features,
        "requested_at": datetime(2025, 1, 8),
    }
    input_dir = made_up.write_tables(
        tmp_path,
        {"sales_history": tables["sales_history"], "score_requests": [request]},
    )
    week_counts = []
    for report_id, day, sales in [
        (1, 15, 600.0),
        (2, 20, None),
        (3, 18, 700.0),
        (4, 20, 800.0),
    ]:
        report = {
            "report_id": report_id,
            "request_id": 1,
            slow.TARGET: sales,
            "reported_at": datetime(2025, 1, day),
        }
        made_up.write_table(
            tmp_path / "reported_sales.parquet" / f"{report_id}.parquet",
            "reported_sales",
            [report],
        )
        week_counts.append(
            streams.stream_live_r2(spark, input_dir, f"{tmp_path}/job").count()
        )
    assert week_counts == [1, 0, 0, 1]


def test_late_report_writes_only_affected_match_and_bucket(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    reports = tables.pop("reported_sales")
    input_dir = made_up.write_tables(tmp_path, tables)
    request_id = int(
        with_predictions(input_dir, slow.read_requests(input_dir)).request_id[0]
    )
    late_report = {
        "report_id": -1,
        "request_id": request_id,
        slow.TARGET: 5.0,
        "reported_at": datetime(2030, 1, 1),
    }
    files_after_batch = []
    for batch_id, batch in enumerate([reports, [late_report]]):
        made_up.write_table(
            tmp_path / "reported_sales.parquet" / f"{batch_id}.parquet",
            "reported_sales",
            batch,
        )
        scores = streams.stream_live_r2(spark, input_dir, f"{tmp_path}/job")
        files_after_batch.append(set((tmp_path / "job").rglob("*.parquet")))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in files_after_batch[1] - files_after_batch[0]
        )
        == 2
    )
    assert_rows_equal(scores, weekly_scores(input_dir))
