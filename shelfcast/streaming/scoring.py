"""Streaming jobs that score requests and CSV files with a model that is trained once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.csv_models import (
    SCORED_RECORDS_SCHEMA,
    score_lines,
    get_rejected_records,
)
from shelfcast.operators.projection import select_prediction
from shelfcast.operators.training import Model
from shelfcast.sources.csv_input import CsvLayout, CsvSource
from shelfcast.sources.upserts import UpsertTable
from shelfcast.spec import PREDICTION
from shelfcast.streaming.copies import deduplicate_stream
from shelfcast.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob


class CsvFileScoring(StreamJob):
    """Scores each unlabeled CSV file in the input directory exactly once.

    Predictions and quarantined records are partitions of one sink, so each batch commits them atomically.
    """

    def start(
        self, source: CsvSource, layout: CsvLayout, train_fn: Callable[[], Model]
    ) -> StreamingQuery:
        """Start or resume the query. ``train_fn`` is called only on the first run."""
        scored_df = score_lines(
            source.lines(layout, streaming=True), layout, self._deployed_model(train_fn)
        )
        writer = scored_df.writeStream.format("parquet").partitionBy("outcome")
        return self._start(writer.option("path", f"{self.folder}/scored"))

    def predictions(self) -> DataFrame:
        """Return ``file_name``, ``record_key`` and ``prediction`` for every record scored so far."""
        return select_prediction(self._scored(), ["file_name", "record_key"])

    def quarantine(self) -> DataFrame:
        """Return ``file_name``, ``line`` and ``reason`` for every record that could not be scored."""
        return get_rejected_records(self._scored())

    def _scored(self) -> DataFrame:
        return self.spark.read.schema(SCORED_RECORDS_SCHEMA).parquet(
            f"{self.folder}/scored"
        )


class RequestScoring(StreamJob):
    """Appends one prediction per ``request_id`` to a table, dropping duplicates however late they arrive."""

    default_settings = ROCKSDB_STATE_CONFIG

    def start(
        self, requests_df: DataFrame, train_fn: Callable[[], Model]
    ) -> StreamingQuery:
        """Start or resume the query. ``train_fn`` is called only on the first run."""
        # Score before deduplicating so that only IDs and predictions are shuffled.
        scored_df = (
            self._deployed_model(train_fn)
            .score(requests_df)
            .select("request_id", PREDICTION)
        )
        deduplicated_df = deduplicate_stream(scored_df, ["request_id"])
        return self._start(
            deduplicated_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/answers"
            )
        )

    def answers(self) -> DataFrame:
        """Return ``request_id`` and ``prediction``; the prediction is null if the request cannot be scored."""
        return self.spark.read.schema("request_id bigint, prediction double").parquet(
            f"{self.folder}/answers"
        )


class LatestPredictions(StreamJob):
    """Upserts the prediction for the latest scorable request per item and outlet into a table."""

    def start(
        self, requests_df: DataFrame, train_fn: Callable[[], Model]
    ) -> StreamingQuery:
        """Start or resume the query. ``train_fn`` is called only on the first run."""
        table = self._table()
        scored_df = self._deployed_model(train_fn).score(
            requests_df.where("item_id IS NOT NULL")
        )
        updates_df = select_prediction(scored_df, [*table.key, *table.version])
        return self._start(
            updates_df.writeStream.foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        )

    def predictions(self) -> DataFrame:
        """Return the latest ``request_id`` and ``prediction`` per ``item_id`` and ``outlet_identifier``."""
        return self._table().read().drop("requested_at")

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/latest",
            "item_id bigint, outlet_identifier string, requested_at timestamp_ntz, "
            "request_id bigint, prediction double",
            key=("item_id", "outlet_identifier"),
            version=("requested_at", "request_id"),
        )
