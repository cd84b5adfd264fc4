"""Monitoring for signs that a deployed model needs retraining: unseen categorical levels and degraded accuracy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, trunc, when
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.statistics import (
    between_group_scatter,
    r_squared_from_sums,
    alias_expressions,
    scatter,
)
from shelfcast.operators.projection import select_prediction
from shelfcast.operators.training import Model
from shelfcast.operators.vocabulary import MAX_LOCAL_LEVELS, count_levels, stack_levels
from shelfcast.sources.upserts import UpsertTable
from shelfcast.spec import LABEL, PREDICTION
from shelfcast.streaming.copies import deduplicate_stream
from shelfcast.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob

BUCKETS_PER_WEEK = 256


class UnseenLevelCounts(StreamJob):
    """Counts distinct requests per day for each categorical level not present in the history."""

    default_settings = ROCKSDB_STATE_CONFIG

    def start(
        self, requests_df: DataFrame, history_df: DataFrame, columns: Sequence[str]
    ) -> StreamingQuery:
        """Start or resume monitoring the given columns. ``history_df`` is read only on the first start."""
        known_levels_df = self.spark.read.parquet(
            self._prepared("levels", count_levels(history_df, columns).write.parquet)
        )
        if known_levels_df.count() <= MAX_LOCAL_LEVELS:
            known_levels_df = broadcast(known_levels_df)
        table = self._table()
        dated_df = requests_df.withColumn(
            "request_day", col("requested_at").cast("date")
        )
        levels_df = stack_levels(dated_df, columns, ["request_id", "request_day"])
        unseen_df = levels_df.join(
            known_levels_df, ["column_name", "level"], "left_anti"
        )
        deduplicated_df = deduplicate_stream(unseen_df, ["request_id", "column_name"])
        counts_df = deduplicated_df.groupBy(*table.key).agg(
            count("*").alias("n_requests")
        )
        return self._start(
            counts_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        )

    def counts(self) -> DataFrame:
        """Return the current ``n_requests`` per ``request_day``, ``column_name`` and ``level``."""
        return self._table().read()

    def _table(self) -> UpsertTable:
        # Counts increase monotonically, so the count also serves as the version column.
        return UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            "request_day date, column_name string, level string, n_requests bigint",
            key=("request_day", "column_name", "level"),
            version=("n_requests",),
        )


class WeeklyAccuracy(StreamJob):
    """Matches requests to their reported sales and tracks RMSE and R-squared per request week.

    Both streams are unioned and aggregated by ``request_id``, keeping the prediction and the latest
    report as state. Unlike a stream-stream join, this stores a single state entry per request,
    accepts either side first, and lets a corrected report replace the earlier one.

    Each week's requests are hashed into buckets with mergeable statistics. A micro-batch recomputes
    only the affected buckets, so a late report recomputes one bucket instead of the whole week.
    """

    default_settings = ROCKSDB_STATE_CONFIG

    def start(
        self,
        requests_df: DataFrame,
        reports_df: DataFrame,
        train_fn: Callable[[], Model],
    ) -> StreamingQuery:
        """Start or resume processing both streams. ``train_fn`` is called only on the first start."""
        model = self._deployed_model(train_fn)
        dated_df = requests_df.withColumn(
            "week_start", trunc(col("requested_at").cast("date"), "week")
        )
        predictions_df = select_prediction(
            model.score(dated_df), ["request_id", "week_start"]
        )
        report = struct(
            "reported_at", "report_id", col(model.layout.spec.target).alias("sales")
        )
        actuals_df = reports_df.where("request_id IS NOT NULL").select(
            "request_id", report.alias("report")
        )
        matches_df = (
            predictions_df.unionByName(actuals_df, allowMissingColumns=True)
            .groupBy("request_id")
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("week_start", PREDICTION, "report")
                )
            )
            .where("week_start IS NOT NULL AND report IS NOT NULL")
            .withColumn(
                LABEL, when(is_finite(col("report.sales")), col("report.sales"))
            )
            .drop("report")
        )
        return self._start(
            matches_df.writeStream.outputMode("update").foreachBatch(self._rescore)
        )

    def scores(self) -> DataFrame:
        """Return ``week_start``, ``n_requests``, ``rmse`` and ``r2`` for each week with known sales."""
        sst = f"sum(spread) + {between_group_scatter('n', 'mean')}"
        metrics = alias_expressions(
            n_requests="sum(n)",
            rmse="sqrt(sum(sse) / sum(n))",
            r2=r_squared_from_sums("sum(sse)", sst, "min(low)", "max(high)"),
        )
        return self._buckets.read().where("n > 0").groupBy("week_start").agg(*metrics)

    def _rescore(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's new and updated matches, then recompute statistics for the affected buckets."""
        version = lit(batch_id).cast("bigint")
        bucket = expr(
            f"unix_date(week_start) * {BUCKETS_PER_WEEK}L + pmod(hash(request_id), {BUCKETS_PER_WEEK})"
        )
        upserted_df = self._matches.upsert(
            batch_df.withColumns({"bucket": bucket, "batch_id": version})
        )
        affected_buckets = ", ".join(
            str(row.bucket) for row in upserted_df.select("bucket").distinct().collect()
        )
        # If all sales in a bucket were retracted, a row with a count of 0 replaces its previous statistics.
        statistics = alias_expressions(
            n=f"count({LABEL})",
            sse=f"sum(power({LABEL} - {PREDICTION}, 2))",
            mean=f"avg({LABEL})",
            spread=scatter(LABEL),
            low=f"min({LABEL})",
            high=f"max({LABEL})",
        )
        matches_df = self._matches.read().where(
            f"bucket IN ({affected_buckets or 'NULL'})"
        )
        self._buckets.upsert(
            matches_df.groupBy("bucket", "week_start")
            .agg(*statistics)
            .withColumn("batch_id", version)
        )

    @cached_property
    def _matches(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/matches",
            "bucket bigint, request_id bigint, week_start date, prediction double, label double, batch_id bigint",
            key=("bucket", "request_id"),
            version=("batch_id",),
        )

    @cached_property
    def _buckets(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/buckets",
            "bucket bigint, week_start date, n bigint, sse double, mean double, spread double, "
            "low double, high double, batch_id bigint",
            key=("bucket",),
            version=("batch_id",),
        )
