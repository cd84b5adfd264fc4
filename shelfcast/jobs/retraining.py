"""Extend the training data with late-arriving labels: sales reported after their requests were scored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.projection import usable_rows
from shelfcast.sources.upserts import UpsertTable, get_latest_per_key
from shelfcast.spec import FeatureSpec

_REPORT_ORDER = ("reported_at", "report_id")


def label_requests(
    requests: DataFrame,
    reports: DataFrame,
    spec: FeatureSpec,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Inner join each request to the target value from its latest report, even if that value is null.

    Both sides are deduplicated to one row per request first, so duplicate rows and frequently
    restated requests cannot cause join skew or fan-out.
    """
    labels_df = reports.where("request_id IS NOT NULL").select(
        "request_id", *_REPORT_ORDER, spec.target
    )
    predictors_df = requests.select(
        "request_id", *passthrough_cols, *spec.predictors
    ).distinct()
    return get_latest_per_key(labels_df, ["request_id"], _REPORT_ORDER).join(
        predictors_df, "request_id"
    )


class LabeledRequests:
    """A persistent table of requests, each labeled from its latest report."""

    def __init__(self, spark: SparkSession, path: str, spec: FeatureSpec) -> None:
        self.spec = spec
        columns = [f"`{column}` double" for column in (spec.target, *spec.numbers)]
        columns += [f"`{column}` string" for column in spec.categories]
        schema = ", ".join(
            ["request_id bigint, reported_at timestamp_ntz, report_id bigint", *columns]
        )
        self.table = UpsertTable(
            spark, path, schema, key=("request_id",), version=_REPORT_ORDER
        )

    def merge(self, requests: DataFrame, reports: DataFrame) -> None:
        """Upsert the requests that have a matching report, ignoring unmatched reports.

        Merging is idempotent and order-independent. The latest report takes precedence even if
        its target is null, which retracts the label.
        """
        self.table.upsert(label_requests(requests, reports, self.spec))

    def training_rows(self, history_df: DataFrame) -> DataFrame:
        """Return the usable rows from the union of ``history_df`` and this table, without copying the history."""
        columns = [self.spec.target, *self.spec.predictors]
        return usable_rows(
            history_df.select(*columns).unionByName(self.table.read().select(*columns)),
            self.spec,
        )
