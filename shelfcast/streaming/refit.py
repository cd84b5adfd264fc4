"""Incrementally refit a linear model and its vocabularies from a stream of labeled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.linear import LinearModel
from shelfcast.operators.moments import MomentTable, compute_cell_statistics
from shelfcast.operators.projection import usable_rows
from shelfcast.presets import Linear
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.parts import PartFolder
from shelfcast.spec import FeatureSpec
from shelfcast.streaming.job import StreamJob


class LinearRefit(StreamJob):
    """Publishes a model after each micro-batch, equivalent to a batch fit on all rows seen so far.

    The streaming state holds sufficient statistics for each combination of categorical levels, so
    earlier rows are never reread. State is keyed by level value rather than feature index, so new
    levels can appear and the vocabulary order can change at any time.
    """

    def start(
        self, labeled_df: DataFrame, spec: FeatureSpec, settings: Linear
    ) -> StreamingQuery:
        """Start or resume training on a stream of raw labeled rows, skipping invalid rows."""

        def publish_model(cell_stats_df: DataFrame, batch_id: int) -> None:
            model = LinearModel.from_moments(
                MomentTable(cell_stats_df, spec).moments(), settings
            )
            self._models().write_once(
                f"batch-{batch_id:012d}",
                lambda path: save_model(self.spark, model, path),
            )

        cell_stats_df = compute_cell_statistics(usable_rows(labeled_df, spec), spec)
        return self._start(
            cell_stats_df.writeStream.outputMode("complete").foreachBatch(publish_model)
        )

    def model_paths(self) -> list[str]:
        """Return the paths of the published models, oldest first."""
        return list(self._models().finished().values())

    def latest_model(self) -> LinearModel:
        """Load the most recently published model, or raise ``LookupError`` if there is none."""
        if not (paths := self.model_paths()):
            raise LookupError(f"no model has been published in {self.folder} yet")
        return load_model(self.spark, paths[-1])

    def _models(self) -> PartFolder:
        return PartFolder(self.spark, f"{self.folder}/models")
