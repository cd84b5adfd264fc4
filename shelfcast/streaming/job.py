"""Base class for streaming jobs, which keep everything needed to resume in one directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfcast.operators.training import Model
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.parts import PartFolder

# Per-request state outgrows the heap, so store it in RocksDB on the executors' disks.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """A streaming query with its checkpoint, model and outputs under one shared ``folder``.

    Starting a job with a previously used directory resumes it. With a trigger ``interval`` such as
    ``"1 minute"``, it runs until stopped; otherwise it processes all available input and terminates.
    """

    default_settings: dict[str, str] = {}
    """Default Spark configuration for this query. Values already set by the user take precedence."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _deployed_model(self, train_fn: Callable[[], Model]) -> Model:
        """Load the saved model. ``train_fn`` runs only on the first start, so restarts cannot change predictions."""
        return load_model(
            self.spark,
            self._prepared(
                "model", lambda path: save_model(self.spark, train_fn(), path)
            ),
        )

    def _prepared(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return the path of an artifact that is written before the first start and reused afterwards."""
        return PartFolder(self.spark, f"{self.folder}/prepared").write_once(
            name, write_fn
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        conf = self.spark.conf
        unset_keys = [
            key for key in self.default_settings if conf.get(key, None) is None
        ]
        try:
            # A query copies the session configuration on start, so it is safe to restore immediately afterwards.
            for key in unset_keys:
                conf.set(key, self.default_settings[key])
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
