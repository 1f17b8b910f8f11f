"""Run streaming queries that merge into a stored table or append to a Parquet sink."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtide.session import staging_scope
from airtide.sources import files
from airtide.sources.table import Table

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


class StateStoreMetrics(NamedTuple):
    """State store metrics for one run.

    ``dropped_rows`` counts rows dropped by the watermark, and ``held_rows`` counts rows still in
    state at the end. Both are zero for a run without batches.
    """

    dropped_rows: int
    held_rows: int


class Job(ABC):
    """One or more streaming queries that resume from their checkpoints."""

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Return the configured stream writers, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def run(self, interval: str | None = None) -> StateStoreMetrics:
        """Process all available data and stop, or keep triggering a batch every ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        monitors = []
        try:
            for writer in self.writers():
                monitors.append(_QueryMonitor(writer.trigger(**trigger).start()))
            while not all([monitor.wait() for monitor in monitors]):
                pass
        finally:
            for monitor in monitors:
                monitor.query.stop()
        return StateStoreMetrics(
            sum(m.dropped for m in monitors), sum(m.held for m in monitors)
        )

    def catch_up(self) -> DataFrame:
        """Process all available data with :meth:`run` and return the :meth:`result`."""
        self.run()
        return self.result()


@dataclass(frozen=True)
class StreamJob(Job):
    """A job that updates ``output`` by calling ``merge_batch`` on each micro-batch of ``source``.

    It resumes from the checkpoint of the last job that used the same ``folder``.
    """

    source: DataFrame
    merge_batch: Callable[[DataFrame], None]
    output: Table
    folder: str

    def writers(self) -> list[DataStreamWriter]:
        def process_batch(batch: DataFrame, _: int) -> None:
            with staging_scope():
                self.merge_batch(batch)

        return [
            _checkpointed_writer(self.source, self.folder).foreachBatch(process_batch)
        ]

    def result(self) -> DataFrame:
        return self.output.read()


@dataclass(frozen=True)
class ParquetSinkJob(Job):
    """A job that appends a stream's rows to the Parquet folder ``<folder>/rows`` exactly once.

    Spark readers see only committed batches.
    """

    source: DataFrame
    folder: str

    def writers(self) -> list[DataStreamWriter]:
        writer = _checkpointed_writer(self.source, self.folder).format("parquet")
        return [writer.option("path", f"{self.folder}/rows")]

    def result(self) -> DataFrame:
        reader = self.source.sparkSession.read.schema(self.source.schema)
        return reader.parquet(f"{self.folder}/rows")

    def state(self, **options: str | int) -> DataFrame | None:
        """Return an operator's state as of the last committed batch, or None if there is none.

        Spark's state data source reads the checkpoint by partition without affecting the query.
        """
        spark = self.source.sparkSession
        checkpoint = f"{self.folder}/checkpoint"
        if not files.find_last_glob_match(spark, f"{checkpoint}/commits/[0-9]*"):
            return None
        # Tasks need the state store coordinator, which starts with the StreamingQueryManager.
        spark._jsparkSession.streams()
        return spark.read.format("statestore").load(checkpoint, **options)


@dataclass
class _QueryMonitor:
    """Tracks a running query's progress and logs a warning whenever the watermark drops rows."""

    query: StreamingQuery
    last_batch: int = -1
    dropped: int = 0
    held: int = 0

    def wait(self) -> bool:
        """Return whether the query terminates within the report interval, raising if it failed."""
        terminated = self.query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in self.query.recentProgress:
            if progress.batchId > self.last_batch and "addBatch" in progress.durationMs:
                dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if dropped:
                    log.warning(
                        "batch %d dropped %d rows as too late",
                        progress.batchId,
                        dropped,
                    )
                self.last_batch, self.dropped = progress.batchId, self.dropped + dropped
                self.held = sum(op.numRowsTotal for op in progress.stateOperators)
        return terminated


def _checkpointed_writer(source: DataFrame, folder: str) -> DataStreamWriter:
    return source.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
