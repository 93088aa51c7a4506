"""Input sources, checkpointing and lifecycle management for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heftcast.sources.tables import read_table_stream
from heftcast.sources.workspace import Output, Workspace

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        trigger_seconds: Processing-time trigger interval. If set, the job runs continuously;
            otherwise it processes all available data and stops.
        files_per_batch: Maximum input files per micro-batch. Bounds the batch size on a backlog.
    """

    trigger_seconds: int | None = None
    files_per_batch: int = 1_000


class StreamJob:
    """Registers a job's streaming queries and runs them concurrently with separate checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: Output,
        settings: StreamSettings,
    ) -> None:
        self.workspace = Workspace.open(spark, output)
        self._data_dir = data_dir
        self._settings = settings
        self._writers: list[DataStreamWriter] = []

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream using its declared schema."""
        files_per_batch = self._settings.files_per_batch
        return read_table_stream(
            self.workspace.spark, self._data_dir, table, files_per_batch
        )

    def add(self, name: str, writer: DataStreamWriter) -> None:
        """Register a writer for `run` to start, checkpointed in the directory of table `name`."""
        writer = writer.option(
            "checkpointLocation", f"{self.workspace.folder(name)}/_checkpoint"
        )
        trigger_seconds = self._settings.trigger_seconds
        if trigger_seconds is None:
            self._writers.append(writer.trigger(availableNow=True))
        else:
            self._writers.append(
                writer.trigger(processingTime=f"{trigger_seconds} seconds")
            )

    def for_each_batch(self, name: str, df: DataFrame, handler: BatchHandler) -> None:
        """Register `handler` as a `foreachBatch` sink. A batch may be replayed after a failure."""
        self.add(name, df.writeStream.foreachBatch(handler))

    def run(self) -> None:
        """Start all queries and await termination. If one fails, stop the others and raise."""
        queries = []
        try:
            queries.extend(writer.start() for writer in self._writers)
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
                self.workspace.register_growing_tables()
        finally:
            for query in queries:
                query.stop()
