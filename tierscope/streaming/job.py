"""Base class for streaming jobs, providing a checkpoint, a micro-batch writer and a persisted result.

Each job has a class, run continuously with ``start``, and a ``stream_...`` function for scheduled runs.
The function processes the files available in the data directory, or in a ``landing_dir`` separate
from its static tables, and returns the persisted result. Calling it again with the same ``output_dir``
resumes from the checkpoint; without an ``output_dir`` it starts from scratch in a new shared directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierscope.storage.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its result, state and checkpoint under one directory.

    On restart, Spark replays the incomplete batch with the same id and rows. Jobs write by batch id
    and read only earlier batches, so a replay idempotently overwrites any output of the first attempt.
    """

    output_mode = "append"

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.store))
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the persisted result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.rows()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the persisted result."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""
