"""Base classes for streaming jobs, each with one folder, one checkpoint and idempotent per-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.folder import Folder
from tidemark.sinks.results import ResultLog
from tidemark.sinks.tables import VersionedTable


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint, state and outputs in `folder`.

    A new instance on the same folder resumes from the checkpoint. Spark then retries the
    unfinished micro-batch with the same batch ID, so `process` must use that ID as the table
    version for all writes and read its state from the previous version.
    """

    output_mode = "append"

    def __init__(self, folder: Folder, **settings: object) -> None:
        """Initialize the job with the `settings` its state depends on. They must be unchanged on resume."""
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self.settings = {"job": type(self).__name__, **settings}

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def accept(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle a micro-batch as the `foreachBatch` callback."""
        self.process(batch_df, batch_id)

    def finish(self) -> None:
        """Handle the end of input, after all micro-batches have completed."""

    def require_same_settings(self) -> None:
        (self.folder / "settings").require_unchanged(**self.settings)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        self.require_same_settings()
        has_batch_output = any(
            batch_id >= 0
            for batch_id in VersionedTable(self.folder / "rows").versions()
        )
        if has_batch_output and not self.checkpoint.exists():
            # Batch IDs would restart at 0, and new batches would be skipped as already written.
            raise ValueError(
                f"cannot resume: {self.folder} holds results but no checkpoint"
            )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.accept)
        )
        writer = writer.option("checkpointLocation", self.checkpoint.path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input and stop, without finalizing the job."""
        self.start(stream, availableNow=True).awaitTermination()

    def run_to_end(self, stream: DataFrame, final: bool = True) -> DataFrame:
        """Process all available input and return the output so far. If `final`, treat this as the end of input."""
        self.catch_up(stream)
        if final:
            self.finish()
        return self.result()


class AppendJob(StreamJob):
    """A job that appends each result to its `output` exactly once."""

    partition_by: Sequence[str] = ()

    def __init__(self, folder: Folder, **settings: object) -> None:
        super().__init__(folder, **settings)
        self.output = ResultLog(folder, self.partition_by)

    def result(self) -> DataFrame:
        return self.output.read()


class WindowedJob(AppendJob):
    """A job that buffers results until the watermark passes them or the input ends."""

    def __init__(self, folder: Folder, **settings: object) -> None:
        super().__init__(folder, **settings)
        self._end_of_input = folder / "end-of-input"

    @abstractmethod
    def flush(self, batch_id: int) -> None:
        """Emit all buffered results as one extra batch after the last micro-batch."""

    def accept(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._end_of_input.exists():
            raise RuntimeError(
                f"input arrived after {self.folder} had released its open windows"
            )
        self.process(batch_df, batch_id)

    def finish(self) -> None:
        """Flush all open windows. The job rejects any further input."""
        self.flush(self._end_of_input.settle(self.output.rows.newest_version() + 1))


def update_state_only(batch_df: DataFrame) -> None:
    """Execute a retried batch whose output is already written. The state store commits only if the batch runs."""
    batch_df.write.format("noop").mode("append").save()
