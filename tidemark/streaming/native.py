"""Jobs built on Spark's native streaming aggregation, which uses partial aggregation and the state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least, require_delay
from tidemark.folder import Folder
from tidemark.functions.time import MAX_EVENT_SECONDS
from tidemark.operators.summaries import MEASURES, SENSOR_KEYS
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.sinks.tables import KeyedTable
from tidemark.streaming.job import StreamJob, WindowedJob, update_state_only


class UpsertStream(StreamJob):
    """Keeps a table in sync with a streaming aggregation over `keys` by upserting each batch's changed rows."""

    output_mode = "update"

    def __init__(self, folder: Folder, keys: Sequence[str]) -> None:
        super().__init__(folder, keys=list(keys))
        self.table = KeyedTable(folder / "rows", keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            update_state_only(batch)
        else:
            self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RelaxedTumblingStream(WindowedJob):
    """Aggregates tumbling windows using Spark's watermark, which advances only between micro-batches.

    That watermark is never ahead of the per-event watermark, so on-time readings are always included
    and late readings may be. In exchange, each batch needs only one shuffle and no sort.

    Spark's watermark starts at the epoch and would drop earlier windows. Event times are therefore
    offset from an origin before any possible reading, and scaled so that one second maps to one millisecond.
    """

    def __init__(
        self, folder: Folder, size: int = 10, delay: int = DEFAULT_DELAY
    ) -> None:
        super().__init__(folder, size=size, delay=delay)
        self.size = require_at_least("size", size, 1)
        self.delay = require_delay(delay)
        self._origin = -(MAX_EVENT_SECONDS // size + 2) * size

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withColumn("clock", F.timestamp_millis(F.col("t") - self._origin))
            .withWatermark("clock", f"{self.delay} milliseconds")
            .groupBy(*SENSOR_KEYS, F.window("clock", f"{self.size} milliseconds"))
            .agg(
                F.count("*").alias("n"),
                F.sum("val").alias("total"),
                F.max("val").alias("max_value"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.rows.has(batch_id):
            update_state_only(batch)
        else:
            self.output.append(self._in_seconds(batch), batch_id)

    def flush(self, batch_id: int) -> None:
        state = self.folder.spark.read.format("statestore").load(self.checkpoint.path)
        open_windows = state.select("key.*", "value.*").toDF(
            *SENSOR_KEYS, "window", *MEASURES
        )
        self.output.append(self._in_seconds(open_windows), batch_id)

    def _in_seconds(self, summaries: DataFrame) -> DataFrame:
        bounds = [
            f"unix_millis(window.{bound}) + {self._origin} AS window_{bound}"
            for bound in ("start", "end")
        ]
        return summaries.selectExpr(*SENSOR_KEYS, *bounds, *MEASURES)
