"""Running totals per key across micro-batches. Update cost scales with batch size rather than history size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.sinks.tables import SnapshotTable
from tidemark.streaming.job import update_state_only


class KeyedTotals:
    """Maintains per-key sums in Spark's state store, for jobs that compute increments within a micro-batch.

    Each batch's increments are written to files and consumed by a separate streaming aggregation.
    It runs in update mode, so it reads and writes only the keys in the batch. Increments are
    pre-aggregated, so a hot key contributes just one row.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], sum_cols: Sequence[str]
    ) -> None:
        self.keys, self.sums = list(keys), list(sum_cols)
        self.increments = SnapshotTable(folder / "state")
        self._earlier = SnapshotTable(folder / "state-answers")
        self._checkpoint = folder / "state-store"

    def add(self, increments: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply a batch's increments idempotently. Return the previous totals for its keys, or None for batch 0."""
        self.increments.replace(
            increments.select(*self.keys, *self.sums, F.lit(batch_id).alias("batch")),
            batch_id,
        )
        if batch_id == 0:
            return None
        batch_increments = self.increments.read(batch_id)

        def write_previous_totals(totals: DataFrame, _: int) -> None:
            if self._earlier.has(batch_id):
                update_state_only(totals)
            else:
                negated = batch_increments.selectExpr(
                    *self.keys, *[f"-{name} AS {name}" for name in self.sums]
                )
                updated_totals = totals.filter(F.col("batch") == batch_id).drop("batch")
                self._earlier.replace(
                    self._summed(updated_totals.unionByName(negated)), batch_id
                )

        path_glob = f"{self.increments.folder}/{self.increments.prefix}*"
        stream = self._checkpoint.spark.readStream.schema(
            batch_increments.schema
        ).parquet(path_glob)
        writer = self._summed(
            stream, F.max("batch").alias("batch")
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(write_previous_totals).option(
            "checkpointLocation", self._checkpoint.path
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return self._earlier.read(batch_id)

    def read(self) -> DataFrame:
        """Return the current totals for all keys."""
        if not self._checkpoint.exists():
            return self._summed(self.increments.read(0))
        state = self._checkpoint.spark.read.format("statestore").load(
            self._checkpoint.path
        )
        value_schema = (
            f"STRUCT<{', '.join(f'{name}: BIGINT' for name in self.sums)}, batch: INT>"
        )
        return (
            state.withColumn("value", F.col("value").cast(value_schema))
            .select("key.*", "value.*")
            .drop("batch")
        )

    def _summed(self, df: DataFrame, *extra_aggs) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.sums], *extra_aggs
        )
