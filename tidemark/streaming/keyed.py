"""Stateful keyed streaming jobs that emit one result per record. State never expires."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.functions.render import format_running_average, format_word_count
from tidemark.operators.keyed import ACCOUNT, COUNT_AND_SUM, keyed_sum, running_average
from tidemark.operators.words import count_updates, count_words
from tidemark.session import cached, materialize
from tidemark.streaming.job import AppendJob
from tidemark.streaming.progress import FeedProgress
from tidemark.streaming.totals import KeyedTotals


class WordCountStream(AppendJob):
    """Emits a running count for each occurrence of a word. Lines may arrive in any order."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.state = KeyedTotals(folder, ["word"], ["n"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_counts = self.state.add(count_words(batch), batch_id)
        counts = self.state.increments.read(batch_id).selectExpr(
            "word", "n", "0L AS before"
        )
        if previous_counts is not None:
            combined = counts.union(previous_counts.selectExpr("*", "n AS before"))
            counts = combined.groupBy("word").sum("n", "before").toDF(*counts.columns)
        updates = count_updates(counts, "before").select(
            "word", "n", format_word_count().alias("result_line")
        )
        self.output.append(updates, batch_id, F.col("result_line"))


class RunningAverageStream(AppendJob):
    """Emits an account's running count, sum and average after each record.

    Records must arrive in `seq` order, apart from redeliveries.

    Args:
        initial_state: The initial `n` and `total` for each account.
        redelivery: Whether the source may redeliver records. First deliveries are ordered, so a record
            was already processed exactly when its `seq` is at or below the highest one seen.
            Deduplication therefore needs no stored set of IDs.
    """

    def __init__(
        self,
        folder: Folder,
        initial_state: DataFrame | None = None,
        redelivery: bool = False,
    ) -> None:
        super().__init__(folder)
        self.state = KeyedTotals(folder, ACCOUNT, COUNT_AND_SUM)
        self.initial_state = initial_state
        self.redelivery = redelivery
        self.progress = FeedProgress(folder / "progress")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with (
            nullcontext(self._first_deliveries(batch, batch_id))
            if self.redelivery
            else cached(batch)
        ) as pairs:
            self.progress.advance(pairs, batch_id)
            if batch_id == 0 and self.initial_state is not None:
                previous_totals = materialize(self.initial_state)
                self.state.add(keyed_sum(pairs).unionByName(previous_totals), batch_id)
            else:
                previous_totals = self.state.add(keyed_sum(pairs), batch_id)
            averages = running_average(pairs, state=previous_totals).withColumn(
                "result_line", format_running_average()
            )
            self.output.append(averages, batch_id, F.col("result_line"))

    def _first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        last_seq = self.progress.before(batch_id).seq
        return materialize(
            (
                batch if last_seq is None else batch.filter(F.col("seq") > last_seq)
            ).distinct()
        )
