"""Tracks each feed's maximum sequence number and event time across micro-batches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.operators.watermarks import (
    ArrivalStats,
    with_arrival_watermark,
    measure_arrivals,
)

# Batch ID reserved for historical data processed before the stream starts.
BACKFILL = -1


class FeedPosition(NamedTuple):
    """The maximum `seq` and event time seen in a feed. Each is None until its first value arrives."""

    seq: int | None = None
    t: int | None = None

    def watermark(self, delay: int) -> int | None:
        return None if self.t is None else self.t - delay


class FeedProgress:
    """Persists a feed's position after each micro-batch so that a retried batch starts from the same position."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def before(self, batch_id: int) -> FeedPosition:
        if batch_id == BACKFILL or (
            batch_id == 0 and not (self.folder / str(BACKFILL)).exists()
        ):
            return FeedPosition()
        return FeedPosition(**(self.folder / str(batch_id - 1)).settled())

    def advance(
        self, batch: DataFrame, batch_id: int, stats: ArrivalStats | None = None
    ) -> FeedPosition:
        """Save and return the position after `batch`. Raise ValueError if batches arrive out of `seq` order.

        Passing precomputed `stats` avoids scanning the batch.
        """
        previous = self.before(batch_id)
        if stats is None:
            first_seq, last_seq, max_event_time = batch.selectExpr(
                "min(seq)", "max(seq)", "max(t)" if "t" in batch.columns else "NULL"
            ).first()
        else:
            first_seq = stats.first_seq
            last_seq = stats.last_seq
            max_event_time = stats.high_t
        if (
            first_seq is not None
            and previous.seq is not None
            and first_seq <= previous.seq
        ):
            raise ValueError(
                f"micro-batches must arrive in seq order, but {first_seq} came after {previous.seq}"
            )
        position = FeedPosition(
            _max_or_none(previous.seq, last_seq),
            _max_or_none(previous.t, max_event_time),
        )
        return FeedPosition(**(self.folder / str(batch_id)).settle(position._asdict()))

    def watermarked(
        self, readings: DataFrame, batch_id: int, delay: int, reused: bool = False
    ) -> tuple[DataFrame, int | None]:
        """Advance the position. Return the readings with a `watermark` column, and the watermark after the batch.

        `reused` is passed through to `with_arrival_watermark`.
        """
        stats = measure_arrivals(readings)
        position = self.advance(readings, batch_id, stats)
        previous_watermark = self.before(batch_id).watermark(delay)
        return with_arrival_watermark(
            readings, delay, previous_watermark, stats, reused
        ), position.watermark(delay)


def is_closed_by(watermark: int | None) -> Column:
    """Return a predicate that is true where `window_end` is at or below the watermark."""
    return F.lit(False) if watermark is None else F.col("window_end") <= watermark


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
