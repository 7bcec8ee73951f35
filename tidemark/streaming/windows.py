"""Windowed aggregations with a per-event watermark, for readings that arrive in `seq` order.

Results match a replay of the stored feed regardless of micro-batch boundaries.
Window state is retained only while the window is open.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least, require_delay
from tidemark.folder import Folder
from tidemark.functions.render import format_late_reading, format_window
from tidemark.operators.lateness import is_closed
from tidemark.operators.scan import TIME_BITS, running
from tidemark.operators.session_replay import SessionReplay
from tidemark.operators.sessions import DEFAULT_GAP
from tidemark.operators.skew import hot_keys
from tidemark.operators.summaries import (
    SENSOR_KEYS,
    to_partial_aggregates,
    list_event_times,
)
from tidemark.operators.unions import union_all, union_tagged
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.operators.windows import FixedWindows, tumbling
from tidemark.session import cached, materialize, run_concurrently
from tidemark.sinks.results import ResultLog
from tidemark.sinks.tables import AppendTable, SnapshotTable
from tidemark.streaming.job import WindowedJob
from tidemark.streaming.progress import BACKFILL, FeedProgress, is_closed_by
from tidemark.streaming.totals import KeyedTotals

_NO_WATERMARK, _END_OF_TIME = -(2**62), 2**62


class PerEventWindowJob(WindowedJob):
    """Base class for jobs that buffer open windows and emit them once a batch's watermark closes them."""

    def __init__(
        self, folder: Folder, delay: int, event_times: bool, **window_params: int
    ) -> None:
        super().__init__(folder, delay=delay, event_times=event_times, **window_params)
        self.delay = require_delay(delay)
        self.event_times = event_times
        self.progress = FeedProgress(folder / "progress")


class WindowStream(PerEventWindowJob):
    """Aggregates tumbling or sliding windows per sensor. Readings are excluded from already closed windows.

    Each batch is watermarked and stored once. It is read again only when some of its windows
    close, and expires once all of them have closed. Data for open windows is never rewritten.
    """

    def __init__(
        self,
        folder: Folder,
        windows: FixedWindows,
        delay: int = DEFAULT_DELAY,
        event_times: bool = True,
    ) -> None:
        super().__init__(
            folder, delay, event_times, size=windows.size, slide=windows.slide
        )
        self.windows = windows
        # End times of the first and last windows that a reading contributes to, if any.
        first = f"greatest(t, watermark) + 1 + pmod({windows.size} - greatest(t, watermark) - 1, {windows.slide})"
        last = f"t - pmod(t, {windows.slide}) + {windows.size}"
        aggs = {
            "min": f"min(if({first} <= {last}, {first}, NULL))",
            "max": f"max(if({first} <= {last}, {last}, NULL))",
        }
        self.backlog = AppendTable(folder / "open", **aggs)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as readings:
            watermarked, watermark = self.watermarked(readings, batch_id)
            stored_readings = self.backlog.append(watermarked, batch_id)
        late_readings = (
            self.windows.assign(stored_readings)
            .filter(is_closed())
            .select(*batch.columns)
        )
        writes = [
            partial(
                self._release_up_to,
                _NO_WATERMARK if watermark is None else watermark,
                batch_id,
            ),
            partial(self.divert, late_readings, batch_id),
        ]
        run_concurrently(batch.sparkSession, writes)

    def flush(self, batch_id: int) -> None:
        self._release_up_to(_END_OF_TIME, batch_id)

    def _release_up_to(
        self, watermark: int, batch_id: int, current_batch: DataFrame | None = None
    ) -> None:
        """Emit the windows newly closed by `watermark` and expire backlog versions that are no longer needed.

        If given, `current_batch` is the full watermarked batch, and is read instead of its backlog version.
        """
        emitted_up_to = self.released_before(batch_id)
        emitted_up_to = _NO_WATERMARK if emitted_up_to is None else emitted_up_to
        end_ranges = {
            version: self.backlog.summary(version)
            for version in self.backlog.versions()
        }
        pending = [
            version
            for version, end in end_ranges.items()
            if end["max"] is not None and end["max"] > emitted_up_to
        ]
        versions_to_read = [
            version for version in pending if end_ranges[version]["min"] <= watermark
        ]
        if current_batch is None:
            readings = self.backlog.read(versions_to_read or [max(end_ranges)])
        else:
            prior_versions = [
                version for version in versions_to_read if version < batch_id
            ]
            readings = (
                union_all([current_batch, self.backlog.read(prior_versions)])
                if prior_versions
                else current_batch
            )
        windowed = self.windows.assign(
            readings.filter(
                F.col("t").between(emitted_up_to - self.windows.size, watermark)
            )
        )
        newly_closed = windowed.filter(
            ~is_closed()
            & (F.col("window_end") > emitted_up_to)
            & is_closed_by(watermark)
        )
        self.release(to_partial_aggregates(newly_closed), batch_id)
        self.backlog.expire(before=max(end_ranges), keep=pending)

    def released_before(self, batch_id: int) -> int | None:
        """Return the watermark up to which previous batches have emitted windows."""
        return self.progress.before(batch_id).watermark(self.delay)

    def watermarked(
        self, readings: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int | None]:
        """Return the readings with a `watermark` column, and the watermark up to which windows can be emitted."""
        return self.progress.watermarked(readings, batch_id, self.delay)

    def divert(self, late_readings: DataFrame, batch_id: int) -> None:
        """Handle readings that arrived after their window closed. They are dropped by default."""

    def release(self, partial_aggs: DataFrame, batch_id: int) -> None:
        """Aggregate and emit the closed windows."""
        summaries = self.windows.summarize(partial_aggs, SENSOR_KEYS, self.event_times)
        self.output.append(summaries, batch_id, format_window(self.event_times))


class LateDataStream(WindowStream):
    """Aggregates on-time readings in tumbling windows and writes late readings to the `late` side output."""

    def __init__(
        self, folder: Folder, size: int = 10, delay: int = 0, event_times: bool = True
    ) -> None:
        super().__init__(folder, tumbling(size), delay, event_times)
        self.side_output = ResultLog(folder / "late")

    def divert(self, late_readings: DataFrame, batch_id: int) -> None:
        self.side_output.append(late_readings, batch_id, format_late_reading())

    def result(self) -> DataFrame:
        """Return the union of both outputs, with `route` set to 'window' or 'late'."""
        late_readings = self.side_output.read().select(*SENSOR_KEYS, "t", "val")
        return union_tagged(
            {"window": self.output.read(), "late": late_readings}, "route"
        )


class UnionWindowStream(WindowStream):
    """Aggregates windows across feeds, each identified by the `feed` column and with its own `seq` and watermark.

    Lateness is determined by the watermark of the reading's feed. A window is emitted once every feed has closed it.
    Windows closed by a batch are aggregated directly from it, and only readings in open windows are buffered.
    """

    def __init__(
        self,
        folder: Folder,
        feeds: Sequence[str],
        windows: FixedWindows,
        delay: int = DEFAULT_DELAY,
    ) -> None:
        super().__init__(folder, windows, delay, event_times=False)
        self.settings["feeds"] = sorted(feeds)
        self.feeds = {feed: FeedProgress(self.progress.folder / feed) for feed in feeds}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as readings:
            watermarked, watermark = self.watermarked(readings, batch_id)
            # The slowest feed's readings cannot be late for an open window, so they are buffered without a watermark.
            is_slowest = F.col("feed").isin(
                [
                    feed
                    for feed, wm in self._reached(batch_id + 1).items()
                    if wm == watermark
                ]
            )
            combined = union_all(
                [watermarked.filter(~is_slowest), readings.filter(is_slowest)]
            )
            watermark = _NO_WATERMARK if watermark is None else watermark
            first_open_start = (
                (watermark - self.windows.size) // self.windows.slide + 1
            ) * self.windows.slide
            self.backlog.append(
                combined.filter(F.col("t") >= first_open_start), batch_id
            )
            self._release_up_to(watermark, batch_id, watermarked)

    def watermarked(
        self, readings: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int | None]:
        watermarked_by_feed = {}
        for feed, progress in self.feeds.items():
            feed_readings = readings.filter(F.col("feed") == feed).drop("feed")
            watermarked_by_feed[feed], _ = progress.watermarked(
                feed_readings, batch_id, self.delay, reused=True
            )
        return union_tagged(watermarked_by_feed, "feed"), self.released_before(
            batch_id + 1
        )

    def released_before(self, batch_id: int) -> int | None:
        watermarks = self._reached(batch_id).values()
        return None if None in watermarks else min(watermarks)

    def _reached(self, batch_id: int) -> dict[str, int | None]:
        """Return each feed's watermark before the given batch."""
        return {
            feed: progress.before(batch_id).watermark(self.delay)
            for feed, progress in self.feeds.items()
        }

    def release(self, partial_aggs: DataFrame, batch_id: int) -> None:
        self.output.append(self.windows.summarize(partial_aggs), batch_id)


class WindowAverageStream(WindowStream):
    """Emits each closed tumbling window's sum, along with the sensor's running average of those sums."""

    def __init__(
        self, folder: Folder, size: int = 10, delay: int = DEFAULT_DELAY
    ) -> None:
        super().__init__(folder, tumbling(size), delay, event_times=False)
        self.state = KeyedTotals(folder, SENSOR_KEYS, ["n_windows", "running_total"])

    def release(self, partial_aggs: DataFrame, batch_id: int) -> None:
        aggs = dict.fromkeys(self.state.sums, F.sum)
        window_sums = materialize(
            self.windows.summarize(partial_aggs).select(
                *SENSOR_KEYS, "window_start", "total"
            )
        )
        increments = window_sums.selectExpr(
            "*", "1L AS n_windows", "total AS running_total"
        )
        seeds = self.state.add(
            increments.groupBy(*SENSOR_KEYS).sum(*aggs).toDF(*SENSOR_KEYS, *aggs),
            batch_id,
        )
        skew_split = hot_keys(increments, SENSOR_KEYS, "window_start")
        totals = running(
            increments,
            SENSOR_KEYS,
            ["window_start"],
            aggs,
            seeds=seeds,
            split=skew_split,
            position_bits=TIME_BITS,
        )
        self.output.append(
            totals.selectExpr("*", "running_total / n_windows AS average"), batch_id
        )


class SessionStream(PerEventWindowJob):
    """Aggregates session windows per sensor. An out-of-order reading can join a session that is still open."""

    def __init__(
        self,
        folder: Folder,
        gap: int = DEFAULT_GAP,
        delay: int = DEFAULT_DELAY,
        event_times: bool = True,
    ) -> None:
        super().__init__(folder, delay, event_times, gap=gap)
        self.gap = require_at_least("gap", gap, 1)
        self.open_windows = SnapshotTable(folder / "open")

    def backfill(self, history: DataFrame) -> None:
        """Process historical readings as one batch before the stream starts. Sessions count them in `n_history`."""
        self.require_same_settings()
        if self.checkpoint.exists():
            raise ValueError(
                f"cannot backfill: the stream in {self.folder} has started"
            )
        watermarked, watermark = self.progress.watermarked(
            history, BACKFILL, self.delay
        )
        sessions = SessionReplay(
            watermarked, self.gap, SENSOR_KEYS, self.event_times
        ).sessions()
        self._store(sessions.withColumn("n_history", F.col("n")), watermark, BACKFILL)

    def is_backfilled(self) -> bool:
        return self.output.lines.has(BACKFILL) and bool(self.open_windows.versions())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        has_state = batch_id > 0 or self.open_windows.has(BACKFILL)
        open_sessions = self.open_windows.read(batch_id - 1) if has_state else None
        with cached(batch) as readings:
            watermarked, watermark = self.progress.watermarked(
                readings, batch_id, self.delay
            )
            replay = SessionReplay(
                watermarked, self.gap, SENSOR_KEYS, self.event_times, open_sessions
            )
        self._store(replay.sessions(), watermark, batch_id)

    def _store(self, sessions: DataFrame, watermark: int | None, batch_id: int) -> None:
        sessions = materialize(sessions)
        writes = [
            partial(self.release, sessions.filter(is_closed_by(watermark)), batch_id),
            partial(
                self.open_windows.replace,
                sessions.filter(~is_closed_by(watermark)),
                batch_id,
            ),
        ]
        run_concurrently(sessions.sparkSession, writes)

    def flush(self, batch_id: int) -> None:
        self.release(self.open_windows.read(batch_id - 1), batch_id)

    def release(self, closed_sessions: DataFrame, batch_id: int) -> None:
        summaries = (
            list_event_times(closed_sessions) if self.event_times else closed_sessions
        )
        self.output.append(summaries, batch_id, format_window(self.event_times))
