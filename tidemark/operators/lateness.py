"""Late data handling for readings that arrive after the watermark has closed their fixed window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_delay
from tidemark.operators.scan import TIME_BITS, running
from tidemark.operators.skew import lookup_join
from tidemark.operators.summaries import (
    WINDOW_BOUNDS,
    MEASURES,
    SENSOR_KEYS,
    to_partial_aggregates,
)
from tidemark.operators.watermarks import first_arrivals
from tidemark.operators.windows import FixedWindows


def is_closed() -> Column:
    """Return a predicate that is true when a row's `window_end` is at or before its `watermark`."""
    return F.expr("coalesce(window_end <= watermark, false)")


def find_window_closers(
    readings: DataFrame, windows: FixedWindows, delay: int, details: Sequence[str] = ()
) -> DataFrame:
    """For each `window_end` in the data, find the first reading that advances the watermark to or past it.

    The result has `closer_seq`, `closer_t` and a `closer_` column for each column in `details`.
    These are null for windows that stay open until the end of the input.
    """
    require_delay(delay)
    # Put readings and window deadlines on one timeline, then scan it in descending time order.
    fields = ["seq", "t", *details]
    timeline = windows.assign(first_arrivals(readings, details)).selectExpr(
        f"stack(2, -t, NULL, struct({', '.join(fields)}), -(window_end + {delay}), window_end, NULL)"
        " AS (position, window_end, closer)"
    )
    return (
        running(
            timeline,
            [],
            ["position", "window_end"],
            {"closer": F.min},
            position_bits=TIME_BITS,
        )
        .filter("window_end IS NOT NULL")
        .selectExpr(
            "window_end", *[f"closer.{name} AS closer_{name}" for name in fields]
        )
        .distinct()
    )


def mark_late(
    readings: DataFrame, windows: FixedWindows, delay: int, details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per reading and window, with the window's `closer_` columns and a `late` flag.

    A reading is late if and only if it arrived after the reading that closed its window. Each window
    has one closing reading regardless of the number of keys and rows, so the readings need no sort.
    """
    closing_readings = find_window_closers(readings, windows, delay, details)
    joined = lookup_join(windows.assign(readings), closing_readings, ["window_end"])
    return joined.withColumn("late", F.expr("coalesce(seq > closer_seq, false)"))


def summarize_on_time(
    flagged_readings: DataFrame,
    windows: FixedWindows,
    keys: Sequence[str] = SENSOR_KEYS,
    event_times: bool = False,
) -> DataFrame:
    """Aggregate the on-time rows from `mark_late` into window summaries."""
    return windows.summarize(
        to_partial_aggregates(flagged_readings.filter("NOT late")), keys, event_times
    )


def late_side_output(
    flagged_readings: DataFrame,
    windows: FixedWindows,
    keys: Sequence[str] = SENSOR_KEYS,
    event_times: bool = False,
) -> DataFrame:
    """Return on-time summaries with `route` 'window', and the late rows from `mark_late` with `route` 'late'.

    Each late reading forms its own group in the same aggregation, so the input is scanned only once.
    """
    reading_cols = ["seq", "t", "val"]
    with_late_keys = flagged_readings.withColumns(
        {f"late_{name}": F.when(F.col("late"), F.col(name)) for name in reading_cols}
    )
    aggregated = windows.summarize(
        to_partial_aggregates(with_late_keys),
        [*keys, *[f"late_{name}" for name in reading_cols]],
        event_times,
    )
    summary_cols = [*WINDOW_BOUNDS, *MEASURES, *["event_times"] * event_times]
    return aggregated.select(
        F.expr("if(late_seq IS NULL, 'window', 'late') AS route"),
        *keys,
        *[
            F.when(F.isnull("late_seq"), F.col(name)).alias(name)
            for name in summary_cols
        ],
        *[F.col(f"late_{name}").alias(name) for name in reading_cols],
    )
