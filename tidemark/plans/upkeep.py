"""Incremental maintenance of window and session tables, with cost proportional to the affected days."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_SECONDS, epoch_day
from tidemark.operators.scan import Aggregates
from tidemark.operators.sessions import extend_sessions, session_window
from tidemark.operators.windows import FixedWindows, summarize_windows
from tidemark.session import materialize, materialize_and_measure
from tidemark.sinks.daily import (
    DAY_COLUMN,
    DailyTable,
    collect_distinct_days,
    day_partition_filter,
)


def merge_sessions(table: DailyTable, readings: DataFrame, gap: int) -> None:
    """Merge readings into the stored sessions in a single commit.

    Sessions are partitioned by start day, and those longer than a day go to the null partition, so
    each reading can only affect a few partitions. Only sessions within `gap` of the readings'
    per-day time ranges are merged again, and only the changed partitions are rewritten.
    """
    partition_day = F.when(
        F.expr(f"window_end - window_start <= {DAY_SECONDS}"), epoch_day("window_start")
    )
    if not table.n_changes():
        table.replace_days(
            session_window(readings, gap).withColumn(DAY_COLUMN, partition_day)
        )
        return
    daily_spans = (
        readings.groupBy(epoch_day("t")).agg(F.min("t"), F.max("t") + gap).collect()
    )
    candidate_days = {
        day
        for reading_day, _, end in daily_spans
        for day in range(reading_day - 1, end // DAY_SECONDS + 1)
    }
    candidates = table.read().filter(day_partition_filter({None, *candidate_days}))
    bounds = F.from_json(
        F.lit(str([[start, end] for _, start, end in daily_spans])),
        "ARRAY<ARRAY<BIGINT>>",
    )
    overlaps = F.exists(
        bounds,
        lambda span: (span[0] <= F.col("window_end"))
        & (F.col("window_start") <= span[1]),
    )
    merged = materialize(
        extend_sessions(
            candidates.filter(overlaps).drop(DAY_COLUMN), readings, gap
        ).withColumn(DAY_COLUMN, partition_day)
    )
    changed_days = collect_distinct_days(
        merged.unionByName(candidates.filter(overlaps))
    )
    table.replace_days(
        merged.unionByName(
            candidates.filter(day_partition_filter(changed_days) & ~overlaps)
        ),
        changed_days,
    )


def merge_windows(
    table: DailyTable, partials: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> None:
    """Merge one partial aggregate per window into the table in a single commit, rewriting only the affected days."""
    partials = partials.select(
        *keys, *aggregates, epoch_day("window_start").alias(DAY_COLUMN)
    )
    if table.n_changes():
        partials, metrics = materialize_and_measure(
            partials, days=f"collect_set({DAY_COLUMN})"
        )
        combined = partials.unionByName(
            table.read().filter(day_partition_filter(metrics["days"]))
        )
        partials = combined.groupBy(*keys, DAY_COLUMN).agg(
            *[merge(name).alias(name) for name, merge in aggregates.items()]
        )
    table.replace_days(partials)


def windows_of_days(
    by_day: DataFrame, windows: FixedWindows, days: Collection[int] | None
) -> DataFrame:
    """Compute the complete windows that start on `days` (all days if None) from readings partitioned by `day`."""
    if days is not None:
        lookahead_days = (
            windows.size
            - (windows.slide if DAY_SECONDS % windows.slide == 0 else 1)
            - 1
        ) // DAY_SECONDS + 1
        by_day = by_day.filter(
            _stored_day_filter(
                {day + offset for day in days for offset in range(lookahead_days + 1)}
            )
        )
    return _filter_by_start_day(summarize_windows(by_day, windows), days)


def sessions_of_days(
    by_day: DataFrame, gap: int, days: Collection[int] | None
) -> DataFrame:
    """Compute the complete sessions that start on `days` (all days if None) from readings partitioned by `day`.

    A lookback of `gap` seconds before each day identifies sessions that started earlier. A later
    partition is read only if a requested session extends into it.
    """
    if days is None:
        return _filter_by_start_day(session_window(by_day, gap), None)
    loaded_days = set(days)
    lookback_days = {
        day - offset
        for day in days
        for offset in range(1, (gap - 1) // DAY_SECONDS + 2)
    } - loaded_days
    in_lookback = _stored_day_filter(lookback_days) & (
        epoch_day(f"t + {gap}") > epoch_day("t")
    )
    spanned_day = F.explode(F.sequence(DAY_COLUMN, epoch_day("window_end")))
    sessions = materialize(
        session_window(
            by_day.filter(_stored_day_filter(loaded_days) | in_lookback), gap
        )
    )
    while (
        missing_days := collect_distinct_days(
            _filter_by_start_day(sessions, days).withColumn(DAY_COLUMN, spanned_day)
        )
        - loaded_days
    ):
        sessions = materialize(
            extend_sessions(
                sessions,
                by_day.filter(_stored_day_filter(missing_days) & ~in_lookback),
                gap,
            )
        )
        loaded_days |= missing_days
    return _filter_by_start_day(sessions, days)


def _stored_day_filter(days: Collection[int]) -> Column:
    return F.unix_date("day").isin(*days)


def _filter_by_start_day(
    summaries: DataFrame, days: Collection[int] | None
) -> DataFrame:
    with_day = summaries.withColumn(DAY_COLUMN, epoch_day("window_start"))
    return with_day if days is None else with_day.filter(day_partition_filter(days))
