"""Mergeable partial aggregates for window summaries.

A *partial aggregate* is a row with `n`, `total` and `max_value`. A single reading has `n = 1`, and
merging partials yields another partial, so summaries can be built map-side, across micro-batches
and across loads. Event times are stored in `seconds` as one count per distinct second, so the
array grows with the window's length rather than its number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR_KEYS = ("sensor",)
WINDOW_BOUNDS = ("window_start", "window_end")
MEASURES = {"n": F.sum, "total": F.sum, "max_value": F.max}


def to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Add the measure columns that make each reading a partial aggregate."""
    return readings.selectExpr("*", "1L AS n", "val AS total", "val AS max_value")


def merge_measures() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    return [merge(name).alias(name) for name, merge in MEASURES.items()]


def merge_partial_aggregates(
    partials: DataFrame, group_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into one row per group, also computing any `extra_aggs`."""
    return partials.groupBy(*group_cols).agg(*merge_measures(), *extra_aggs)


def init_seconds() -> Column:
    """Build the `seconds` array for a partial aggregate whose readings all have event time `t`."""
    return F.expr("array(struct(t, n)) AS seconds")


def merge_seconds() -> Column:
    """Return the aggregate expression that merges `seconds` arrays."""
    return F.expr("flatten(collect_list(seconds)) AS seconds")


def list_event_times(summaries: DataFrame) -> DataFrame:
    """Replace `seconds` with `event_times`: every reading's time in ascending order, joined by ', '."""
    times_sql = "array_join(transform(sort_array(seconds), s -> repeat(concat(', ', s.t), int(s.n))), '')"
    return summaries.withColumn("event_times", F.expr(f"substr({times_sql}, 3)")).drop(
        "seconds"
    )
