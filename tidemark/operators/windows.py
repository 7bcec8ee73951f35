"""Tumbling and sliding event-time windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.functions.time import floor_to_interval, covering_interval_starts
from tidemark.operators.summaries import (
    WINDOW_BOUNDS,
    MEASURES,
    SENSOR_KEYS,
    to_partial_aggregates,
    list_event_times,
    merge_partial_aggregates,
    merge_seconds,
    init_seconds,
)
from tidemark.operators.unions import union_all
from tidemark.session import materialize

# With more counters than this, the generated code becomes too long for the JVM to compile.
_MAX_SECOND_COUNTERS = 20
# Up to this overlap, copying each pane into its windows is cheaper than sorting the panes.
_MAX_PANE_COPIES = 16


@dataclass(frozen=True)
class FixedWindows:
    """The half-open windows `[k * slide, k * slide + size)` for every integer k, in seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        require_at_least("slide", self.slide, 1)
        require_at_least("size", self.size, self.slide)

    def assign(self, readings: DataFrame) -> DataFrame:
        """Return one row per input row and window containing its event time `t`, with the window bounds."""
        if self.size == self.slide:
            start = floor_to_interval("t", self.size)
        else:
            start = F.explode(
                covering_interval_starts(
                    f"t - {self.size - self.slide}", "t", self.slide
                )
            )
        return readings.withColumn("window_start", start).selectExpr(
            "*", f"window_start + {self.size} AS window_end"
        )

    def summarize(
        self,
        partials: DataFrame,
        keys: Sequence[str] = SENSOR_KEYS,
        event_times: bool = False,
    ) -> DataFrame:
        """Merge partial aggregates already assigned to these windows into one row per key and window."""
        group_cols = [*keys, *WINDOW_BOUNDS]
        if not event_times:
            return merge_partial_aggregates(partials, group_cols)
        if self.size > _MAX_SECOND_COUNTERS:
            per_second = merge_partial_aggregates(partials, [*group_cols, "t"]).select(
                "*", init_seconds()
            )
            return list_event_times(
                merge_partial_aggregates(per_second, group_cols, merge_seconds())
            )

        # Short windows use one counter per second, so a single hash aggregation is enough.
        offsets = range(self.size)
        counters = [
            F.expr(f"sum(if(t - window_start = {i}, n, 0)) AS _at_{i}") for i in offsets
        ]
        time_exprs = [
            f"if(_at_{i} = 0, '', repeat(concat(', ', window_start + {i}), int(_at_{i})))"
            for i in offsets
        ]
        event_times_expr = F.expr(
            f"substr(concat({', '.join(time_exprs)}), 3) AS event_times"
        )
        return merge_partial_aggregates(partials, group_cols, *counters).select(
            *group_cols, *MEASURES, event_times_expr
        )


def tumbling(size: int = 10) -> FixedWindows:
    """Return non-overlapping windows of `size` seconds."""
    return FixedWindows(size, size)


def sliding(size: int = 20, slide: int = 10) -> FixedWindows:
    """Return windows of `size` seconds that start every `slide` seconds."""
    return FixedWindows(size, slide)


def summarize_windows(
    readings: DataFrame,
    windows: FixedWindows,
    keys: Sequence[str] = SENSOR_KEYS,
    event_times: bool = False,
) -> DataFrame:
    """Compute the count, sum and maximum per key and non-empty window. No watermark applies.

    For batch input with heavily overlapping windows, readings are first pre-aggregated into panes,
    the non-overlapping intervals that make up the windows.
    """
    partials = to_partial_aggregates(readings)
    if windows.size > 2 * windows.slide and not readings.isStreaming:
        pane_sec = 1 if event_times else math.gcd(windows.size, windows.slide)
        partials = merge_partial_aggregates(
            partials, [*keys, floor_to_interval("t", pane_sec).alias("t")]
        )
        if (
            not event_times
            and pane_sec == windows.slide
            and windows.size > _MAX_PANE_COPIES * pane_sec
        ):
            return _summarize_long_windows(materialize(partials), windows, keys)
    return windows.summarize(windows.assign(partials), keys, event_times)


def rollup_windows(
    readings: DataFrame, sizes: Sequence[int], keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Compute tumbling window summaries for each `size_sec`, rolling up each size from the previous one."""
    levels = [tumbling(size) for size in sizes]
    if not levels or any(coarse % fine for fine, coarse in pairwise(sizes)):
        raise ValueError(
            f"each size must be a multiple of the one before it, got {sizes!r}"
        )
    partials = to_partial_aggregates(readings)
    summaries = []
    for windows in levels:
        summary = windows.summarize(windows.assign(partials), keys)
        summaries.append(summary.select(F.lit(windows.size).alias("size_sec"), "*"))
        partials = summary.withColumnRenamed("window_start", "t").drop("window_end")
    return union_all(summaries)


def _summarize_long_windows(
    panes: DataFrame, windows: FixedWindows, keys: Sequence[str]
) -> DataFrame:
    """Compute sliding window summaries at a cost that does not grow with the overlap.

    Time is partitioned into window-sized blocks, so a window is a suffix (tail) of one block plus a
    prefix (head) of the next. Each pane appears in its own block and, shifted back by the window size,
    in the previous block. Two running aggregates per block then give all suffixes and prefixes.
    """
    replicated = panes.select(
        *keys,
        *MEASURES,
        F.expr(
            f"stack(2, t, 'tail', t - {windows.size}, 'head') AS (window_start, _side)"
        ),
    ).withColumn("_block", floor_to_interval("window_start", windows.size))
    start_expr = F.explode(
        covering_interval_starts(
            "_block", f"_block + {windows.size - 1}", windows.slide
        )
    )
    window_starts = (
        replicated.select(*keys, "_block")
        .distinct()
        .withColumn("window_start", start_expr)
    )

    block_spec = Window.partitionBy(*keys, "_block")
    specs_by_side = {
        "tail": block_spec.orderBy(F.desc("window_start")).rangeBetween(
            Window.unboundedPreceding, 0
        ),
        "head": block_spec.orderBy("window_start").rangeBetween(
            Window.unboundedPreceding, -1
        ),
    }
    running_aggs = {
        f"{side}_{name}": merge(F.expr(f"if(_side = '{side}', {name}, NULL)")).over(
            window_spec
        )
        for side, window_spec in specs_by_side.items()
        for name, merge in MEASURES.items()
    }
    sums = [
        F.expr(f"coalesce(tail_{x} + head_{x}, tail_{x}, head_{x}) AS {x}")
        for x in ("n", "total")
    ]
    end = F.expr(f"window_start + {windows.size} AS window_end")
    return (
        union_all([replicated, window_starts])
        .withColumns(running_aggs)
        .filter("_side IS NULL AND coalesce(tail_n, head_n) IS NOT NULL")
        .select(
            *keys,
            "window_start",
            end,
            *sums,
            F.expr("greatest(tail_max_value, head_max_value) AS max_value"),
        )
    )
