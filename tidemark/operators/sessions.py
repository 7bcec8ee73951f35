"""Session windows: a key's consecutive readings share a session if they are at most `gap` seconds apart.

A session is `[first time, last time + gap)`. A key may stay active for the entire feed, so no
step here processes all of a key's readings, or all of its sessions, at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.functions.time import floor_to_interval, covering_interval_starts
from tidemark.operators.reports import tabulate
from tidemark.operators.scan import GROUP_HASH, TIME_BITS, running, with_group_hash
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.operators.summaries import (
    WINDOW_BOUNDS,
    SENSOR_KEYS,
    to_partial_aggregates,
    list_event_times,
    merge_partial_aggregates,
    merge_measures,
    merge_seconds,
    init_seconds,
)
from tidemark.session import materialize

DEFAULT_GAP = 7

_GAPS_PER_SLICE = 512


def session_window(
    readings: DataFrame,
    gap: int = DEFAULT_GAP,
    keys: Sequence[str] = SENSOR_KEYS,
    event_times: bool = False,
) -> DataFrame:
    """Compute the count, sum and maximum per session. No watermark applies, so arrival order does not matter."""
    require_at_least("gap", gap, 1)
    if not event_times:
        return merge_spans(
            _pre_aggregate_spans(to_partial_aggregates(readings), gap, keys), gap, keys
        )
    per_second = merge_partial_aggregates(to_partial_aggregates(readings), [*keys, "t"])
    spans = per_second.select(
        "*",
        F.expr("t AS window_start"),
        F.expr(f"t + {gap} AS window_end"),
        init_seconds(),
    )
    return list_event_times(merge_spans(spans.drop("t"), gap, keys, [merge_seconds()]))


def extend_sessions(
    sessions: DataFrame,
    readings: DataFrame,
    gap: int = DEFAULT_GAP,
    keys: Sequence[str] = SENSOR_KEYS,
) -> DataFrame:
    """Merge new readings into existing sessions, extending or combining sessions as needed."""
    require_at_least("gap", gap, 1)
    return merge_spans(
        sessions.unionByName(
            _pre_aggregate_spans(to_partial_aggregates(readings), gap, keys)
        ),
        gap,
        keys,
    )


def sweep_gaps(
    readings: DataFrame, gaps: Sequence[int], keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Report the session count, single-reading session count, and maximum duration and size per `gap_sec`.

    Sessions are never built. Each key's per-second counts are sorted once. For each gap, every
    second then gets its session's start time and the number of the key's readings before that start.
    """
    gaps = sorted({require_at_least("gap", gap, 1) for gap in gaps})
    per_second = materialize(readings.groupBy(*keys, "t").agg(F.count("*").alias("n")))
    scan_by_time = partial(
        running,
        keys=keys,
        order=["t"],
        split=hot_keys(per_second, keys, "t"),
        position_bits=TIME_BITS,
    )

    df = per_second.selectExpr("*", "t AS previous_t", "n AS earlier")
    df = scan_by_time(
        df, aggregates={"previous_t": F.max, "earlier": F.sum}, include_current=False
    )
    start_markers = {
        f"{name}_{gap}": F.expr(f"if(t - previous_t <= {gap}, NULL, {name})")
        for gap in gaps
        for name in ("t", "earlier")
    }
    labelled = scan_by_time(
        df.fillna(0, ["earlier"]).withColumns(start_markers),
        aggregates=dict.fromkeys(start_markers, F.max),
    )

    def build_metric_exprs(gap: int) -> list[str]:
        prior_count = f"earlier - earlier_{gap}"
        return [
            f"{gap} AS gap_sec",
            f"count_if({prior_count} = 0) AS n_sessions",
            f"count_if({prior_count} = 0) - count_if({prior_count} < 2 AND {prior_count} + n >= 2) AS n_single",
            f"coalesce(max(t - t_{gap}) + {gap}, 0) AS longest_sec",
            f"coalesce(max({prior_count} + n), 0) AS largest_n",
        ]

    return tabulate(labelled, map(build_metric_exprs, gaps))


def number_sessions(
    sessions: DataFrame, keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Add `session_no`, starting at 1 per key, and `pause_sec`, the time since the previous session ended."""
    df = materialize(sessions).selectExpr(
        "*", "1L AS session_no", "window_end AS previous_end"
    )
    aggregates = {"session_no": F.sum, "previous_end": F.max}
    return (
        running(
            df,
            keys,
            ["window_start"],
            aggregates,
            include_current=False,
            position_bits=TIME_BITS,
        )
        .withColumn("session_no", F.expr("coalesce(session_no, 0) + 1"))
        .withColumn("pause_sec", F.expr("window_start - previous_end"))
        .drop("previous_end")
    )


def label_sessions(
    readings: DataFrame, gap: int = DEFAULT_GAP, keys: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Label each reading with the `session_no` and bounds of its session."""
    sessions = number_sessions(
        session_window(readings, gap, keys).select(*keys, *WINDOW_BOUNDS), keys
    )
    # A key's readings in a bucket of gap + 1 seconds share a session, so the bucket works as an equi-join key.
    buckets = sessions.withColumn(
        "_cell",
        F.explode(
            covering_interval_starts("window_start", f"window_end - {gap}", gap + 1)
        ),
    )
    labelled = salted_join(
        readings.withColumn("_cell", floor_to_interval("t", gap + 1)),
        buckets,
        [*keys, "_cell"],
    )
    return labelled.select(*readings.columns, "session_no", *WINDOW_BOUNDS)


def merge_spans(
    spans: DataFrame,
    gap: int,
    keys: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    start_col: str = "window_start",
) -> DataFrame:
    """Merge each key's partial aggregates whose spans from `start_col` to `window_end` overlap or touch.

    Time is partitioned into slices, and spans are first merged within each key and slice. A span that
    extends into later slices is replicated to each with a null payload. Only merged spans that cross
    a slice boundary, at most two per slice, are shuffled again for a final merge per key.

    `extra_aggs` merge additional columns. If `start_col` is one of those, they must take its minimum.
    """
    slice_sec = _GAPS_PER_SLICE * gap
    start_slice = floor_to_interval(start_col, slice_sec)
    payload_cols = [
        name for name in spans.columns if name not in (*keys, *WINDOW_BOUNDS, start_col)
    ]
    replicated = spans.withColumn(
        "_slice",
        F.explode(covering_interval_starts(start_col, "window_end", slice_sec)),
    ).withColumns(
        {
            name: F.expr(f"if({start_col} >= _slice, `{name}`, NULL)")
            for name in payload_cols
        }
    )
    slice_spans = materialize(
        _merge_spans_in_group(
            replicated, [*keys, "_slice"], extra_aggs, start_col
        ).drop("_slice")
    )
    crosses_slice = start_slice != floor_to_interval("window_end", slice_sec)
    return slice_spans.filter(~crosses_slice).unionByName(
        _merge_spans_in_group(
            slice_spans.filter(crosses_slice), keys, extra_aggs, start_col
        )
    )


def _merge_spans_in_group(
    spans: DataFrame,
    group_cols: Sequence[str],
    extra_aggs: Sequence[Column],
    start_col: str,
) -> DataFrame:
    """Merge spans per group (gaps and islands). A span starting after all earlier ones end begins a new session."""
    window_spec = Window.partitionBy(GROUP_HASH, *group_cols).orderBy(start_col)
    max_prior_end = F.max("window_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.max(F.expr(f"if({start_col} <= _reach, NULL, {start_col})")).over(
        window_spec
    )
    labelled = (
        with_group_hash(spans, group_cols)
        .withColumn("_reach", max_prior_end)
        .withColumn("_opener", session_start)
    )
    bounds = [
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
    ]
    merged = labelled.groupBy(GROUP_HASH, *group_cols, "_opener").agg(
        *bounds, *merge_measures(), *extra_aggs
    )
    return merged.drop(GROUP_HASH, "_opener")


def _pre_aggregate_spans(
    partials: DataFrame, gap: int, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate into buckets of gap + 1 seconds, within which a key's readings always share a session."""
    bounds = [F.expr("min(t) AS window_start"), F.expr(f"max(t) + {gap} AS window_end")]
    return merge_partial_aggregates(
        partials, [*keys, floor_to_interval("t", gap + 1).alias("_cell")], *bounds
    ).drop("_cell")
