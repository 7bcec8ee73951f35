"""Tune the watermark delay using historical data.

A single pass computes the minimum delay at which each reading would have been on time. All delay
metrics are then derived from the histogram of those values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least, require_delay
from tidemark.operators.reports import lower_median, tabulate
from tidemark.operators.scan import TIME_BITS, running
from tidemark.operators.summaries import SENSOR_KEYS
from tidemark.operators.watermarks import DEFAULT_DELAY, with_arrival_watermark
from tidemark.operators.windows import tumbling
from tidemark.session import materialize


def with_needed_delay(readings: DataFrame, size: int = 10) -> DataFrame:
    """Add each reading's tumbling window and `needed_delay`, the minimum delay at which it is on time."""
    windowed = tumbling(size).assign(with_arrival_watermark(readings, 0))
    return windowed.selectExpr(
        "*", "greatest(watermark - window_end + 1, 0) AS needed_delay"
    ).drop("watermark")


def sweep_delays(
    readings: DataFrame,
    delays: Sequence[int],
    size: int = 10,
    keys: Sequence[str] = SENSOR_KEYS,
) -> DataFrame:
    """For each `delay_sec`, count the late readings and the windows in which some or all readings are late."""
    delays = sorted({require_delay(delay) for delay in delays})
    late_counts = [
        F.expr(f"count_if(needed_delay > {delay}) AS late_{delay}") for delay in delays
    ]
    window_counts = (
        with_needed_delay(readings, size)
        .groupBy(*keys, "window_start")
        .agg(F.count("*").alias("n"), *late_counts)
    )

    def build_metric_exprs(delay: int) -> list[str]:
        return [
            f"{delay}L AS delay_sec",
            "coalesce(sum(n), 0) AS n",
            f"coalesce(sum(late_{delay}), 0) AS n_late",
            f"count_if(late_{delay} > 0) AS n_windows_hit",
            f"count_if(late_{delay} = n) AS n_windows_lost",
        ]

    return tabulate(window_counts, map(build_metric_exprs, delays))


def find_min_delays(
    readings: DataFrame, percents: Sequence[int], size: int = 10
) -> DataFrame:
    """Find the minimum `delay_sec` that meets each on-time `target_percent`, and the resulting `n_late`."""
    percents = sorted({_require_percent(percent) for percent in percents})
    counts = materialize(
        with_needed_delay(readings, size)
        .groupBy("needed_delay")
        .agg(F.count("*").alias("on_time"))
    )
    total = counts.agg(F.sum("on_time")).first()[0] or 0
    cumulative_counts = running(
        counts, [], ["needed_delay"], {"on_time": F.sum}, position_bits=TIME_BITS
    )

    def build_metric_exprs(percent: int) -> list[str]:
        target_filter = f"FILTER (WHERE 100 * on_time >= {percent * total}L)"
        return [
            f"{percent} AS target_percent",
            f"coalesce(min(needed_delay) {target_filter}, 0) AS delay_sec",
            f"coalesce({total}L - min(on_time) {target_filter}, 0) AS n_late",
        ]

    return tabulate(cumulative_counts, map(build_metric_exprs, percents))


def fit_delays(
    readings: DataFrame,
    late_percent: int = 5,
    default_delay: int = DEFAULT_DELAY,
    size: int = 10,
    keys: Sequence[str] = SENSOR_KEYS,
) -> DataFrame:
    """Fit a delay per key on the first half of the readings by arrival order, and evaluate it on the second.

    `delay_sec` is the minimum delay at which at most `late_percent` of the key's training readings
    are late, or `default_delay` if the key has no training data. `n_late_fitted` and
    `n_late_default` count the key's late test readings under the fitted and default delays.
    """
    _require_percent(late_percent)
    require_delay(default_delay)
    last_training_seq = lower_median(readings, "seq") or 0
    counts = materialize(
        with_needed_delay(readings, size)
        .groupBy(*keys, "needed_delay")
        .agg(
            F.expr(f"count_if(seq <= {last_training_seq}L) AS train"),
            F.expr(f"count_if(seq > {last_training_seq}L) AS test"),
        )
    )
    # In descending delay order, the sum over preceding rows is the late count at the current row's delay.
    # The scan also propagates each key's `n_train` to all of its rows, which avoids a skewed join.
    scan_input = counts.selectExpr(
        "*",
        "-needed_delay AS position",
        "train AS late_train",
        "test AS late_test",
        "0L AS n_train",
    )
    train_sizes = counts.groupBy(*keys).agg(F.sum("train").alias("n_train"))
    seeds = train_sizes.selectExpr("*", "0L AS late_train", "0L AS late_test")
    aggregates = dict.fromkeys(["late_train", "late_test", "n_train"], F.sum)
    target_filter = (
        f"FILTER (WHERE train > 0 AND 100 * late_train <= {late_percent} * n_train)"
    )
    default_late_expr = f"sum(if(needed_delay > {default_delay}, test, 0))"
    return (
        running(
            scan_input,
            keys,
            ["position"],
            aggregates,
            include_current=False,
            seeds=seeds,
            position_bits=TIME_BITS,
        )
        .groupBy(*keys)
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.expr(
                f"coalesce(min(needed_delay) {target_filter}, {default_delay}) AS delay_sec"
            ),
            F.expr(
                f"coalesce(max(late_test) {target_filter}, {default_late_expr}) AS n_late_fitted"
            ),
            F.expr(f"{default_late_expr} AS n_late_default"),
        )
    )


def _require_percent(percent: int) -> int:
    if require_at_least("percent", percent, 0) > 100:
        raise ValueError(f"percent must be at most 100, got {percent}")
    return percent
