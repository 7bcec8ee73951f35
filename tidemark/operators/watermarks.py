"""Per-event watermarks.

A reading's watermark is the maximum event time of all earlier arrivals, across all keys, minus
the delay. Spark's built-in watermark advances only between micro-batches, so its results depend
on batch boundaries. This one depends only on the arrival order, `seq`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_delay
from tidemark.operators.scan import running
from tidemark.operators.skew import BROADCAST_BYTES
from tidemark.session import materialize, materialize_and_measure

DEFAULT_DELAY = 3

# The lookup table has at most two 48-byte rows per step, and a reading is compared with every row in its block.
MAX_STEPS = BROADCAST_BYTES // (2 * 48)
MAX_STEPS_PER_BLOCK = 256


class ArrivalStats(NamedTuple):
    """Materialized `first_arrivals` with their row count and bounds. The bounds are None for empty input."""

    firsts: DataFrame
    steps: int
    first_seq: int | None
    last_step_seq: int | None
    last_seq: int | None
    high_t: int | None


def with_arrival_watermark(
    readings: DataFrame,
    delay: int = DEFAULT_DELAY,
    inherited: int | None = None,
    stats: ArrivalStats | None = None,
    reused: bool = False,
) -> DataFrame:
    """Add the `watermark` in effect when each reading arrived; null for the first reading of a feed.

    The watermark is a step function of `seq` with at most one step per distinct second, regardless
    of the number of readings. If the table of steps is small, it is broadcast and the readings are
    not shuffled. Otherwise the readings are sorted block by block.

    `inherited` is the watermark carried over from earlier batches of the feed. Pass a precomputed
    `measure_arrivals` result for these readings as `stats` to save a scan. Set `reused` if several
    actions use the result: readings that needed sorting are then materialized, so they shuffle only once.
    """
    require_delay(delay)
    watermarked = _look_up_watermarks(
        readings, delay, stats or measure_arrivals(readings)
    )
    if watermarked is None:
        watermarked = with_keyed_watermark(readings, delay, ())
        if reused:
            watermarked = materialize(watermarked)
    return watermarked.withColumn(
        "watermark", F.greatest("watermark", F.lit(inherited).cast("bigint"))
    )


def with_keyed_watermark(
    readings: DataFrame,
    delay: int | Column,
    keys: Sequence[str],
    split: Column | bool = True,
) -> DataFrame:
    """Add a `watermark` based only on earlier readings with the same key. See `running` for `split`."""
    if not isinstance(delay, Column):
        require_delay(delay)
    candidates = readings.withColumn("watermark", F.col("t") - delay)
    return running(
        candidates,
        keys,
        ["seq"],
        {"watermark": F.max},
        include_current=False,
        split=split,
    )


def first_arrivals(readings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the `seq` and `extra_cols` of the first reading to arrive for each second `t`.

    Only these readings can advance the watermark. `last_seq` is the `seq` of that second's last arrival.
    """
    first_values = [F.min_by(name, "seq").alias(name) for name in extra_cols]
    return readings.groupBy("t").agg(
        F.min("seq").alias("seq"), F.max("seq").alias("last_seq"), *first_values
    )


def measure_arrivals(readings: DataFrame) -> ArrivalStats:
    """Compute the watermark steps and the `seq` and event-time bounds in a single pass."""
    arrivals, metrics = materialize_and_measure(
        first_arrivals(readings).selectExpr("*", "0 AS feed"),
        steps="count(*)",
        first_seq="min(seq)",
        last_step_seq="max(seq)",
        last_seq="max(last_seq)",
        high_t="max(t)",
    )
    return ArrivalStats(arrivals, **metrics)


def _look_up_watermarks(
    readings: DataFrame, delay: int, stats: ArrivalStats
) -> DataFrame | None:
    """Range join readings to watermark steps by `seq` block. Return None if steps are absent, too many or too dense."""
    if not 0 < stats.steps <= MAX_STEPS:
        return None
    block_bits = ((stats.last_step_seq - stats.first_seq) // stats.steps).bit_length()

    def to_block_id(seq_col: str) -> Column:
        return F.expr(
            f"shiftright(least({seq_col}, {stats.last_step_seq}L), {block_bits})"
        )

    # The steps are small enough to broadcast, so they fit in a single partition.
    window_spec = Window.partitionBy("feed").orderBy("seq")
    steps = stats.firsts.coalesce(1).select(
        F.col("seq").alias("_after"),
        F.lead("seq").over(window_spec).alias("_through"),
        (F.max("t").over(window_spec) - delay).alias("watermark"),
    )
    blocks = steps.withColumn(
        "_block", F.explode(F.sequence(to_block_id("_after"), to_block_id("_through")))
    )
    steps_per_block = F.count("*").over(Window.partitionBy("_block"))
    lookup_df, metrics = materialize_and_measure(
        blocks.withColumn("_crowd", steps_per_block), steps="max(_crowd)"
    )
    if metrics["steps"] > MAX_STEPS_PER_BLOCK:
        return None
    join_condition = (to_block_id("seq") == F.col("_block")) & F.expr(
        "seq > _after AND coalesce(seq <= _through, true)"
    )
    return readings.join(F.broadcast(lookup_df), join_condition, "left").select(
        *readings.columns, "watermark"
    )
