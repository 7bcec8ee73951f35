"""Audit jobs for late readings, their causes and their impact on window results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import is_closed, mark_late
from tidemark.operators.scan import running
from tidemark.operators.skew import hot_keys
from tidemark.operators.summaries import SENSOR_KEYS
from tidemark.operators.watermarks import (
    DEFAULT_DELAY,
    with_arrival_watermark,
    with_keyed_watermark,
)
from tidemark.operators.windows import tumbling
from tidemark.session import materialize
from tidemark.sources.tables import load_readings


def late_rate_by_sensor(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Return each sensor's late count and rate, along with its late count under a per-sensor watermark."""
    readings = load_readings(spark, data_dir)
    flagged_readings = mark_late(readings, tumbling(size), delay)
    return (
        with_keyed_watermark(
            flagged_readings, delay, SENSOR_KEYS, split=hot_keys(readings, SENSOR_KEYS)
        )
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n"),
            F.count_if("late").alias("n_late"),
            F.expr("count_if(late) / count(*) AS late_share"),
            F.count_if(is_closed()).alias("n_late_own"),
        )
    )


def batch_stream_diff(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Compare batch and streaming aggregates for the tumbling windows where streaming drops late readings."""
    return (
        mark_late(load_readings(spark, data_dir), tumbling(size), delay)
        .selectExpr("sensor", "window_start", "val", "if(late, NULL, val) AS kept")
        .groupBy("sensor", "window_start")
        .agg(
            F.count("val").alias("n_batch"),
            F.sum("val").alias("total_batch"),
            F.max("val").alias("max_batch"),
            F.count("kept").alias("n_stream"),
            F.sum("kept").alias("total_stream"),
            F.max("kept").alias("max_stream"),
        )
        .filter("n_stream < n_batch")
    )


def watermark_culprits(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Find the sensors whose readings closed windows prematurely, and count the resulting late readings."""
    return (
        mark_late(
            load_readings(spark, data_dir), tumbling(size), delay, details=SENSOR_KEYS
        )
        .filter("late")
        .groupBy("closer_sensor", "closer_seq")
        .agg(
            F.count("*").alias("n_late"),
            F.expr("count_if(sensor != closer_sensor) AS n_late_others"),
        )
        .groupBy(F.col("closer_sensor").alias("sensor"))
        .agg(
            F.count("*").alias("n_closers"),
            F.sum("n_late").alias("n_late"),
            F.sum("n_late_others").alias("n_late_others"),
        )
    )


def window_firing_points(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Return the reading that triggered each tumbling window, with counts of results and late readings.

    `fired_seq` and `fired_t` are null for windows that only fired at the end of input.
    """
    window_cols = ["window_start", "closer_seq", "closer_t"]
    return (
        mark_late(load_readings(spark, data_dir), tumbling(size), delay)
        .groupBy(*window_cols, "sensor")
        .agg(
            F.expr("bool_or(NOT late) AS has_result"),
            F.count_if("late").alias("n_late"),
        )
        .groupBy(*window_cols)
        .agg(
            F.count_if("has_result").alias("n_results"), F.sum("n_late").alias("n_late")
        )
        .withColumnsRenamed({"closer_seq": "fired_seq", "closer_t": "fired_t"})
    )


def window_state_profile(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Count the open and emitted sensor windows at each reading that triggered output.

    State only grows between triggers, so the maximum `n_open` is the peak state size for this delay.
    """
    window_states = (
        mark_late(load_readings(spark, data_dir), tumbling(size), delay)
        .filter("NOT late")
        .groupBy("sensor", "window_end", "closer_seq")
        .agg(F.min("seq").alias("opener_seq"))
    )
    state_deltas = (
        window_states.selectExpr(
            "stack(2, opener_seq, 1, 0, closer_seq, 0, 1) AS (seq, opened, released)"
        )
        .filter("seq IS NOT NULL")
        .groupBy("seq")
        .agg(
            F.expr("sum(opened - released) AS still_open"),
            F.sum("released").alias("n_released"),
        )
    )
    return (
        running(materialize(state_deltas), [], ["seq"], {"still_open": F.sum})
        .filter("n_released > 0")
        .selectExpr(
            "seq AS fired_seq", "still_open + n_released AS n_open", "n_released"
        )
    )


def watermark_stalls(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY, size: int = 10
) -> DataFrame:
    """Count the total and late readings that arrived at each watermark value.

    A forward clock jump appears as one long stall in which nearly every reading is late.
    """
    return (
        tumbling(size)
        .assign(with_arrival_watermark(load_readings(spark, data_dir), delay))
        .filter("watermark IS NOT NULL")
        .groupBy("watermark")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n"),
            F.count_if(is_closed()).alias("n_late"),
        )
    )
