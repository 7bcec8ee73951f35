"""Jobs for tuning the watermark delay on archived readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.operators.delays import fit_delays, find_min_delays, sweep_delays
from tidemark.operators.scan import GROUP_HASH, with_group_hash
from tidemark.operators.watermarks import with_arrival_watermark
from tidemark.sinks.results import write_rows
from tidemark.sources.tables import load_readings

# Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def watermark_delay_sweep(
    spark: SparkSession,
    data_dir: str,
    delays: Sequence[int] = (0, 1, 3, 10, 30, 60, 300, 900, 3600),
    size: int = 10,
) -> DataFrame:
    """Compare watermark delays by the readings and windows that each would drop."""
    return sweep_delays(load_readings(spark, data_dir), delays, size)


def smallest_sufficient_delay(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (90, 95, 99, 100),
    size: int = 10,
) -> DataFrame:
    """Find the minimum watermark delay that meets each target percentage of on-time readings."""
    return find_min_delays(load_readings(spark, data_dir), percents, size)


def fit_sensor_delays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_percent: int = 5,
    size: int = 10,
) -> DataFrame:
    """Write a delay per sensor, fitted on the first half of the archive and evaluated on the second half."""
    sensor_delays = fit_delays(load_readings(spark, data_dir), late_percent, size=size)
    return write_rows(
        sensor_delays,
        resolve_output_folder(spark, "fit_sensor_delays", output) / "rows",
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each sensor's lag behind the maximum event time so far."""
    watermarked = with_arrival_watermark(load_readings(spark, data_dir), 0)
    return (
        with_group_hash(
            watermarked.selectExpr("sensor", "greatest(watermark - t, 0) AS lag"),
            ["sensor"],
        )
        .groupBy(GROUP_HASH, "sensor")
        .agg(
            F.count("*").alias("n"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .selectExpr(
            "sensor",
            "n",
            "max_lag",
            "lags[0] AS lag_p50",
            "lags[1] AS lag_p95",
            "lags[2] AS lag_p99",
        )
    )
