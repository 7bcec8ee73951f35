"""Batch tumbling and sliding window jobs for readings and events. No records are dropped as late."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_window
from tidemark.jobs.ingest.batch import ingest_readings
from tidemark.operators.keyed import with_average
from tidemark.operators.parsing import parse_readings
from tidemark.operators.reports import first_rows, first_rows_per_key
from tidemark.operators.sessions import DEFAULT_GAP
from tidemark.operators.summaries import WINDOW_BOUNDS, MEASURES, SENSOR_KEYS
from tidemark.operators.unions import union_tagged
from tidemark.operators.windows import (
    rollup_windows,
    sliding,
    tumbling,
    summarize_windows,
)
from tidemark.plans.upkeep import sessions_of_days, windows_of_days
from tidemark.session import run_concurrently
from tidemark.sinks.daily import DAY_COLUMN, DailyTable
from tidemark.sinks.results import PREVIEW_ROWS, write_results, write_rows
from tidemark.sinks.tables import ResultTable
from tidemark.sources.lines import load_lines
from tidemark.sources.tables import events_as_readings, load_readings, load_table

# 2 ** 14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def tumbling_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 10,
    event_times: bool = True,
) -> DataFrame:
    """Parse raw reading lines and write tumbling window summaries per sensor, as rows and as text."""
    readings = parse_readings(load_lines(spark, data_dir, "reading_lines"))
    summaries = summarize_windows(readings, tumbling(size), event_times=event_times)
    return write_results(
        summaries,
        resolve_output_folder(spark, "tumbling_batch", output),
        format_window(event_times),
    )


def sliding_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 20,
    slide: int = 10,
    event_times: bool = True,
) -> DataFrame:
    """Parse raw reading lines and write sliding window summaries per sensor, as rows and as text."""
    readings = parse_readings(load_lines(spark, data_dir, "reading_lines"))
    summaries = summarize_windows(
        readings, sliding(size, slide), event_times=event_times
    )
    return write_results(
        summaries,
        resolve_output_folder(spark, "sliding_batch", output),
        format_window(event_times),
    )


def daily_window_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[int] | None = None,
    ingest: bool = True,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Ingest reading lines by day, then refresh tumbling, sliding and session tables partitioned by start day.

    If `days` (days since the epoch) is given, read only the input partitions that those days' windows
    overlap and overwrite only those days' output partitions. `ingest=False` reuses previously ingested data.
    """
    require_at_least("gap", gap, 1)
    folder = resolve_output_folder(spark, "daily_window_tables", output)
    if ingest:
        ingest_readings(spark, data_dir, (folder / "readings").path)
    daily_readings = ResultTable(folder / "readings" / "rows").read()
    builders = {
        "session": partial(sessions_of_days, daily_readings, gap, days),
        "sliding": partial(windows_of_days, daily_readings, sliding(), days),
        "tumbling": partial(windows_of_days, daily_readings, tumbling(), days),
    }

    def refresh(kind: str) -> DataFrame:
        table = DailyTable(folder / kind)
        table.replace_days(builders[kind](), table.days() if days is None else days)
        return table.read().select(*SENSOR_KEYS, *WINDOW_BOUNDS, DAY_COLUMN, *MEASURES)

    return union_tagged(
        dict(
            zip(
                builders,
                run_concurrently(spark, [partial(refresh, kind) for kind in builders]),
            )
        ),
        "kind",
    )


def result_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 10
) -> DataFrame:
    """Write all tumbling window summaries and return the first `PREVIEW_ROWS` with the total row count."""
    table = ResultTable(resolve_output_folder(spark, "result_preview", output) / "rows")
    table.replace(summarize_windows(load_readings(spark, data_dir), tumbling(size)))
    preview = first_rows(table.read(), ["window_end", "sensor"], PREVIEW_ROWS)
    return preview.selectExpr("*", f"{table.count()}L AS result_count")


def window_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sequence[int] = (10, 60, 3600),
) -> DataFrame:
    """Write each sensor's summaries and averages at several window sizes."""
    summaries = with_average(
        rollup_windows(load_readings(spark, data_dir), sizes)
    ).drop("window_end")
    return write_rows(
        summaries,
        resolve_output_folder(spark, "window_rollup", output) / "rows",
        ["size_sec"],
    )


def sliding_peaks(
    spark: SparkSession, data_dir: str, size: int = 20, slide: int = 10
) -> DataFrame:
    """Return each sensor's sliding window with the highest sum, breaking ties by earliest start."""
    summaries = summarize_windows(load_readings(spark, data_dir), sliding(size, slide))
    return first_rows_per_key(
        summaries, ["sensor"], [F.desc("total"), "window_start"], 1
    ).drop("row_no")


def top_sensors_per_window(
    spark: SparkSession, data_dir: str, size: int = 10, k: int = 3
) -> DataFrame:
    """Return the top `k` sensors by sum per tumbling window, breaking ties by name in code point order."""
    summaries = summarize_windows(load_readings(spark, data_dir), tumbling(size))
    top_sensors = first_rows_per_key(
        summaries, ["window_start"], [F.desc("total"), "sensor"], k
    )
    return top_sensors.select("window_start", "row_no", "sensor", "n", "total")


def feed_moving_totals(
    spark: SparkSession, data_dir: str, size: int = 3600, slide: int = 10
) -> DataFrame:
    """Return the count, sum and maximum across all sensors over a long sliding window."""
    return summarize_windows(
        load_readings(spark, data_dir), sliding(size, slide), keys=()
    )


def approx_active_sensors(
    spark: SparkSession, data_dir: str, size: int = 60
) -> DataFrame:
    """Return the reading count and approximate distinct sensor count per window, for sizing window state."""
    # HLL sketches ignore empty strings, so hash the sensor first to count the empty name too.
    sensor_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("sensor"), _SKETCH_BITS)
    )
    windowed = tumbling(size).assign(load_readings(spark, data_dir))
    return windowed.groupBy("window_start").agg(
        F.count("*").alias("n"), sensor_count.alias("n_sensors")
    )


def events_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and maximum per event type and UTC hour."""
    return summarize_windows(
        events_as_readings(load_table(spark, data_dir, "events")),
        tumbling(3600),
        ["event_type"],
    )
