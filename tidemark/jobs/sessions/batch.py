"""Batch sessionization jobs for readings and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least, require_delay
from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_window
from tidemark.operators.parsing import parse_readings, usable_readings
from tidemark.operators.session_replay import dropped_readings, replay_sessions
from tidemark.operators.sessions import (
    DEFAULT_GAP,
    label_sessions,
    number_sessions,
    session_window,
    sweep_gaps,
)
from tidemark.operators.unions import union_tagged
from tidemark.operators.watermarks import DEFAULT_DELAY, with_arrival_watermark
from tidemark.plans.scenarios import BATCH, STREAMING
from tidemark.plans.upkeep import merge_sessions
from tidemark.session import run_concurrently
from tidemark.sinks.daily import DAY_COLUMN, DailyTable
from tidemark.sinks.results import write_results, write_rows
from tidemark.sources.deliveries import IngestionLog
from tidemark.sources.lines import load_lines
from tidemark.sources.tables import events_as_readings, load_readings, load_table


def session_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap: int = DEFAULT_GAP,
    event_times: bool = True,
) -> DataFrame:
    """Sessionize raw reading lines by sensor and write one summary per session, as rows and as text."""
    readings = parse_readings(load_lines(spark, data_dir, "reading_lines"))
    sessions = session_window(readings, gap, event_times=event_times)
    return write_results(
        sessions,
        resolve_output_folder(spark, "session_batch", output),
        format_window(event_times),
    )


def session_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    gap: int = DEFAULT_GAP,
    event_times: bool = True,
) -> DataFrame:
    """Replay archived readings in arrival order and write exactly the sessions the streaming job would emit."""
    watermarked = with_arrival_watermark(load_readings(spark, data_dir), delay)
    sessions = replay_sessions(watermarked, gap, event_times=event_times)
    return write_rows(
        sessions, resolve_output_folder(spark, "session_replay", output) / "rows"
    )


def session_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Write the archive's batch and streaming sessions as fixed-size rows, regardless of session length."""
    require_delay(delay)
    readings = load_readings(spark, data_dir)
    runs = [
        lambda: session_window(readings, gap),
        lambda: replay_sessions(with_arrival_watermark(readings, delay), gap),
    ]
    sessions = union_tagged(
        dict(zip((BATCH, STREAMING), run_concurrently(spark, runs))), "run_mode"
    )
    return write_rows(
        sessions,
        resolve_output_folder(spark, "session_summaries", output) / "rows",
        ["run_mode"],
    )


def session_late_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Write the archived readings that the streaming session job drops as late, with their arrival watermarks."""
    dropped = dropped_readings(
        with_arrival_watermark(load_readings(spark, data_dir), delay), gap
    )
    return write_rows(
        dropped, resolve_output_folder(spark, "session_late_readings", output) / "rows"
    )


def sessionize_readings(
    spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return each reading with its session number and session bounds."""
    return label_sessions(load_readings(spark, data_dir), gap).drop("val")


def session_profile(
    spark: SparkSession, data_dir: str, gap: int = DEFAULT_GAP
) -> DataFrame:
    """Return each sensor's session and reading counts, total and longest session duration, and longest gap."""
    return (
        number_sessions(
            session_window(load_readings(spark, data_dir), gap).drop(
                "total", "max_value"
            )
        )
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n_sessions"),
            F.sum("n").alias("n"),
            F.expr("sum(window_end - window_start) AS active_sec"),
            F.expr("max(window_end - window_start) AS longest_sec"),
            F.max("pause_sec").alias("longest_pause_sec"),
        )
    )


def session_gap_sweep(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (1, 3, 7, 15, 30, 60, 300)
) -> DataFrame:
    """Compare session counts and sizes across inactivity gaps."""
    return sweep_gaps(load_readings(spark, data_dir), gaps)


def session_table_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads: int = 4,
    gap: int = DEFAULT_GAP,
) -> DataFrame:
    """Update a session table incrementally. A new reading can extend an existing session or merge two.

    Readings not ingested by an earlier run are stored as `loads` ranges of `seq`, and each is
    merged into the table as a single change. A run resumes from the first unmerged load.
    """
    require_at_least("loads", loads, 1)
    require_at_least("gap", gap, 1)
    folder = resolve_output_folder(spark, "session_table_merge", output)
    (folder / "settings").require_unchanged(gap=gap)
    load_log = IngestionLog(
        folder / "loads",
        "readings",
        ["load"],
        in_order=False,
        loads="coalesce(max(load), 0) + 1",
    )
    load_log.take_in(
        data_dir,
        usable_readings,
        lambda delivery: _split_into_loads(delivery.rows, loads),
    )

    table = DailyTable(folder / "rows")
    load_ids = [
        (version, load)
        for version in load_log.versions()
        for load in range(load_log.summary(version)["loads"])
    ]
    for version, load in load_ids[table.n_changes() :]:
        merge_sessions(
            table, load_log.read([version]).filter(F.col("load") == load), gap
        )
    return table.read().drop(DAY_COLUMN)


def events_user_sessions(
    spark: SparkSession, data_dir: str, gap: int = 1800
) -> DataFrame:
    """Sessionize events by user, ending a session after `gap` seconds of inactivity."""
    events = load_table(spark, data_dir, "events").filter("user_id IS NOT NULL")
    return session_window(events_as_readings(events), gap, ["user_id"])


def _split_into_loads(readings: DataFrame, n_loads: int) -> DataFrame:
    """Add a `load` column that buckets readings into ascending `seq` ranges with roughly equal row counts."""
    probabilities = [(i + 1) / n_loads for i in range(n_loads)]
    quantiles = (
        readings.agg(F.percentile_approx("seq", probabilities, 100)).first()[0] or []
    )
    load_index = sum(
        ((F.col("seq") > boundary).cast("int") for boundary in quantiles[:-1]), F.lit(0)
    )
    return readings.withColumn("load", load_index)
