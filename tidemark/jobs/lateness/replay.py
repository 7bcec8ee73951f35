"""Batch replays of the archive that reproduce what the streaming jobs emitted and dropped."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_delay
from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_late_data
from tidemark.functions.time import floor_to_interval
from tidemark.operators.lateness import (
    summarize_on_time,
    is_closed,
    late_side_output,
    mark_late,
)
from tidemark.operators.parsing import usable_readings
from tidemark.operators.session_replay import SessionReplay
from tidemark.operators.summaries import MEASURES
from tidemark.operators.unions import union_all
from tidemark.operators.watermarks import DEFAULT_DELAY, with_arrival_watermark
from tidemark.operators.windows import (
    FixedWindows,
    sliding,
    tumbling,
    summarize_windows,
)
from tidemark.plans.upkeep import merge_windows
from tidemark.session import materialize, run_concurrently
from tidemark.sinks.daily import DAY_COLUMN, DailyTable
from tidemark.sinks.results import write_results, write_rows
from tidemark.sources.deliveries import IngestedBatch, IngestionLog
from tidemark.sources.tables import load_readings


def arrival_watermarks(
    spark: SparkSession, data_dir: str, delay: int = DEFAULT_DELAY
) -> DataFrame:
    """Return each reading with its watermark at arrival and its lag behind the maximum event time so far."""
    watermarked = with_arrival_watermark(load_readings(spark, data_dir), delay)
    return watermarked.selectExpr(
        "seq",
        "sensor",
        "t",
        "watermark",
        f"greatest(watermark + {delay} - t, 0) AS lag_sec",
    )


def late_readings_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
) -> DataFrame:
    """Write the readings that the streaming tumbling window job drops, with their lateness in seconds."""
    late_readings = (
        tumbling(size)
        .assign(with_arrival_watermark(load_readings(spark, data_dir), delay))
        .filter(is_closed())
        .selectExpr(
            "seq",
            "sensor",
            "t",
            "val",
            "window_end",
            "watermark",
            "watermark - window_end AS overdue_sec",
        )
    )
    return write_rows(
        late_readings,
        resolve_output_folder(spark, "late_readings_replay", output) / "rows",
    )


def tumbling_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
    event_times: bool = True,
) -> DataFrame:
    """Replay the archive and write exactly the tumbling window summaries that the streaming job emits."""
    windows = tumbling(size)
    summaries = summarize_on_time(
        mark_late(load_readings(spark, data_dir), windows, delay),
        windows,
        event_times=event_times,
    )
    return write_rows(
        summaries, resolve_output_folder(spark, "tumbling_replay", output) / "rows"
    )


def sliding_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 20,
    slide: int = 10,
    event_times: bool = True,
) -> DataFrame:
    """Replay the archive and write exactly the sliding window summaries that the streaming job emits."""
    windows = sliding(size, slide)
    summaries = summarize_on_time(
        mark_late(load_readings(spark, data_dir), windows, delay),
        windows,
        event_times=event_times,
    )
    return write_rows(
        summaries, resolve_output_folder(spark, "sliding_replay", output) / "rows"
    )


def replay_window_jobs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
) -> DataFrame:
    """Replay the tumbling, sliding and session jobs concurrently, and reconcile readings per job and sensor.

    Watermarks are computed once for all six outputs. `<kind>/windows` holds the summaries, and
    `<kind>/late` the readings excluded from every window. The metrics are computed from the written data.
    """
    folder = resolve_output_folder(spark, "replay_window_jobs", output)
    watermarked = materialize(
        with_arrival_watermark(load_readings(spark, data_dir), delay)
    )

    def replay_job(kind: str, windows: FixedWindows | None) -> DataFrame:
        if windows is None:
            session_replay = SessionReplay(watermarked)
            summaries = session_replay.sessions()
            late_readings = session_replay.dropped()
        else:
            summaries = summarize_on_time(
                windows.assign(watermarked).withColumn("late", is_closed()), windows
            )
            late_readings = watermarked.filter(
                floor_to_interval("t", windows.slide) + windows.size
                <= F.col("watermark")
            )
        summaries = write_rows(summaries, folder / kind / "windows")
        late_readings = write_rows(late_readings, folder / kind / "late")
        window_metrics = summaries.selectExpr(
            f"'{kind}'", "sensor", "1L", "n", "total", "0L", "0L"
        )
        return window_metrics.union(
            late_readings.selectExpr(f"'{kind}'", "sensor", "0", "0", "0", "1", "val")
        )

    windows_by_kind = {"session": None, "sliding": sliding(), "tumbling": tumbling()}
    job_metrics = run_concurrently(
        spark,
        [
            partial(replay_job, kind, windows)
            for kind, windows in windows_by_kind.items()
        ],
    )
    columns = [
        "kind",
        "sensor",
        "n_windows",
        "n_counted",
        "total_counted",
        "n_late",
        "total_late",
    ]
    return (
        union_all(df.toDF(*columns) for df in job_metrics)
        .groupBy("kind", "sensor")
        .sum()
        .toDF(*columns)
    )


def export_window_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = 0,
    size: int = 10,
    event_times: bool = True,
) -> DataFrame:
    """Replay the late data job over the archive and export its window summaries and late readings as text."""
    windows = tumbling(size)
    flagged_readings = windows.assign(
        with_arrival_watermark(load_readings(spark, data_dir), delay)
    ).withColumn("late", is_closed())
    results = late_side_output(flagged_readings, windows, event_times=event_times)
    lines = results.select(format_late_data(event_times).alias("result_line"))
    return write_results(
        lines,
        resolve_output_folder(spark, "export_window_lines", output),
        F.col("result_line"),
    )


def late_correction_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = 0,
    size: int = 10,
) -> DataFrame:
    """Aggregate on-time readings into the window table, then upsert corrections from late readings.

    Each run ingests only new readings, resuming from the previous watermark. They are written to
    `readings`, partitioned into `late=true` and `late=false`, and merged in two commits that
    rewrite only the affected days. Rerunning on the same readings is idempotent.
    """
    windows = tumbling(size)
    folder = resolve_output_folder(spark, "late_correction_upsert", output)
    (folder / "settings").require_unchanged(delay=require_delay(delay), size=size)
    ingestion_log = IngestionLog(
        folder / "readings", "readings", ["late"], watermark=f"max(t) - {delay}"
    )

    def flag_late_readings(batch: IngestedBatch) -> DataFrame:
        watermarked = with_arrival_watermark(
            batch.rows, delay, inherited=ingestion_log.greatest("watermark")
        )
        return windows.assign(watermarked).select(
            *batch.rows.columns, is_closed().alias("late")
        )

    ingestion_log.take_in(data_dir, usable_readings, flag_late_readings)
    table = DailyTable(folder / "windows")
    for version, is_late in list(product(ingestion_log.versions(), (False, True)))[
        table.n_changes() :
    ]:
        partial_aggregates = summarize_windows(
            ingestion_log.read([version]).filter(F.col("late") == is_late), windows
        )
        increments = partial_aggregates.withColumn("n_late", F.col("n") * int(is_late))
        merge_windows(
            table, increments, ["sensor", "window_start"], {**MEASURES, "n_late": F.sum}
        )
    change_expr = (
        "CASE n_late WHEN 0 THEN 'unchanged' WHEN n THEN 'inserted' ELSE 'updated' END"
    )
    return table.read().drop(DAY_COLUMN).selectExpr("*", f"{change_expr} AS change")
