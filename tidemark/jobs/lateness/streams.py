"""Streaming jobs that capture late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.operators.parsing import parse_readings
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.sources.streams import replay_in_order
from tidemark.streaming.routing import TriageStream
from tidemark.streaming.windows import LateDataStream


def late_data_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = 0,
    size: int = 10,
    event_times: bool = True,
    final: bool = True,
) -> DataFrame:
    """Append tumbling window summaries of on-time readings, and route late readings to a side output."""
    job = LateDataStream(
        resolve_output_folder(spark, "late_data_stream", output),
        size,
        delay,
        event_times,
    )
    return job.run_to_end(
        parse_readings(replay_in_order(data_dir, "reading_lines", job.folder)), final
    )


def triage_readings_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
) -> DataFrame:
    """Route each line to the on-time, late or invalid output. The invalid output keeps the raw line and reason."""
    job = TriageStream(
        resolve_output_folder(spark, "triage_readings_stream", output), size, delay
    )
    return job.run_to_end(replay_in_order(data_dir, "reading_lines", job.folder)).drop(
        "line", "reason"
    )
