"""Streaming tumbling and sliding window jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.operators.parsing import parse_readings, usable_readings
from tidemark.operators.summaries import WINDOW_BOUNDS
from tidemark.operators.unions import union_tagged
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.operators.windows import sliding, tumbling, summarize_windows
from tidemark.sources.streams import replay_in_order, stream_table
from tidemark.sources.tables import events_as_readings
from tidemark.streaming.native import RelaxedTumblingStream, UpsertStream
from tidemark.streaming.windows import (
    UnionWindowStream,
    WindowAverageStream,
    WindowStream,
)


def tumbling_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
    event_times: bool = True,
    final: bool = True,
) -> DataFrame:
    """Append each sensor's tumbling window summaries as the watermark passes them, dropping late readings."""
    job = WindowStream(
        resolve_output_folder(spark, "tumbling_stream", output),
        tumbling(size),
        delay,
        event_times,
    )
    return job.run_to_end(
        parse_readings(replay_in_order(data_dir, "reading_lines", job.folder)), final
    )


def sliding_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 20,
    slide: int = 10,
    event_times: bool = True,
    final: bool = True,
) -> DataFrame:
    """Append each sensor's sliding window summaries. A reading contributes only to windows that are still open."""
    job = WindowStream(
        resolve_output_folder(spark, "sliding_stream", output),
        sliding(size, slide),
        delay,
        event_times,
    )
    return job.run_to_end(
        parse_readings(replay_in_order(data_dir, "reading_lines", job.folder)), final
    )


def tumbling_relaxed_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
    final: bool = True,
) -> DataFrame:
    """Compute tumbling window summaries at lower cost. On-time readings are always included; late ones may be."""
    job = RelaxedTumblingStream(
        resolve_output_folder(spark, "tumbling_relaxed_stream", output), size, delay
    )
    return job.run_to_end(
        usable_readings(replay_in_order(data_dir, "readings", job.folder)), final
    )


def union_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
    final: bool = True,
) -> DataFrame:
    """Union the archive and raw feed, and append each tumbling window summary once both watermarks pass it."""
    folder = resolve_output_folder(spark, "union_windows_stream", output)
    job = UnionWindowStream(folder, ["archive", "lines"], tumbling(size), delay)
    feeds = {
        "archive": usable_readings(replay_in_order(data_dir, "readings", folder)),
        "lines": parse_readings(replay_in_order(data_dir, "reading_lines", folder)),
    }
    return job.run_to_end(union_tagged(feeds, "feed"), final).drop("window_end")


def window_running_average_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    size: int = 10,
    final: bool = True,
) -> DataFrame:
    """Append each closed tumbling window's sum with the sensor's running average of those sums."""
    job = WindowAverageStream(
        resolve_output_folder(spark, "window_running_average_stream", output),
        size,
        delay,
    )
    return job.run_to_end(
        usable_readings(replay_in_order(data_dir, "readings", job.folder)), final
    )


def events_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 7200,
    slide: int = 3600,
) -> DataFrame:
    """Upsert sliding window summaries per event type. Late events always update their windows."""
    events = events_as_readings(stream_table(spark, data_dir, "events"))
    job = UpsertStream(
        resolve_output_folder(spark, "events_sliding_stream", output),
        ["event_type", *WINDOW_BOUNDS],
    )
    return job.run_to_end(
        summarize_windows(events, sliding(size, slide), ["event_type"])
    )
