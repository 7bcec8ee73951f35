"""Streaming sessionization jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.operators.parsing import parse_readings, usable_readings
from tidemark.operators.reports import lower_median
from tidemark.operators.sessions import DEFAULT_GAP
from tidemark.operators.watermarks import DEFAULT_DELAY
from tidemark.sources.streams import replay_in_order
from tidemark.sources.tables import load_readings
from tidemark.streaming.progress import is_closed_by
from tidemark.streaming.windows import SessionStream


def session_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    gap: int = DEFAULT_GAP,
    event_times: bool = True,
    final: bool = True,
) -> DataFrame:
    """Append each sensor's sessions as the watermark passes them, dropping late readings."""
    job = SessionStream(
        resolve_output_folder(spark, "session_stream", output), gap, delay, event_times
    )
    return job.run_to_end(
        parse_readings(replay_in_order(data_dir, "reading_lines", job.folder)), final
    )


def session_handover_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: int = DEFAULT_DELAY,
    gap: int = DEFAULT_GAP,
    last_history_seq: int | None = None,
    final: bool = True,
) -> DataFrame:
    """Backfill historical sessions in one batch, then stream from the resulting watermark and open sessions.

    The backfill ends at `last_history_seq`, which defaults to the lower median of `seq`. A resumed
    job reuses its saved cutoff. `n_history` counts a session's readings up to and including the cutoff.
    """
    job = SessionStream(
        resolve_output_folder(spark, "session_handover_stream", output),
        gap,
        delay,
        event_times=False,
    )
    cutoff_folder = job.folder / "handover"
    if not job.is_backfilled():
        readings = load_readings(spark, data_dir)
        cutoff_folder.settle(
            lower_median(readings, "seq")
            if last_history_seq is None
            else last_history_seq
        )
        job.backfill(readings.filter(F.col("seq") <= F.lit(cutoff_folder.settled())))
    stream_df = usable_readings(
        replay_in_order(data_dir, "readings", job.folder, after=cutoff_folder.settled())
    )
    emitted_by = F.when(
        is_closed_by(job.progress.before(0).watermark(delay)), "backfill"
    ).otherwise("stream")
    return job.run_to_end(stream_df, final).withColumn("emitted_by", emitted_by)
