"""Streaming jobs that route incoming values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.sources.streams import stream_table
from tidemark.streaming.routing import NumberRoutingStream


def route_numbers_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming token to its route's output, and return the union of all three outputs."""
    job = NumberRoutingStream(
        resolve_output_folder(spark, "route_numbers_stream", output)
    )
    return job.run_to_end(stream_table(spark, data_dir, "number_lines"))
