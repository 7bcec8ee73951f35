"""Streaming jobs that compute running averages over account feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.operators.keyed import newest_state
from tidemark.operators.parsing import parse_key_values, drop_incomplete_pairs
from tidemark.sources.streams import replay_in_order
from tidemark.sources.tables import load_table
from tidemark.streaming.keyed import RunningAverageStream


def running_average_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the account's running count, sum and average for every incoming line."""
    job = RunningAverageStream(
        resolve_output_folder(spark, "running_average_stream", output)
    )
    return job.run_to_end(
        parse_key_values(replay_in_order(data_dir, "pair_lines", job.folder))
    )


def resume_running_average_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the running averages from saved state, on a feed with at-least-once delivery."""
    initial_state = newest_state(load_table(spark, data_dir, "saved_state"))
    job = RunningAverageStream(
        resolve_output_folder(spark, "resume_running_average_stream", output),
        initial_state,
        redelivery=True,
    )
    return job.run_to_end(
        drop_incomplete_pairs(replay_in_order(data_dir, "pair_deliveries", job.folder))
    ).drop("result_line")
