"""Batch jobs that route values and reconcile the outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_routed_number
from tidemark.operators.parsing import split_tokens
from tidemark.operators.routing import route_numbers, summarize_routes
from tidemark.sinks.results import write_results
from tidemark.sources.lines import load_lines


def route_numbers_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tokens partitioned by route in a single pass, and export the combined result lines."""
    routed = _load_routed_tokens(spark, data_dir).withColumn(
        "result_line", format_routed_number()
    )
    return write_results(
        routed,
        resolve_output_folder(spark, "route_numbers_batch", output),
        F.col("result_line"),
        ["route"],
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's token count, line count, value range and exact sum for reconciliation."""
    return summarize_routes(load_lines(spark, data_dir, "number_lines"))


def invalid_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each invalid token, with the first and last line it appears in."""
    return (
        _load_routed_tokens(spark, data_dir)
        .filter("num IS NULL")
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _load_routed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_numbers(split_tokens(load_lines(spark, data_dir, "number_lines")))
