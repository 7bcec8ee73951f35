"""Batch jobs that parse raw lines and documents into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import Folder, resolve_output_folder
from tidemark.functions.time import utc_day
from tidemark.operators import parsing
from tidemark.operators.unions import union_tagged
from tidemark.sinks.results import write_rows
from tidemark.sources.lines import load_lines, read_text_files
from tidemark.sources.tables import load_readings, load_text_table


def ingest_text_files(
    spark: SparkSession, text_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the non-blank lines from a folder of text files, numbered in order of file name and position."""
    lines = read_text_files(spark, text_dir).withColumnRenamed("seq", "line_no")
    return write_rows(
        lines, resolve_output_folder(spark, "ingest_text_files", output) / "rows"
    )


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into its non-blank lines, numbered from 1."""
    return parsing.split_lines(
        load_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def ingest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse reading lines into a table with an `event_time` column, partitioned by UTC event date."""
    readings = parsing.assign_event_time(
        parsing.parse_readings(load_lines(spark, data_dir, "reading_lines"))
    )
    # Rebalance to avoid many small files per day and to let Spark split skewed partitions.
    rebalanced = readings.withColumn("day", utc_day("t")).hint("rebalance", "day")
    return write_rows(
        rebalanced,
        resolve_output_folder(spark, "ingest_readings", output) / "rows",
        ["day"],
    ).drop("day")


def ingest_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse account lines into a table with `account` and `val` columns."""
    pairs = parsing.parse_key_values(load_lines(spark, data_dir, "pair_lines"))
    return write_rows(
        pairs, resolve_output_folder(spark, "ingest_pairs", output) / "rows"
    )


def quarantine_reading_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route reading lines to 'usable' or 'quarantine', and return the quarantined rows with reasons."""
    validated = parsing.validate_reading_lines(
        load_lines(spark, data_dir, "reading_lines", keep_blank=True)
    )
    return _quarantine_invalid_rows(
        validated, resolve_output_folder(spark, "quarantine_reading_lines", output)
    )


def quarantine_pair_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route account lines to 'usable' or 'quarantine', and return the quarantined rows with reasons."""
    validated = parsing.validate_pair_lines(
        load_lines(spark, data_dir, "pair_lines", keep_blank=True)
    )
    return _quarantine_invalid_rows(
        validated, resolve_output_folder(spark, "quarantine_pair_lines", output)
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived readings with the parsed raw feed, keeping duplicates and tagging the source in `feed`."""
    parsed = parsing.parse_readings(load_lines(spark, data_dir, "reading_lines"))
    return union_tagged(
        {"archive": load_readings(spark, data_dir), "lines": parsed}, "feed"
    )


def _quarantine_invalid_rows(validated: DataFrame, output: Folder) -> DataFrame:
    routed = validated.selectExpr(
        "seq", "line", "reason", "if(reason IS NULL, 'usable', 'quarantine') AS route"
    )
    return (
        write_rows(routed, output / "rows", ["route"])
        .filter("route = 'quarantine'")
        .drop("route")
    )
