"""Schemas and loaders for stored feeds. Each feed is a Parquet file or folder `<name>.parquet` in a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.functions.time import epoch_seconds
from tidemark.operators.parsing import usable_readings
from tidemark.sinks.tables import ResultTable

LINES_SCHEMA = "seq BIGINT, line STRING"

SCHEMAS = {
    "readings": "seq BIGINT, sensor STRING, t BIGINT, val INT",
    "reading_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "number_lines": LINES_SCHEMA,
    "pair_deliveries": "seq BIGINT, account STRING, val INT",
    "saved_state": "account STRING, checkpoint_id BIGINT, n BIGINT, total BIGINT",
    "submissions": (
        "submission_id BIGINT, scenario STRING, input_text STRING, parallelism INT, delay_sec BIGINT, run_mode STRING"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
}

_MIN_BYTES_PER_TASK = 128 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return a feed's location. For `readings`, `data_dir` may also be the output folder of `ingest_readings`."""
    location = Folder(spark, data_dir) / f"{name}.parquet"
    ingested = ResultTable(Folder(spark, data_dir) / "rows")
    if name == "readings" and not location.exists() and ingested.exists():
        return (
            ingested.folder
            if {"seq", "sensor", "t", "val"} <= set(ingested.read().columns)
            else location
        )
    return location


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )
    return df.select(*[field.split()[0] for field in SCHEMAS[name].split(",")])


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed that is expensive to parse, repartitioning it if needed for parallelism."""
    return repartition_if_few_splits(
        load_table(spark, data_dir, name), table_location(spark, data_dir, name)
    )


def repartition_if_few_splits(df: DataFrame, location: Folder) -> DataFrame:
    """Repartition a single-file input if Spark would read it with at most half of the cores.

    Each task reads whole row groups and at least 4 MB. Folder inputs are never repartitioned here.
    """
    if not location.is_file():
        return df
    size = location.size()
    cores = location.spark.sparkContext.defaultParallelism
    target_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
    read_tasks = min(math.ceil(size / _MIN_SPLIT_BYTES), location.row_groups())
    return (
        df.repartition(target_partitions)
        if 0 < 2 * read_tasks <= target_partitions
        else df
    )


def estimate_read_tasks(location: Folder) -> int:
    """Estimate how many tasks can read `location` in parallel (at least one)."""
    return location.size() // _MIN_SPLIT_BYTES + 1 if location.exists() else 1


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived readings that have no missing fields and a valid timestamp."""
    return usable_readings(load_table(spark, data_dir, "readings"))


def events_as_readings(events: DataFrame) -> DataFrame:
    """Drop events without a timestamp and add `t` and `val` columns. `val` is null for NaN or infinite values."""
    finite_value = F.expr("if(abs(value) < double('Infinity'), value, NULL)")
    return events.filter("ts IS NOT NULL").withColumns(
        {"t": epoch_seconds("ts"), "val": finite_value}
    )
