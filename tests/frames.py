"""Helpers that build small DataFrames and Parquet files from Python rows."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import LINES_SCHEMA, SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    rows, fields = list(rows), [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with the rows in random order, since no operator may rely on input order."""
    rows = list(rows)
    return spark.createDataFrame(
        create_arrow_table(random.Random(0).sample(rows, len(rows)), schema), schema
    )


def create_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, SCHEMAS["readings"])


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(lines), LINES_SCHEMA)


def write_feeds(data_dir: Path, **feeds: Iterable[tuple]) -> str:
    """Write one Parquet file per feed to `data_dir`. Omitted feeds are written as empty tables."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(feeds.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_text_lines(folder: str | Path) -> list[str]:
    """Read all lines from the Spark part files under `folder`, skipping drafts."""
    files = [
        file
        for file in sorted(Path(folder).rglob("part-*"))
        if "_draft" not in str(file)
    ]
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]
