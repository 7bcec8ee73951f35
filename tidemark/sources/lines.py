"""Load lines from a table, text files or a string as `seq` and `line` columns, numbered in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.functions.text import WHITESPACE, is_blank
from tidemark.operators.parsing import split_lines
from tidemark.operators.skew import lookup_join
from tidemark.session import materialize
from tidemark.sources.tables import load_text_table, table_location


def load_lines(
    spark: SparkSession, data_dir: str, name: str, keep_blank: bool = False
) -> DataFrame:
    """Load the table `<name>.parquet`, falling back to the text files in the folder `<name>`."""
    text_dir = Folder(spark, data_dir) / name
    if not table_location(spark, data_dir, name).exists() and text_dir.exists():
        return read_text_files(spark, text_dir.path, keep_blank)
    return load_text_table(spark, data_dir, name)


def lines_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location that `load_lines` reads from."""
    location = table_location(spark, data_dir, name)
    return location if location.exists() else Folder(spark, data_dir) / name


def read_text_files(
    spark: SparkSession, path: str, keep_blank: bool = False
) -> DataFrame:
    """Read UTF-8 lines, skipping blanks unless `keep_blank`. `seq` starts at 1, ordered by file name and position."""
    return number_lines(lines_with_file_metadata(spark.read.text(path), keep_blank))


def lines_with_file_metadata(text_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Select `file`, `split` and `line` from a batch or streaming text source, skipping blanks unless `keep_blank`."""
    return text_df.filter(F.lit(keep_blank) | ~is_blank("value")).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def number_lines(df: DataFrame, last_seq: int = 0) -> DataFrame:
    """Assign a consecutive `seq` from `last_seq + 1`. `df` must have file metadata and still be in read order.

    Large files are read in splits by many tasks. Row IDs are consecutive within a split, so
    each split needs only one offset. Offsets are computed from one row per split, the same size
    as the listing Spark already holds, so the lines themselves are not shuffled.
    """
    lines = materialize(df.withColumn("seq", F.monotonically_increasing_id()))
    file_name = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    offsets = (
        lines.groupBy("file", "split")
        .agg(F.min("seq").alias("first_id"), F.count("*").alias("n"))
        .withColumn("so_far", F.sum("n").over(Window.orderBy(file_name, "split")))
        .selectExpr(
            "file", "split", f"{last_seq + 1} + so_far - n - first_id AS offset"
        )
    )
    return lookup_join(lines, offsets, ["file", "split"]).selectExpr(
        "seq + offset AS seq", "line"
    )


def lines_from_string(spark: SparkSession, text: str) -> DataFrame:
    """Return the non-blank lines of `text`. Raise ValueError if there are none."""
    if not text.strip(WHITESPACE):
        raise ValueError("input must not be empty")
    text_df = spark.range(0, 1, 1, 1).select(F.lit(text).alias("text"))
    return split_lines(text_df).selectExpr("bigint(line_no) AS seq", "line")
