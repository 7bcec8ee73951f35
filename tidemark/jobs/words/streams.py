"""Streaming word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.operators.parsing import tokenize_words
from tidemark.sources.streams import stream_table
from tidemark.streaming.keyed import WordCountStream
from tidemark.streaming.native import UpsertStream


def wordcount_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a word's updated count for every occurrence."""
    job = WordCountStream(resolve_output_folder(spark, "wordcount_stream", output))
    return job.run_to_end(stream_table(spark, data_dir, "text_lines"))


def wordcount_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each word's current count and the `seq` of the latest line containing it."""
    counts = (
        tokenize_words(stream_table(spark, data_dir, "text_lines"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.max("seq").alias("last_seq"))
    )
    return UpsertStream(
        resolve_output_folder(spark, "wordcount_upsert_stream", output), ["word"]
    ).run_to_end(counts)
