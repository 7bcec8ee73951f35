"""Batch word count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_word_count
from tidemark.operators.reports import first_rows
from tidemark.operators.words import (
    count_document_words,
    count_words,
    frequent_words,
    running_word_counts,
)
from tidemark.sinks.results import write_results
from tidemark.sources.lines import load_lines
from tidemark.sources.tables import load_text_table


def wordcount_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the total count for each word, as rows and as text."""
    counts = count_words(load_lines(spark, data_dir, "text_lines")).withColumn(
        "result_line", format_word_count()
    )
    return write_results(
        counts,
        resolve_output_folder(spark, "wordcount_batch", output),
        F.col("result_line"),
    )


def tokenize_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word occurrence with its position and the word's running count."""
    return running_word_counts(load_lines(spark, data_dir, "text_lines"))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` most frequent words with their relative frequencies, breaking ties in code point order."""
    counts = count_words(load_lines(spark, data_dir, "text_lines"))
    total_count = counts.agg(F.sum("n")).scalar()
    return first_rows(counts, [-F.col("n"), "word"], k).withColumn(
        "share", F.col("n") / total_count
    )


def document_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence count and document frequency, per language."""
    return count_document_words(load_text_table(spark, data_dir, "documents"), ["lang"])


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate counts for words with a relative frequency of at least `share`, without counting every word."""
    return frequent_words(load_lines(spark, data_dir, "text_lines"), share)
