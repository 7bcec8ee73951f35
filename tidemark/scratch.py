"""Compressed temporary storage for intermediate results, with eager cleanup.

By default, Spark keeps shuffle files and checkpoints until garbage collection finds them
unreferenced, so disk usage accumulates across consecutive runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.folder import resolve_output_folder
from tidemark.session import MATERIALIZER

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Make `materialize` in this thread write compressed Parquet tables that are removed on exit.

    Each table gets a new subfolder of the shared folder. DataFrames that read them are invalid after exit.
    """
    with short_lived_shuffles(spark), ExitStack() as cleanup:

        def materialize_to_parquet(df: DataFrame) -> DataFrame:
            table_dir = resolve_output_folder(spark, "scratch", None)
            cleanup.callback(table_dir.withdraw)
            with table_dir.publishing() as staging_dir:
                df.write.parquet(staging_dir.path, compression="zstd")
            return df.sparkSession.read.schema(df.schema).parquet(table_dir.path)

        cleanup.callback(MATERIALIZER.reset, MATERIALIZER.set(materialize_to_parquet))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    The setting is session-wide, so only the outermost block changes and restores it.
    """
    with ExitStack() as cleanup:
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            cleanup.callback(spark.conf.set, SHUFFLE_CLEANUP_SETTING, previous_value)
        yield
