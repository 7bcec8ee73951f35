"""Feeds as Structured Streaming sources."""

from __future__ import annotations

import math
import time
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidemark.arguments import require_at_least
from tidemark.folder import DataFile, Folder
from tidemark.session import run_concurrently
from tidemark.sources.deliveries import IngestedBatch, IngestionLog
from tidemark.sources.lines import lines_with_file_metadata
from tidemark.sources.tables import (
    LINES_SCHEMA,
    SCHEMAS,
    table_location,
    repartition_if_few_splits,
)

DEFAULT_BATCHES = 2

_BYTES_PER_TASK = 128 * 1024 * 1024


def watch_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, oldest first.

    Without `files_per_batch`, each micro-batch reads up to about one full input partition per core.
    """
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def watch_text_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream non-blank lines from text files arriving in a folder, with the metadata `number_lines` needs."""
    return lines_with_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a stored feed in place, with no ordering guarantee."""
    # The file source requires a directory or a glob. The braces form a glob that also matches a single file.
    stream = watch_folder(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])
    return (
        repartition_if_few_splits(stream, table_location(spark, data_dir, name))
        if SCHEMAS[name] == LINES_SCHEMA
        else stream
    )


def replay_in_order(
    data_dir: str,
    name: str,
    folder: Folder,
    min_batches: int = DEFAULT_BATCHES,
    after: int | None = None,
) -> DataFrame:
    """Replay a stored feed as micro-batches in ascending `seq` order.

    Each call copies the feed's new rows (only those with `seq > after`, if given) to `folder/inbox`,
    range-partitioned by `seq`. New rows that arrive out of order raise an error. A larger feed
    produces more micro-batches rather than larger ones.
    """
    require_at_least("min_batches", min_batches, 1)
    spark = folder.spark
    inbox = _ReplayFolder(folder / "inbox" / name, name)
    files_per_batch = spark.sparkContext.defaultParallelism
    (folder / "inbox" / f"{name}-source").require_unchanged(data_dir=str(data_dir))

    def repartition_by_seq(batch: IngestedBatch) -> DataFrame:
        n_files = max(
            min_batches * files_per_batch, math.ceil(batch.size / _BYTES_PER_TASK)
        )
        # Include the row index so that a heavily duplicated record can be spread across several files.
        indexed_df = batch.rows.select("*", "_metadata.row_index")
        return indexed_df.repartitionByRange(n_files, "seq", "row_index").drop(
            "row_index"
        )

    inbox.take_in(
        data_dir,
        lambda df: df if after is None else df.filter(F.col("seq") > after),
        repartition_by_seq,
    )
    inbox.require_order()
    return watch_folder(
        spark, f"{inbox.folder}/{inbox.prefix}*", SCHEMAS[name], files_per_batch
    )


class _ReplayFolder(IngestionLog):
    """An ingestion log that sets modification times in replay order, because Spark's file source sorts by them."""

    def seal(self, staging_dir: Folder) -> None:
        files = sorted(staging_dir.data_files(), key=_file_sort_key)
        last_mtime = max(
            (file.modified for file in self.folder.data_files()),
            default=time.time_ns() // 10**6 - len(files),
        )
        names = [file.path.rpartition("/")[2] for file in files]
        mtime_updates = [
            partial(staging_dir.set_modified, name, millis)
            for millis, name in enumerate(names, last_mtime + 1)
        ]
        run_concurrently(staging_dir.spark, mtime_updates, at_once=16)

    def require_order(self) -> None:
        for earlier, later in pairwise(
            sorted(self.folder.data_files(), key=_file_sort_key)
        ):
            if earlier.modified >= later.modified:
                raise OSError(
                    f"{later.path} would be read out of seq order: its storage must keep file times as set"
                )


def _file_sort_key(file: DataFile) -> tuple[int, int]:
    """Return a file's ingestion version (0 while staged) and its range partition index."""
    *_, version_dir, name = file.path.split("/")
    return int(version_dir.partition("=")[2] or 0), int(name.split("-")[1])


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BYTES_PER_TASK,
        )
    return reader.option(
        "maxFilesPerTrigger", require_at_least("files_per_batch", files_per_batch, 1)
    )
