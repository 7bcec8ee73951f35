"""Incremental feed ingestion that loads each new row once, even if source files are copied or rewritten."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.sinks.tables import SUMMARY_FILE, AppendTable, write_and_measure
from tidemark.sources.tables import SCHEMAS, table_location

_SOURCES_FILE = "_sources.json"


class IngestedBatch(NamedTuple):
    """New rows and the total size of their source files in bytes."""

    rows: DataFrame
    size: int


class IngestionLog(AppendTable):
    """A job's private copy of a feed, with one version per ingested batch of new files.

    Args:
        in_order: Whether new rows must have a greater `seq` than all previously ingested rows.
        measures: SQL aggregates to record in each version's summary.
    """

    def __init__(
        self,
        folder: Folder,
        feed: str,
        partition_by: Sequence[str] = (),
        in_order: bool = True,
        **measures: str,
    ) -> None:
        super().__init__(folder, partition_by, last_seq="max(seq)", **measures)
        self.feed = feed
        self.in_order = in_order

    def greatest(self, measure: str) -> int | None:
        """Return the maximum value of `measure` across all ingested batches."""
        values = [self.summary(version)[measure] for version in self.versions()]
        return max((value for value in values if value is not None), default=None)

    def take_in(
        self,
        data_dir: str,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[IngestedBatch], DataFrame],
    ) -> None:
        """Ingest the feed's new rows that pass `row_filter`. `transform` may reorder them and add columns.

        Previously ingested files are skipped. Rows identical to one in an earlier batch are dropped as duplicates.
        """
        spark = self.folder.spark
        versions = self.versions()
        ingested_files = {
            tuple(file)
            for version in versions
            for file in self.location(version).read_json(_SOURCES_FILE)
        }
        location = table_location(spark, data_dir, self.feed)
        new_files = [
            file for file in location.data_files() if file not in ingested_files
        ]
        if versions and not new_files:
            return
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in new_files
        ]
        df = row_filter(spark.read.schema(SCHEMAS[self.feed]).parquet(*escaped_paths))
        if versions:
            df = self._without_repeats(df)
            if df.isEmpty():
                return
        with self.location(len(versions)).publishing() as staging_dir:
            transformed_df = transform(
                IngestedBatch(df, sum(file.size for file in new_files))
            )
            staging_dir.write_json(
                SUMMARY_FILE,
                write_and_measure(
                    transformed_df, staging_dir, self.partition_by, **self.measures
                ),
            )
            staging_dir.write_json(_SOURCES_FILE, new_files)
            self.seal(staging_dir)

    def seal(self, staging_dir: Folder) -> None:
        """Hook for subclasses to finalize a staged batch before it is committed."""

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        high_watermark = self.greatest("last_seq")
        min_seq = df.agg(F.min("seq")).first()[0]
        if high_watermark is None or min_seq is None or min_seq > high_watermark:
            return df
        ingested_df = (
            self.read()
            .filter(F.col("seq") >= min_seq)
            .select(F.struct(*df.columns).alias("_taken"))
            .distinct()
        )
        overlap_df = df.filter(F.col("seq") <= high_watermark).distinct()
        late_df = overlap_df.join(
            ingested_df, F.struct(*df.columns) == F.col("_taken"), "left_anti"
        )
        if not self.in_order:
            return df.filter(F.col("seq") > high_watermark).union(late_df)
        if late_row := late_df.first():
            raise ValueError(
                f"{self.feed} must grow in seq order, but {late_row.seq} came after {high_watermark}"
            )
        return df.filter(F.col("seq") > high_watermark)
