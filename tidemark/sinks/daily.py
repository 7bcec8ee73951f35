"""A day-partitioned table that supports overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.folder import Folder
from tidemark.sinks.tables import (
    SUMMARY_FILE,
    VersionedTable,
    reader_from_summary,
    write_and_measure,
)

DAY_COLUMN = "day_no"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition_filter(days: Iterable[int | None]) -> Column:
    """Build a null-safe predicate for `day_no` in `days` that allows partition pruning."""
    days = set(days)
    return F.coalesce(F.col(DAY_COLUMN).isin(*(days - {None})), F.lit(False)) | (
        F.isnull(DAY_COLUMN) & F.lit(None in days)
    )


def collect_distinct_days(df: DataFrame) -> set[int | None]:
    """Collect the distinct `day_no` values to the driver. The result has only one value per day partition."""
    return {day for (day,) in df.select(DAY_COLUMN).distinct().collect()}


class DailyTable:
    """A table whose `day_no=N` partitions expose exactly the current rows to any reader.

    Each commit is fully staged in a sibling folder, and its partitions are then renamed into place.
    If a run is interrupted during the renames, the next access to the table completes them.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._changes = VersionedTable(folder.sibling(f"_changes-to-{folder.name}"))

    def n_changes(self) -> int:
        """Return the number of commits, first completing the latest one if it was interrupted."""
        versions = self._changes.versions()
        if versions:
            self._swap_in(versions[-1])
        return len(versions)

    def read(self) -> DataFrame:
        if not (n_changes := self.n_changes()):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        reader, columns = reader_from_summary(
            self.folder.spark, self._changes.summary(n_changes - 1)
        )
        return reader.parquet(self.folder.path).selectExpr(*columns)

    def days(self) -> set[int | None]:
        self.n_changes()
        values = [
            name.removeprefix(f"{DAY_COLUMN}=")
            for name in self.folder.names()
            if name.startswith(f"{DAY_COLUMN}=")
        ]
        return {None if value == _NULL_PARTITION else int(value) for value in values}

    def replace_days(self, df: DataFrame, days: Iterable[int | None] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `days`."""
        version = self.n_changes()
        if not version and self.folder.names():
            raise FileExistsError(
                f"{self.folder} holds something other than an earlier result"
            )
        with self._changes.location(version).publishing() as staging_dir:
            # Rebalancing keeps the file count per day low and lets Spark split skewed partitions.
            staging_dir.write_json(
                SUMMARY_FILE,
                write_and_measure(
                    df.hint("rebalance", DAY_COLUMN), staging_dir, [DAY_COLUMN]
                ),
            )
            for day in days:
                (
                    staging_dir
                    / f"{DAY_COLUMN}={_NULL_PARTITION if day is None else day}"
                ).create()
        self._swap_in(version)

    def _swap_in(self, version: int) -> None:
        commit_dir = self._changes.location(version)
        superseded_dir = (
            self.folder.sibling("_superseded") / f"{self.folder.name}-{version}"
        )
        self.folder.create()
        for name in commit_dir.names():
            if name.startswith(f"{DAY_COLUMN}="):
                if (self.folder / name).exists():
                    (self.folder / name).move_to(superseded_dir / name)
                (commit_dir / name).move_to(self.folder / name)
