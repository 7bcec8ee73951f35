"""File-based tables with overwrite, append and upsert semantics.

Every write is staged in a hidden folder and committed with a single rename, so a failed write
leaves the previous data readable. Writing a version that already exists is a no-op, which makes
micro-batch retries and repeated loads idempotent. A run removes only the versions it wrote
itself. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.folder import Folder
from tidemark.operators.scan import Aggregates
from tidemark.session import materialize

SUMMARY_FILE = "_summary.json"

_VERSION = "version"


def write_and_measure(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    compression: str | None = None,
    **measures: str,
) -> dict:
    """Write `df` to a new folder. Return its `schema`, row count (`rows`) and the SQL aggregates in `measures`."""
    observation = Observation()
    aggregates = [
        F.expr(sql).alias(name)
        for name, sql in {"rows": "count(*)", **measures}.items()
    ]
    writer = (
        df.observe(observation, *aggregates)
        .write.format(file_format)
        .partitionBy(list(partition_by))
    )
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.save(folder.path)
    return {**observation.get, "schema": df.schema.jsonValue()}


def reader_from_summary(
    spark: SparkSession, summary: Mapping
) -> tuple[DataFrameReader, list[str]]:
    """Return a reader with the summary's schema, and the quoted column names in their original order."""
    schema = StructType.fromJson(summary["schema"])
    return spark.read.schema(schema), [f"`{name}`" for name in schema.names]


class ResultTable:
    """A table that is fully overwritten on each write. Its path exposes exactly the current rows to any reader."""

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.folder = folder
        self.partition_by = partition_by
        self.file_format = file_format

    def exists(self) -> bool:
        return (self.folder / SUMMARY_FILE).exists()

    def replace(self, df: DataFrame, compression: str | None = None) -> None:
        if not self.exists() and self.folder.names():
            raise FileExistsError(
                f"{self.folder} holds something other than an earlier result"
            )
        with self.folder.publishing(supersede=True) as staging_dir:
            staging_dir.write_json(
                SUMMARY_FILE,
                write_and_measure(
                    df, staging_dir, self.partition_by, self.file_format, compression
                ),
            )

    def read(self) -> DataFrame:
        reader, columns = reader_from_summary(
            self.folder.spark, self.folder.read_json(SUMMARY_FILE)
        )
        return reader.load(self.folder.path, self.file_format).selectExpr(*columns)

    def count(self) -> int:
        """Return the row count recorded at write time."""
        return self.folder.read_json(SUMMARY_FILE)["rows"]


class VersionedTable:
    """A table stored as numbered versions, each optionally partitioned by `partition_by`.

    Each version's `summary` holds its row count (`rows`) and the SQL aggregates in `measures`.
    """

    prefix = f"{_VERSION}="

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **measures: str,
    ) -> None:
        self.folder = folder
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.measures = measures
        self._summaries: dict[int, dict] = {}
        self._written_here: dict[int, Folder] = {}

    def location(self, version: int) -> Folder:
        return self.folder / f"{self.prefix}{version}"

    def has(self, version: int) -> bool:
        return version in self._summaries or self.location(version).exists()

    def versions(self) -> list[int]:
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(self.prefix))
            for name in names
            if name.startswith(self.prefix)
        )

    def newest_version(self) -> int:
        return self._written_versions()[-1]

    def summary(self, version: int) -> dict:
        if version not in self._summaries:
            self._summaries[version] = self.location(version).read_json(SUMMARY_FILE)
        return self._summaries[version]

    def expire(self, before: int, keep: Iterable[int] = ()) -> None:
        """Remove versions older than `before`, except those in `keep` or not written by this instance."""
        for version in [
            version for version in self._written_here.keys() - keep if version < before
        ]:
            self._written_here.pop(version).withdraw()
            del self._summaries[version]

    def _written_versions(self) -> list[int]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return versions

    def _write(self, df: DataFrame, version: int) -> None:
        location = self.location(version)
        with location.publishing() as staging_dir:
            summary = write_and_measure(
                df, staging_dir, self.partition_by, self.file_format, **self.measures
            )
            summary["rows_so_far"] = self._rows_before(version) + summary["rows"]
            staging_dir.write_json(SUMMARY_FILE, summary)
        self._summaries[version], self._written_here[version] = summary, location

    def _rows_before(self, version: int) -> int:
        prior_versions = (
            [version - 1]
            if self.has(version - 1)
            else [v for v in self.versions() if v < version]
        )
        return self.summary(prior_versions[-1])["rows_so_far"] if prior_versions else 0

    def _read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, adding a `version` column."""
        reader, columns = reader_from_summary(
            self.folder.spark, self.summary(versions[-1])
        )
        paths = [self.location(version).path for version in versions]
        if len(versions) == 1:
            return reader.load(paths[0], self.file_format).selectExpr(
                *columns, f"{versions[0]} AS {_VERSION}"
            )
        return reader.load(
            paths, self.file_format, basePath=self.folder.path
        ).selectExpr(*columns, _VERSION)


class SnapshotTable(VersionedTable):
    """A state table in which each version is a full snapshot.

    Subfolders are named `vN` so that partition discovery does not treat them as partitions of one table.
    """

    prefix = "v"

    def replace(self, df: DataFrame, version: int) -> None:
        """Write `df` as a new snapshot, retaining the previous version in case the micro-batch is retried."""
        if not self.has(version):
            self._write(df, version)
        self.expire(before=version - 1)

    def read(self, version: int | None = None) -> DataFrame:
        return self._read([self.newest_version() if version is None else version]).drop(
            _VERSION
        )


class AppendTable(VersionedTable):
    """An append-only table that is the union of its versions, one per micro-batch."""

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append `df` unless `version` already exists, and return that version's stored rows."""
        if not self.has(version):
            self._write(df, version)
        return self._read([version]).drop(_VERSION)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        return self._read(versions or self._written_versions()).drop(_VERSION)

    def count(self) -> int:
        """Return the total row count across versions, as recorded at write time."""
        return self.summary(self.newest_version())["rows_so_far"]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated in consecutive versions starting at 0.

    Every eighth version is a full snapshot, and the others are deltas holding only changed rows.
    Most writes therefore scale with the size of the change, and a read merges at most eight versions.
    """

    FULL_EVERY = 8

    def __init__(self, folder: Folder, keys: Sequence[str]) -> None:
        super().__init__(folder)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return self._newest(self._history(self.newest_version()))

    def lookup(self, keys_df: DataFrame, version: int) -> DataFrame:
        """Return the rows for the keys in `keys_df`, as of `version`."""
        history = self._history(version)
        lookup_keys = keys_df.select(
            *[F.col(key).alias(f"_wanted_{key}") for key in self.keys]
        ).distinct()
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in self.keys
        ]
        return self._newest(history.join(lookup_keys, join_condition, "left_semi"))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace the rows in `changes`, which must have one row per key."""
        if self.has(version):
            return
        self._require_predecessor(version)
        if version > 0 and version % self.FULL_EVERY == 0:
            changes = self._newest(
                self._history(version - 1).unionByName(
                    changes.withColumn(_VERSION, F.lit(version))
                )
            )
        self._write(changes, version)
        self.expire(before=version - version % self.FULL_EVERY - self.FULL_EVERY)

    def accumulate(
        self, increments: DataFrame, aggregates: Aggregates, version: int
    ) -> None:
        """Aggregate `increments` with the stored rows for the same keys, and upsert the result."""
        if self.has(version):
            return
        self._require_predecessor(version)
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        changes = increments.groupBy(*self.keys).agg(*agg_exprs)
        if version > 0:
            changes = materialize(changes)
            changes = (
                changes.unionByName(self.lookup(changes, version - 1))
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.upsert(changes, version)

    def _require_predecessor(self, version: int) -> None:
        if version != 0 and not self.has(version - 1):
            raise ValueError(
                f"version {version} of {self.folder} needs version {version - 1} first"
            )

    def _history(self, version: int) -> DataFrame:
        return self._read(range(version - version % self.FULL_EVERY, version + 1))

    def _newest(self, history: DataFrame) -> DataFrame:
        value_columns = [
            name for name in history.columns if name not in (*self.keys, _VERSION)
        ]
        latest_values = [
            F.expr(f"max_by(`{name}`, {_VERSION}) AS `{name}`")
            for name in value_columns
        ]
        return history.groupBy(*self.keys).agg(*latest_values)
