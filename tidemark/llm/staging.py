"""Staging of intermediate results that survive executor loss, and skew-resistant joins against them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.operators.skew import total_bytes_sql
from tidemark.session import materialize, materialize_and_measure, shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_PER_SALT = 256
_MIN_ROWS_PER_TASK = 50_000
_BROADCAST_BYTES = 1024 * 1024


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` to shared storage, truncating its lineage so Spark can delete shuffle files immediately."""
    with _enable_shuffle_cleanup(frame.sparkSession):
        # A DataFrame captures this setting at creation, so the one being executed must be created in this block.
        return materialize(frame.select("*"))


def stage_and_measure(
    frame: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `frame` and compute the SQL aggregates in `measures` in the same pass."""
    with _enable_shuffle_cleanup(frame.sparkSession):
        return materialize_and_measure(frame, **measures)


def materialize_and_coalesce(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame of narrow rows and coalesce it by row count to avoid many small downstream tasks."""
    staged, metrics = stage_and_measure(frame, n="count(*)")
    return _coalesce_by_row_count(staged, metrics["n"])


@contextmanager
def staged_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame for the duration of the `with` block and delete its files on exit."""
    folder = resolve_output_folder(frame.sparkSession, "staged", None)
    with folder.publishing() as temp_folder:
        frame.write.parquet(temp_folder.path)
    try:
        yield frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    finally:
        folder.withdraw()


def row_key(id_col: str, *content_cols: str | Column) -> Column:
    """Build a join key from the id and a content hash, so that it works with null or duplicate ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("variant")
    )


class GroupStats:
    """Staged per-group statistics, with one row per `key` and the group size in `n_rows`."""

    def __init__(self, stats_df: DataFrame, key: str, **measures: str) -> None:
        self.key = key
        staged, self.measures = stage_and_measure(
            stats_df,
            n="count(*)",
            rows="sum(n_rows)",
            largest="max(n_rows)",
            bytes=total_bytes_sql(stats_df),
            **measures,
        )
        self.facts = _coalesce_by_row_count(staged, self.measures["n"])

    def join(
        self, df: DataFrame, salt_col: str | Column, how: str = "inner"
    ) -> DataFrame:
        """Add the group statistics to `df` with an inner or left join.

        The statistics are broadcast if their measured size is small enough. Otherwise, hot keys with
        more than one task's even share of the rows are salted by `salt_col` into chunks of that size.
        There are fewer hot keys than tasks, which bounds the size of the hot-key broadcast.
        """
        if self.measures["bytes"] <= _BROADCAST_BYTES:
            return df.join(F.broadcast(self.facts), self.key, how)
        rows_per_salt = max(
            self.measures["rows"] / shuffle_partitions(df.sparkSession),
            _MIN_ROWS_PER_SALT,
        )
        if self.measures["largest"] <= rows_per_salt:
            return df.join(self.facts, self.key, how)
        n_salts = F.ceil(F.col("n_rows") / rows_per_salt)
        hot_keys = self.facts.filter(n_salts > 1).select(
            self.key, n_salts.alias("_salt")
        )
        salted = df.join(F.broadcast(hot_keys), self.key, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(salt_col), F.coalesce("_salt", F.lit(1)))
        )
        replicated_stats = self.facts.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated_stats, [self.key, "_salt"], how).drop("_salt")


def _coalesce_by_row_count(staged: DataFrame, n_rows: int) -> DataFrame:
    return staged.coalesce(
        max(
            staged.sparkSession.sparkContext.defaultParallelism,
            n_rows // _MIN_ROWS_PER_TASK,
        )
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
