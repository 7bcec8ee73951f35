"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Replaces checkpointing in `materialize` while a `scratch_space` is active.
MATERIALIZER: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "materializer", default=None
)

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming aggregations keep one row per key indefinitely, so state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches and queries. One batch needs more than the default
    # 100 cached classes, and an isolated class loader per streaming query would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and store it in the shared folder, so it survives executor loss."""
    if materializer := MATERIALIZER.get():
        return materializer(frame)
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize_and_measure(
    frame: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and evaluate the SQL aggregates in `measures` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *[F.expr(sql).alias(name) for name, sql in measures.items()]
        )
    )
    return materialized_df, observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a source DataFrame for reuse across actions. Lost blocks are reread from the source.

    After a shuffle, prefer `materialize`: caching would keep every shuffle partition, however small.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group. Wait for all before raising any error."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH for externally created sessions. On clusters, use `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
