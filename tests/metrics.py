"""Execution metrics from the Spark event log. Unlike a DataFrame's query plan, these cover checkpoints and writes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Operators from each final physical plan, and counts of rows read, shuffled and written across all tasks."""

    operators: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    rows_shuffled_by_action: Counter = field(default_factory=Counter)

    def count(self, *substrings: str) -> int:
        """Count the operators whose description contains all the given substrings."""
        return sum(
            all(substring in operator for substring in substrings)
            for operator in self.operators
        )


@contextmanager
def measured(spark: SparkSession, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new directory during the block, and populate the yielded `ExecutionMetrics` on exit."""
    log_dir.mkdir(parents=True)
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    plans, execution_id_by_stage = {}, {}
    for event in map(
        json.loads, (log_dir / "work").read_text(encoding="utf-8").split("\n")[:-1]
    ):
        if "sparkPlanInfo" in event:
            plans[event["executionId"]] = event["sparkPlanInfo"]
        for stage_id in event.get("Stage IDs", ()):
            execution_id_by_stage[stage_id] = event["Properties"].get(
                "spark.sql.execution.id"
            )
        if task_metrics := event.get("Task Metrics"):
            rows_shuffled = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += rows_shuffled
            metrics.rows_shuffled_by_action[
                execution_id_by_stage.get(event["Stage ID"])
            ] += rows_shuffled
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
    metrics.operators = [
        operator for plan in plans.values() for operator in _iter_operators(plan)
    ]


def _iter_operators(node: dict) -> Iterator[str]:
    yield node["simpleString"]
    if node["nodeName"] != "ReusedExchange":
        for child in node["children"]:
            yield from _iter_operators(child)
