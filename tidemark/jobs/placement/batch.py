"""Jobs that assign rows to partitions and report the actual distribution.

Each output partition is a `partition_id=N` subfolder. All tasks write to it, so a small partition
count or a hot key does not limit the parallelism of these jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_partition_assignment
from tidemark.operators import partitioning
from tidemark.operators.parsing import split_tokens
from tidemark.operators.unions import union_tagged
from tidemark.sinks.results import write_results, write_rows
from tidemark.sources.lines import load_lines
from tidemark.sources.tables import load_table


def partition_trace(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 4
) -> DataFrame:
    """Write each token's partition ID after rebalancing and after partitioning by token."""
    assignments = partitioning.trace_partitions(
        split_tokens(load_lines(spark, data_dir, "text_lines")), "token", partitions
    )
    return write_results(
        assignments,
        resolve_output_folder(spark, "partition_trace", output),
        format_partition_assignment(),
    )


def rebalance_readings(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 8
) -> DataFrame:
    """Rewrite the archive into evenly sized partitions, and return the row count per partition."""
    assigned = load_table(spark, data_dir, "readings").withColumn(
        "partition_id", partitioning.even_partition(partitions)
    )
    written = write_rows(
        assigned,
        resolve_output_folder(spark, "rebalance_readings", output) / "rows",
        ["partition_id"],
    )
    return partitioning.partition_sizes(written, partitions)


def cluster_by_sensor(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 8
) -> DataFrame:
    """Rewrite the archive with each sensor in one partition, and return each sensor's partition ID and row count."""
    partition_expr = partitioning.key_partition("sensor", partitions)
    assigned = load_table(spark, data_dir, "readings").withColumn(
        "partition_id", partition_expr
    )
    written = write_rows(
        assigned,
        resolve_output_folder(spark, "cluster_by_sensor", output) / "rows",
        ["partition_id"],
    )
    return written.groupBy("sensor", "partition_id").agg(F.count("*").alias("n"))


def partition_load_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 8
) -> DataFrame:
    """Write the sensor column with even and key-based partitioning, and report the partition loads for both."""
    strategies = {
        "rebalance": partitioning.even_partition(partitions),
        "key": partitioning.key_partition("sensor", partitions),
    }
    readings = load_table(spark, data_dir, "readings")
    folder = resolve_output_folder(spark, "partition_load_audit", output)
    loads_by_strategy = {}
    for strategy, partition_expr in strategies.items():
        written = write_rows(
            readings.select("sensor", partition_expr.alias("partition_id")),
            folder / strategy,
            ["partition_id"],
        )
        loads_by_strategy[strategy] = partitioning.partition_loads(
            written, "sensor", partitions
        )
    audit = union_tagged(loads_by_strategy, "strategy")
    return audit.withColumnsRenamed(
        {"n_keys": "n_sensors", "top_key_rows": "top_sensor_rows"}
    )


def key_skew_report(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Report sensors with at least `1 / one_in` of all rows, and the parallelism at which each becomes a bottleneck."""
    return partitioning.skewed_keys(
        load_table(spark, data_dir, "readings"), "sensor", one_in
    )


def balanced_key_assignment(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Assign each sensor to one partition, balancing the load as evenly as the sensors' row counts allow."""
    return partitioning.balance_keys(
        load_table(spark, data_dir, "readings"), "sensor", partitions
    )
