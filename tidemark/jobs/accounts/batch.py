"""Batch jobs that compute sums and averages over account feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.folder import resolve_output_folder
from tidemark.functions.render import format_running_average
from tidemark.operators import keyed
from tidemark.operators.parsing import parse_key_values
from tidemark.sinks.results import write_results
from tidemark.sinks.tables import KeyedTable
from tidemark.sources.lines import load_lines
from tidemark.sources.tables import load_table


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's final count and sum, deduplicating redelivered records."""
    return keyed.keyed_sum(
        keyed.delivered_records(load_table(spark, data_dir, "pair_deliveries"))
    )


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running sum after every record, deduplicating redelivered records."""
    return keyed.rolling_sum(
        keyed.delivered_records(load_table(spark, data_dir, "pair_deliveries"))
    ).drop("n")


def running_average_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's running count, sum and average after every line, as rows and as text."""
    averages = keyed.running_average(
        parse_key_values(load_lines(spark, data_dir, "pair_lines"))
    )
    results = averages.withColumn("result_line", format_running_average())
    return write_results(
        results,
        resolve_output_folder(spark, "running_average_batch", output),
        F.col("result_line"),
    )


def merge_saved_state(
    spark: SparkSession, data_dir: str, output: str | None = None, load: int = 1
) -> DataFrame:
    """Merge account lines into a state table initialized from the latest saved counts and sums.

    Loads are numbered from 1. Reapplying a load is idempotent, and reusing its number with different
    input raises an error. The `change` column shows how the latest load affected each account.
    """
    require_at_least("load", load, 1)
    folder = resolve_output_folder(spark, "merge_saved_state", output)
    lines = load_lines(spark, data_dir, "pair_lines")
    line_count, digest = lines.selectExpr(
        "count(*)", "bit_xor(xxhash64(seq, line))"
    ).first()
    (folder / "loads" / str(load)).require_unchanged(lines=line_count, digest=digest)

    state = KeyedTable(folder / "state", keyed.ACCOUNT)
    if not state.versions():
        initial_state = keyed.newest_state(load_table(spark, data_dir, "saved_state"))
        state.upsert(
            initial_state.selectExpr("*", "0 AS first_load", "0 AS last_load"), 0
        )
    sums = keyed.keyed_sum(parse_key_values(lines))
    increments = sums.selectExpr("*", f"{load} AS first_load", f"{load} AS last_load")
    state.accumulate(
        increments,
        {**keyed.COUNT_AND_SUM, "first_load": F.min, "last_load": F.max},
        load,
    )

    latest_version = state.newest_version()
    change_expr = f"CASE {latest_version} WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'unchanged' END"
    return keyed.with_average(state.read()).selectExpr(
        "account", "n", "total", "average", f"{change_expr} AS change"
    )
