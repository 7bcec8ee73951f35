"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tests.metrics import measured
from tidemark.jobs.catalog import all_jobs
from tidemark.operators.parsing import parse_readings, tokenize_words
from tidemark.operators.windows import sliding, summarize_windows
from tidemark.sources.streams import DEFAULT_BATCHES
from tidemark.sources.tables import load_table

JOBS = all_jobs()


def get_formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_nodes(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def collect_job_metrics(spark, job, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    with measured(session, tmp_path / "events") as metrics:
        JOBS[job](session, data_dir).write.format("noop").mode("append").save()
    return metrics


@pytest.mark.parametrize(
    "job",
    [
        "arrival_watermarks",
        "rolling_sum",
        "late_rate_by_sensor",
        "sessionize_readings",
        "events_user_sessions",
    ],
)
def test_ordered_jobs_avoid_python_udfs_and_single_partition_shuffles(
    spark, data_dir, tmp_path, job
):
    metrics = collect_job_metrics(spark, job, data_dir, tmp_path)
    assert not re.search(
        "SinglePartition|Python|Pandas|Arrow|Cartesian|NestedLoop",
        "\n".join(metrics.operators),
    )
    # Only the watermark steps are coalesced to one partition, after a size check confirms they can be broadcast.
    assert metrics.count("Coalesce 1") == (job == "arrival_watermarks")


@pytest.mark.parametrize(
    "job",
    [
        "session_replay",
        "session_late_readings",
        "export_window_lines",
        "late_correction_upsert",
        "replay_window_jobs",
    ],
)
def test_replays_scan_source_once_for_watermarks_and_once_for_rows(
    spark, data_dir, tmp_path, job
):
    metrics = collect_job_metrics(spark, job, data_dir, tmp_path)
    assert metrics.count("FileScan", "readings.parquet") == 2
    assert not re.search(
        "SinglePartition|EvalPython|Cartesian|NestedLoop", "\n".join(metrics.operators)
    )


def test_window_stream_joins_watermarks_once_per_micro_batch(spark, data_dir, tmp_path):
    assert (
        collect_job_metrics(spark, "late_data_stream", data_dir, tmp_path).count(
            "BroadcastHashJoin"
        )
        == DEFAULT_BATCHES
    )


def test_downstream_filters_do_not_duplicate_split_expression(spark, data_dir):
    readings_df = parse_readings(load_table(spark, data_dir, "reading_lines")).where(
        "val > 0"
    )
    assert get_formatted_plan(readings_df).count(
        "split("
    ) == 1 and "Exchange" not in get_plan_nodes(readings_df)


def test_lowercasing_skips_replace_workaround_in_default_locale(spark, data_dir):
    assert "replace(" not in get_formatted_plan(
        tokenize_words(load_table(spark, data_dir, "text_lines"))
    )


def test_short_windows_with_event_times_use_partial_aggregation_and_one_shuffle(
    spark, data_dir
):
    nodes = get_plan_nodes(
        summarize_windows(
            load_table(spark, data_dir, "readings"), sliding(), event_times=True
        )
    )
    expensive_nodes = [
        node for node in nodes if re.search("Aggregate|Exchange|Sort", node)
    ]
    assert expensive_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_flagging_late_readings_adds_no_shuffle(spark, data_dir):
    nodes = get_plan_nodes(JOBS["batch_stream_diff"](spark, data_dir))
    assert (
        nodes.count("Exchange") == 1
        and "BroadcastHashJoin" in nodes
        and "Sort" not in nodes
    )


def test_watermark_lookup_does_not_shuffle_readings(spark, data_dir):
    assert not {"Exchange", "Sort"} & set(
        get_plan_nodes(JOBS["arrival_watermarks"](spark, data_dir))
    )


@pytest.mark.parametrize("job", ["route_summary", "document_wordcount"])
def test_text_is_tokenized_once_and_aggregated_in_one_shuffle(spark, data_dir, job):
    result_df = JOBS[job](spark, data_dir)
    assert (
        get_formatted_plan(result_df).count("regexp_extract_all(") == 1
        and get_plan_nodes(result_df).count("HashAggregate") == 2
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 3, Partial" in get_formatted_plan(
        JOBS["top_sensors_per_window"](spark, data_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, monkeypatch):
    # A checkpoint would hide the scan from the plan.
    monkeypatch.setattr("tidemark.operators.windows.materialize", lambda df: df)
    assert "LessThanOrEqual(t,9000000000000)" in get_formatted_plan(
        JOBS["feed_moving_totals"](spark, data_dir)
    )
    assert "ReadSchema: struct<sensor:string>" in get_formatted_plan(
        JOBS["key_skew_report"](spark, data_dir)
    )
