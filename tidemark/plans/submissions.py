"""Validate and run a table of job requests, each with its own input and settings.

Requests run in bulk rather than sequentially. `submission_id` is added to every operator's keys,
so a single Spark plan per scenario handles any number of requests.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank, utf16_length
from tidemark.operators.keyed import running_average
from tidemark.operators.lateness import summarize_on_time, is_closed, late_side_output
from tidemark.operators.parsing import (
    parse_key_values,
    parse_readings,
    split_lines,
    split_tokens,
    tokenize_words,
)
from tidemark.operators.routing import route_numbers
from tidemark.operators.session_replay import replay_sessions
from tidemark.operators.unions import union_all
from tidemark.operators.watermarks import with_keyed_watermark
from tidemark.operators.windows import FixedWindows, sliding, tumbling
from tidemark.plans.runner import FAILED, FINISHED, NO_TOKENS
from tidemark.plans.scenarios import BATCH, SCENARIOS, STREAMING
from tidemark.sinks.results import PREVIEW_ROWS

# Validation limits for submitted requests.
MAX_INPUT_LENGTH = 100_000
MAX_PARALLELISM = 8
MAX_DELAY = 3600

ACCEPTED = "accepted"
SETTINGS = ("parallelism", "delay_sec", "run_mode")

_SUBMISSION_ID = "submission_id"
_SENSOR_KEYS = (_SUBMISSION_ID, "sensor")


def validate_requests(submissions: DataFrame) -> DataFrame:
    """Add a `verdict` to each request and resolve the settings of accepted ones. Rejected ones keep theirs."""
    verdict = (
        F.when(
            F.isnull("scenario") | ~F.col("scenario").isin(*SCENARIOS),
            "unknown_scenario",
        )
        .when(is_blank("input_text"), "empty_input")
        .when(utf16_length("input_text") > MAX_INPUT_LENGTH, "input_too_large")
        .when(
            F.expr(f"parallelism NOT BETWEEN 1 AND {MAX_PARALLELISM}"),
            "bad_parallelism",
        )
        .when(F.expr(f"delay_sec NOT BETWEEN 0 AND {MAX_DELAY}"), "bad_delay")
        .otherwise(ACCEPTED)
    )
    resolved_settings = {
        "parallelism": F.coalesce("parallelism", _scenario_default("parallelism")),
        "delay_sec": F.coalesce("delay_sec", _scenario_default("delay")),
        "run_mode": F.expr(f"if(run_mode = '{BATCH}', '{BATCH}', '{STREAMING}')"),
    }
    is_accepted = F.col("verdict") == ACCEPTED
    settings = {
        name: F.when(is_accepted, value).otherwise(F.col(name))
        for name, value in resolved_settings.items()
    }
    return submissions.withColumn("verdict", verdict).withColumns(settings)


def run_requests(accepted: DataFrame) -> DataFrame:
    """Run validated requests, returning each one's `status`, `result_count` and an output preview in `results`.

    A request fails if its scenario requires tokens and its input has none. The input is read once
    per scenario, so it should be a table partitioned by `scenario`. The input length limit bounds
    the size of every per-request group.
    """
    lines = union_all(
        _render_numbered_lines(name, accepted.filter(F.col("scenario") == name))
        for name in SCENARIOS
    )
    results = lines.groupBy(_SUBMISSION_ID).agg(
        F.count("*").alias("result_count"),
        F.expr(
            f"sort_array(collect_list(struct(row_no, line)) FILTER (WHERE row_no <= {PREVIEW_ROWS})).line AS kept"
        ),
    )
    token_scenarios = [
        name for name, scenario in SCENARIOS.items() if scenario.needs_tokens
    ]
    failed = F.col("scenario").isin(token_scenarios) & F.isnull("result_count")
    return accepted.join(results, _SUBMISSION_ID, "left").select(
        _SUBMISSION_ID,
        "scenario",
        *SETTINGS,
        F.when(failed, FAILED).otherwise(FINISHED).alias("status"),
        F.when(failed, NO_TOKENS).alias("error"),
        F.expr("coalesce(result_count, 0) AS result_count"),
        F.expr("coalesce(array_size(kept), 0) AS preview_count"),
        F.concat_ws("\n", "kept").alias("results"),
    )


def split_request_lines(requests: DataFrame) -> DataFrame:
    """Split each request's `input_text` into lines, keeping its settings. `seq` restarts for each request."""
    lines = split_lines(
        requests.select(_SUBMISSION_ID, *SETTINGS, "input_text"), "input_text"
    )
    return lines.withColumn("seq", F.col("line_no").cast("bigint")).drop("line_no")


def parse_watermarked_readings(
    lines: DataFrame, split: Column | bool = False
) -> DataFrame:
    """Parse request lines into readings with a per-request watermark, which is null in BATCH mode."""
    delay = F.expr(f"if(run_mode = '{BATCH}', NULL, delay_sec)")
    return with_keyed_watermark(
        parse_readings(lines), delay, [_SUBMISSION_ID], split
    ).drop(*SETTINGS)


def mark_late_readings(
    lines: DataFrame, windows: FixedWindows, split: Column | bool = False
) -> DataFrame:
    """Return one row per reading and window of each request, with a `late` flag."""
    return windows.assign(parse_watermarked_readings(lines, split)).withColumn(
        "late", is_closed()
    )


def _scenario_default(setting: str) -> Column:
    """Look up the default value of `setting` for each row's scenario."""
    values = [getattr(scenario, setting) for scenario in SCENARIOS.values()]
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(SCENARIOS)), F.lit(values)), F.col("scenario")
    )


def _render_numbered_lines(name: str, requests: DataFrame) -> DataFrame:
    scenario = SCENARIOS[name]
    results = _BULK_PLANS[name](
        split_request_lines(requests.fillna({"input_text": scenario.sample}))
    )
    row_number = F.row_number().over(
        Window.partitionBy(_SUBMISSION_ID).orderBy(*scenario.order, "line")
    )
    return results.withColumn("line", scenario.render()).select(
        _SUBMISSION_ID, row_number.alias("row_no"), "line"
    )


def _run_word_count(lines: DataFrame) -> DataFrame:
    """Return a running count per word occurrence, in input order. BATCH mode returns only final counts, unordered."""
    word_spec = Window.partitionBy(_SUBMISSION_ID, "word")
    is_batch = F.col("run_mode") == BATCH
    counts = {
        "n": F.row_number().over(word_spec.orderBy("seq", "pos")),
        "final": F.count("*").over(word_spec),
    }
    words = tokenize_words(lines).withColumns(
        {**counts, "place": F.when(~is_batch, F.struct("seq", "pos"))}
    )
    return words.filter(~is_batch | F.expr("n = final"))


def _run_partitioning(lines: DataFrame) -> DataFrame:
    """Compute partition IDs arithmetically, since requests with different parallelism share one shuffle."""
    token_index = (
        F.row_number().over(Window.partitionBy(_SUBMISSION_ID).orderBy("seq", "pos"))
        - 1
    )
    return split_tokens(lines).withColumns(
        {
            "rebalance_partition": F.pmod(token_index, "parallelism"),
            "key_partition": F.pmod(F.hash("token"), "parallelism"),
        }
    )


def _run_fixed_windows(windows: FixedWindows, lines: DataFrame) -> DataFrame:
    return summarize_on_time(
        mark_late_readings(lines, windows), windows, _SENSOR_KEYS, event_times=True
    )


def _run_session_windows(lines: DataFrame) -> DataFrame:
    return replay_sessions(
        parse_watermarked_readings(lines), keys=_SENSOR_KEYS, event_times=True
    )


def _run_late_side_output(lines: DataFrame) -> DataFrame:
    return late_side_output(
        mark_late_readings(lines, tumbling()),
        tumbling(),
        _SENSOR_KEYS,
        event_times=True,
    )


def _run_running_average(lines: DataFrame) -> DataFrame:
    return running_average(parse_key_values(lines), [_SUBMISSION_ID, "account"])


def _run_number_routing(lines: DataFrame) -> DataFrame:
    return route_numbers(split_tokens(lines))


_BULK_PLANS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "wordcount": _run_word_count,
    "partitioning": _run_partitioning,
    "tumbling": partial(_run_fixed_windows, tumbling()),
    "sliding": partial(_run_fixed_windows, sliding()),
    "session": _run_session_windows,
    "late-data": _run_late_side_output,
    "keyed-state": _run_running_average,
    "side-outputs": _run_number_routing,
}
