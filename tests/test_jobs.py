"""End-to-end tests that compare jobs with plain SQL or the reference model and check their output files."""

from collections import Counter

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import read_text_lines, write_feeds
from tidemark.jobs.catalog import all_jobs
from tidemark.sinks.daily import DailyTable
from tidemark.sources.tables import load_readings, load_table

JOBS = all_jobs()

ALWAYS_NONEMPTY_JOBS = [
    "route_summary",
    "session_gap_sweep",
    "watermark_delay_sweep",
    "smallest_sufficient_delay",
]
INCREMENTAL_JOBS = [
    "session_table_merge",
    "late_correction_upsert",
    "daily_window_tables",
]


def test_session_replay_matches_model(spark, data_dir):
    feed = [model.Reading(*row) for row in load_readings(spark, data_dir).collect()]
    assert row_counter(JOBS["session_replay"](spark, data_dir)) == Counter(
        model.sessions(feed, 7, 3)
    )


def test_session_summaries_match_model_in_batch_and_streaming_modes(spark, data_dir):
    feed = [model.Reading(*row) for row in load_readings(spark, data_dir).collect()]
    delays = {"BATCH": None, "STREAMING": 3}
    expected = [
        (mode, *row[:-1])
        for mode, delay in delays.items()
        for row in model.sessions(feed, 7, delay)
    ]
    assert row_counter(JOBS["session_summaries"](spark, data_dir)) == Counter(expected)


@pytest.mark.parametrize("length", [0, 1, 301])
def test_backfill_to_stream_handover_does_not_drop_or_split_sessions(
    spark, tmp_path, length
):
    feed = model.random_feed(3, length)
    backfill_readings = set(feed[: (length + 1) // 2])
    expected = Counter()
    for start, end, readings in model.sessionize(feed, 7, 3):
        emitted_by = (
            "backfill"
            if end <= max(reading.t for reading in backfill_readings) - 3
            else "stream"
        )
        expected[
            *model.summary(start, end, readings)[:-1],
            len(backfill_readings.intersection(readings)),
            emitted_by,
        ] += 1
    data_dir = write_feeds(tmp_path / "data", readings=feed)
    assert (
        not row_counter(
            JOBS["session_handover_stream"](spark, data_dir, str(tmp_path), final=False)
        )
        - expected
    )
    assert (
        row_counter(JOBS["session_handover_stream"](spark, data_dir, str(tmp_path)))
        == expected
    )
    assert length < 2 or any(0 < row[-2] < row[3] for row in expected)


def test_session_stream_on_raw_feed_matches_model(spark, data_dir):
    feed = list(
        filter(
            None,
            (
                model.parse_reading(*row)
                for row in load_table(spark, data_dir, "reading_lines").collect()
            ),
        )
    )
    assert row_counter(JOBS["session_stream"](spark, data_dir)) == Counter(
        model.sessions(feed, 7, 3)
    )


def test_rerun_overwrites_parquet_and_text_output(spark, tmp_path):
    for name, lines in [("first", ["old,1,1"]), ("second", ["k,1,10", "k,2,5"])]:
        data_dir = write_feeds(tmp_path / name, reading_lines=enumerate(lines))
        result_df = JOBS["tumbling_batch"](spark, data_dir, str(tmp_path))
    expected_line = "WINDOW [0s, 10s) key=k count=2 sum=15 max=10 events=[1, 2]"
    for df in (
        result_df,
        spark.read.parquet(f"{tmp_path}/rows", recursiveFileLookup=True),
    ):
        assert row_counter(df, "sensor", "total") == Counter([("k", 15)])
    assert read_text_lines(tmp_path / "lines") == [expected_line] and row_counter(
        spark.read.text(f"{tmp_path}/lines")
    ) == {(expected_line,): 1}


def test_window_jobs_read_ingest_output_directly(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "data", reading_lines=enumerate(["k,1,10", "k,86401,5", "k,2,1"])
    )
    for _ in range(2):
        JOBS["ingest_readings"](spark, data_dir, f"{tmp_path}/ingested")
    assert spark.read.parquet(f"{tmp_path}/ingested/rows").count() == 3
    for job in ("tumbling_replay", "window_running_average_stream"):
        assert row_counter(
            JOBS[job](spark, f"{tmp_path}/ingested"), "window_start", "total"
        ) == Counter([(0, 10), (86_400, 5)])


def test_ingested_readings_are_partitioned_by_utc_day(spark, tmp_path):
    times = [-9 * 10**12, -1, 0, 86_399, 9 * 10**12]
    data_dir = write_feeds(
        tmp_path / "data", reading_lines=enumerate(f"k,{t},1" for t in times)
    )
    ingested_df = JOBS["ingest_readings"](spark, data_dir, str(tmp_path))
    assert row_counter(ingested_df.selectExpr("unix_seconds(event_time)")) == Counter(
        zip(times)
    )
    assert row_counter(
        spark.read.parquet(f"{tmp_path}/rows/day=1970-01-01"), "t"
    ) == Counter([(0,), (86_399,)])


def test_every_line_is_either_valid_or_quarantined(spark, data_dir, tmp_path):
    quarantined_df = JOBS["quarantine_reading_lines"](spark, data_dir, str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/rows/route=usable")
    input_rows = row_counter(load_table(spark, data_dir, "reading_lines"))
    assert (
        row_counter(quarantined_df, "seq", "line")
        + row_counter(valid_df, "seq", "line")
        == input_rows
    )


@pytest.mark.parametrize("feed", ["reading_lines", "pair_lines"])
def test_blank_lines_in_text_files_are_quarantined(spark, tmp_path, feed):
    (tmp_path / feed).mkdir()
    (tmp_path / feed / "1.txt").write_text("k,1,1\n\n \nk\n")
    expected = [(2, "", "blank"), (3, " ", "blank"), (4, "k", "field_count")]
    assert row_counter(JOBS[f"quarantine_{feed}"](spark, str(tmp_path))) == Counter(
        expected
    )


def test_merge_saved_state_is_idempotent_per_load(spark, tmp_path):
    saved_state = [("a", 1, 1, 1), ("a", 2, 2, 10), ("a", 2, 2, 10), ("idle", 1, 0, 0)]
    first_load_dir = write_feeds(
        tmp_path / "first",
        saved_state=saved_state,
        pair_lines=enumerate(["a,5", "b,1"]),
    )
    second_load_dir = write_feeds(tmp_path / "second", pair_lines=enumerate(["b,3"]))
    for _ in range(2):
        assert row_counter(
            JOBS["merge_saved_state"](spark, first_load_dir, str(tmp_path))
        ) == Counter(
            [
                ("a", 3, 15, 5.0, "updated"),
                ("b", 1, 1, 1.0, "inserted"),
                ("idle", 0, 0, None, "unchanged"),
            ]
        )
    with pytest.raises(ValueError, match="cannot resume"):
        JOBS["merge_saved_state"](spark, second_load_dir, str(tmp_path))
    merged_df = JOBS["merge_saved_state"](spark, second_load_dir, str(tmp_path), load=2)
    expected = [("a", 15, "unchanged"), ("b", 4, "updated"), ("idle", 0, "unchanged")]
    assert row_counter(merged_df, "account", "total", "change") == Counter(expected)


def test_late_correction_upsert_is_idempotent(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "data", readings=model.arrivals("k@1 k@25 k@2 k@15")
    )
    expected = [(0, 2, "updated"), (10, 1, "inserted"), (20, 1, "unchanged")]
    for _ in range(2):
        corrected_df = JOBS["late_correction_upsert"](spark, data_dir, str(tmp_path))
        assert row_counter(corrected_df, "window_start", "n", "change") == Counter(
            expected
        )


def test_interrupted_session_merge_resumes_from_failed_load(
    spark, tmp_path, monkeypatch
):
    feed = model.random_feed(9, 200)
    original_replace_days = DailyTable.replace_days
    attempts = []
    data_dir = write_feeds(tmp_path / "data", readings=feed)

    def fail_once(table, *args):
        attempts.append(table.n_changes())
        if attempts == [0, 1, 2]:
            raise RuntimeError("made-up stop")
        original_replace_days(table, *args)

    monkeypatch.setattr(DailyTable, "replace_days", fail_once)
    with pytest.raises(RuntimeError, match="made-up stop"):
        JOBS["session_table_merge"](spark, data_dir, str(tmp_path))
    for _ in range(2):
        merged_df = JOBS["session_table_merge"](spark, data_dir, str(tmp_path))
        assert row_counter(merged_df) == Counter(
            row[:-1] for row in model.sessions(feed, 7, None)
        )
    assert attempts == [0, 1, 2, 2, 3]
