"""Tests for incremental job runs after new rows are appended to the input feed."""

import os
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import model
from tests.compare import row_counter
from tests.frames import create_arrow_table, write_feeds
from tidemark.folder import Folder
from tidemark.jobs.catalog import all_jobs
from tidemark.sources.streams import replay_in_order
from tidemark.sources.tables import SCHEMAS

JOBS = all_jobs()
DAY_SECONDS = 86_400
FEED = model.random_feed(11, 120)

WINDOW_STREAMS = [
    "tumbling_stream",
    "sliding_stream",
    "session_stream",
    "late_data_stream",
    "union_windows_stream",
    "window_running_average_stream",
    "tumbling_relaxed_stream",
]
ORDERED_STREAMS = [
    *WINDOW_STREAMS,
    "running_average_stream",
    "resume_running_average_stream",
    "triage_readings_stream",
]


def append_feed_files(data_dir: Path, name: str, readings, again=()) -> str:
    """Append the readings to each feed in its schema. Only `pair_deliveries` gets the redeliveries in `again`."""
    feeds = {
        "readings": readings,
        "reading_lines": [
            (seq, f"{sensor},{t},{val}") for seq, sensor, t, val in readings
        ],
        "pair_lines": [(seq, f"{sensor},{val}") for seq, sensor, _, val in readings],
        "pair_deliveries": [
            (seq, sensor, val) for seq, sensor, _, val in [*again, *readings]
        ],
        "saved_state": [("hot", 1, 2, 30)],
    }
    for feed, rows in feeds.items():
        (data_dir / f"{feed}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[feed]),
            data_dir / f"{feed}.parquet" / f"{name}.parquet",
        )
    return str(data_dir)


def get_part_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def check_resuming(spark, name, path):
    job, output_dir = JOBS[name], str(path / "out")
    # The relaxed job's handling of late readings depends on micro-batch boundaries, so give it an in-order feed.
    feed = (
        [reading._replace(t=n) for n, reading in enumerate(FEED)]
        if "relaxed" in name
        else FEED
    )
    data_dir = append_feed_files(path / "data", "first", feed[:70])
    job(
        spark,
        data_dir,
        output_dir,
        **({"final": False} if name in WINDOW_STREAMS else {}),
    )
    append_feed_files(path / "data", "second [copy]", feed[70:], again=feed[60:70])
    assert row_counter(job(spark, data_dir, output_dir)) == row_counter(
        job(spark, data_dir)
    )

    if name in WINDOW_STREAMS:
        append_feed_files(path / "data", "third", [model.Reading(2**62, "k", 0, 1)])
        with pytest.raises(StreamingQueryException, match="released its open windows"):
            job(spark, data_dir, output_dir)
    os.utime(min(path.glob("out/inbox/*/version=0/part-*")), (2_000_000_000,) * 2)
    with pytest.raises(OSError, match="out of seq order"):
        job(spark, data_dir, output_dir)


@pytest.fixture(scope="module")
def resumptions(request, spark, tmp_path_factory):
    """Run the selected resume checks concurrently, since jobs this small spend most of their time waiting."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "resumptions" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(check_resuming, spark, job, tmp_path_factory.mktemp(job))
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", ORDERED_STREAMS)
def test_resumed_stream_matches_fresh_run_or_raises_clear_error(resumptions, job):
    resumptions[job].result()


@pytest.mark.parametrize("feed", ["readings", "pair_deliveries"])
def test_rejects_new_rows_out_of_seq_order(tmp_path, folder, feed):
    replay_in_order(append_feed_files(tmp_path, "first", FEED[1:9]), feed, folder)
    with pytest.raises(ValueError, match="seq order"):
        replay_in_order(append_feed_files(tmp_path, "second", FEED[:12]), feed, folder)


def test_rewritten_feed_file_adds_only_new_rows(spark, tmp_path):
    for lines in (["a,1", None], ["a,1", None, "a,10"]):
        data_dir = write_feeds(tmp_path, pair_lines=enumerate(lines))
        result_df = JOBS["running_average_stream"](spark, data_dir, f"{tmp_path}/out")
    assert row_counter(result_df, "total") == Counter([(1,), (11,)])


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    (tmp_path / "text_lines.parquet").mkdir()
    for seq, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        file = tmp_path / f"text_lines.parquet/{seq}.parquet"
        pq.write_table(create_arrow_table([(seq, "word")], SCHEMAS["text_lines"]), file)
        os.utime(file, (mtime, mtime))
        counts_df = JOBS["wordcount_stream"](spark, str(tmp_path), f"{tmp_path}/out")
    assert row_counter(counts_df, "n") == Counter([(1,), (2,)])


def test_incremental_session_load_rewrites_only_changed_partitions(spark, tmp_path):
    multi_day_session = [
        f"long@{t}" for t in range(10 * DAY_SECONDS, 13 * DAY_SECONDS, 3000)
    ]
    initial_readings = model.arrivals(
        f"k@5 k@{DAY_SECONDS + 5} k@{3 * DAY_SECONDS - 2000} k@{3 * DAY_SECONDS + 2000} k@{6 * DAY_SECONDS} "
        + " ".join(multi_day_session)
    )
    new_readings = model.arrivals(
        f"k@{3 * DAY_SECONDS} k@{6 * DAY_SECONDS - 1} long@{13 * DAY_SECONDS} long@{11 * DAY_SECONDS}"
    )
    data_dir = append_feed_files(tmp_path / "data", "first", initial_readings)
    JOBS["session_table_merge"](spark, data_dir, str(tmp_path), gap=3000)
    mtimes_before = [
        get_part_file_mtimes(tmp_path / f"rows/day_no={day}") for day in (0, 1)
    ]

    expected = Counter(
        row[:-1] for row in model.sessions(initial_readings + new_readings, 3000, None)
    )
    for name in ("later", "later once more"):
        append_feed_files(tmp_path / "data", name, new_readings)
        assert (
            row_counter(
                JOBS["session_table_merge"](
                    spark, data_dir, str(tmp_path), loads=1, gap=3000
                )
            )
            == expected
        )
    assert (
        row_counter(spark.read.parquet(f"{tmp_path}/rows").drop("day_no")) == expected
    )
    assert all(mtimes_before) and mtimes_before == [
        get_part_file_mtimes(tmp_path / f"rows/day_no={day}") for day in (0, 1)
    ]


def test_incremental_corrections_use_previous_watermark_and_are_idempotent(
    spark, tmp_path
):
    feed = model.arrivals(f"k@-5 k@1 k@25 k@2 k@3 k@15 k@26 k@{DAY_SECONDS}")
    data_dir = append_feed_files(
        tmp_path / "data", "first", [(-1, "k", None, 1), *feed[:4]]
    )
    JOBS["late_correction_upsert"](spark, data_dir, str(tmp_path))
    mtimes_before = get_part_file_mtimes(tmp_path / "windows/day_no=-1")
    append_feed_files(tmp_path / "data", "second", feed[4:])
    for source_dir in (data_dir, shutil.copytree(data_dir, f"{tmp_path}/copy")):
        corrected_df = JOBS["late_correction_upsert"](spark, source_dir, str(tmp_path))
        expected = [(-10, 1, 0), (0, 3, 2), (10, 1, 1), (20, 2, 0), (DAY_SECONDS, 1, 0)]
        assert row_counter(corrected_df, "window_start", "n", "n_late") == Counter(
            expected
        )
    assert mtimes_before and mtimes_before == get_part_file_mtimes(
        tmp_path / "windows/day_no=-1"
    )


def test_recovers_from_failure_during_partition_swap(spark, tmp_path, monkeypatch):
    data_dir = append_feed_files(
        tmp_path / "data",
        "all",
        model.arrivals(f"k@1 k@{DAY_SECONDS + 20} k@2 k@{DAY_SECONDS}"),
    )
    original_move_to = Folder.move_to

    def fail_mid_swap(source, target):
        original_move_to(source, target)
        if "_superseded" in target.path and target.name == "day_no=1":
            raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Folder, "move_to", fail_mid_swap)
        JOBS["late_correction_upsert"](spark, data_dir, str(tmp_path))
    corrected_df = JOBS["late_correction_upsert"](spark, data_dir, str(tmp_path))
    assert row_counter(corrected_df, "window_start", "n") == Counter(
        [(0, 2), (DAY_SECONDS, 1), (DAY_SECONDS + 20, 1)]
    )


def test_processing_days_separately_matches_full_run(spark, tmp_path):
    multi_day_session = [
        ("long", t) for t in range(DAY_SECONDS - 30, 3 * DAY_SECONDS + 30, 7)
    ]
    events = [
        *multi_day_session,
        *[
            ("k", day * DAY_SECONDS + offset)
            for day in (0, 1, 3, 9)
            for offset in (-12, -4, 3, 40)
        ],
    ]
    data_dir = write_feeds(
        tmp_path / "data", reading_lines=enumerate(f"{key},{t},1" for key, t in events)
    )
    job = JOBS["daily_window_tables"]
    output_dir = f"{tmp_path}/out"
    full_run_rows = row_counter(job(spark, data_dir))

    assert row_counter(job(spark, data_dir, output_dir, days=[1, 8, 9])) == Counter(
        row for row in full_run_rows if row[4] in (1, 8, 9)
    )
    mtimes_before = get_part_file_mtimes(tmp_path / "out/session")
    # Deliberately corrupt a day partition that the next run should not read.
    for file in tmp_path.glob("out/readings/rows/day=1970-01-10/part-*"):
        file.write_text("unreadable")
    assert (
        row_counter(job(spark, data_dir, output_dir, days=[-1, 0, 2, 3], ingest=False))
        == full_run_rows
    )
    assert (
        mtimes_before.items() < get_part_file_mtimes(tmp_path / "out/session").items()
    )

    job(
        spark, write_feeds(tmp_path / "less", reading_lines=[(1, "k,50,1")]), output_dir
    )
    assert row_counter(
        spark.read.parquet(f"{output_dir}/sliding"), "window_start", "day_no"
    ) == Counter([(40, 0), (50, 0)])
