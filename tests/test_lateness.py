from collections import Counter
from itertools import count

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import create_readings_df
from tidemark.operators.delays import fit_delays, find_min_delays, sweep_delays
from tidemark.operators.lateness import (
    summarize_on_time,
    mark_late,
    find_window_closers,
)
from tidemark.operators.watermarks import with_arrival_watermark
from tidemark.operators.windows import FixedWindows, sliding, tumbling

FEED = model.random_feed(3, 401)


def get_late_readings(delay, feed=FEED):
    return model.fixed_windows(feed, 10, 10, delay)[1]


@pytest.mark.parametrize("limit", [None, "MAX_STEPS", "MAX_STEPS_PER_BLOCK"])
def test_watermarks_match_model_with_and_without_broadcast_lookup(
    spark, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(f"tidemark.operators.watermarks.{limit}", 2)
    watermarked_df = with_arrival_watermark(create_readings_df(spark, FEED), 3)
    assert row_counter(watermarked_df) == Counter(
        (*reading, watermark) for reading, watermark in model.watermarks(FEED, 3)
    )
    assert (
        "broadcast" in watermarked_df._jdf.queryExecution().optimizedPlan().toString()
    ) == (limit is None)


@pytest.mark.parametrize(
    "arrivals",
    [
        [],
        [(7, 1)],
        [(1, 5), (2, 5), (9, 5)],
        [(-(2**63), 1), (0, 1), (2**63 - 1, 2)],
        [(-(2**63), 1), (2**63 - 1, 1)],
    ],
)
def test_watermarks_match_model_for_edge_case_feeds(spark, arrivals):
    feed = [model.Reading(seq, "k", t, 1) for seq, t in arrivals]
    expected = Counter(
        (*reading, watermark) for reading, watermark in model.watermarks(feed, 0)
    )
    assert (
        row_counter(with_arrival_watermark(create_readings_df(spark, feed), 0))
        == expected
    )


@pytest.mark.parametrize(
    ("delay", "late_times"),
    [(0, [3, 8]), (2, [3, 8]), (3, [8]), (15, [8]), (16, []), (30, [])],
)
def test_window_closes_when_watermark_reaches_window_end(spark, delay, late_times):
    readings_df = create_readings_df(
        spark, model.arrivals("a@1 a@4 a@12 a@3 a@15 a@25 a@8 a@27")
    )
    assert row_counter(
        mark_late(readings_df, tumbling(), delay).filter("late"), "t"
    ) == Counter(zip(late_times))


def test_reading_is_late_only_after_global_watermark_closes_its_window(spark):
    marked_df = mark_late(
        create_readings_df(spark, model.arrivals("k@9 k@2 j@10 k@8")), tumbling(), 0
    )
    assert row_counter(marked_df.filter("late"), "t") == Counter([(8,)])


def test_lateness_is_evaluated_per_sliding_window(spark):
    marked_df = mark_late(
        create_readings_df(spark, model.arrivals("k@21 k@15")), sliding(), 0
    )
    assert row_counter(marked_df.filter("t = 15"), "window_start", "late") == Counter(
        [(0, True), (10, False)]
    )


@pytest.mark.parametrize(
    ("size", "slide", "delay"), [(10, 10, 0), (10, 10, 3), (20, 10, 3), (25, 10, 7)]
)
def test_dropping_late_readings_matches_model(spark, size, slide, delay):
    summaries, late_readings = model.fixed_windows(FEED, size, slide, delay)
    marked_df = mark_late(
        create_readings_df(spark, FEED), FixedWindows(size, slide), delay
    )
    assert row_counter(
        summarize_on_time(marked_df, FixedWindows(size, slide), event_times=True)
    ) == Counter(summaries)
    assert late_readings and row_counter(
        marked_df.filter("late"), *model.Reading._fields
    ) == Counter(late_readings)


def test_window_closer_is_first_reading_to_advance_watermark_to_window_end(spark):
    expected = []
    for end in {reading.t // 10 * 10 + 10 for reading in FEED}:
        closing_reading = min(
            (reading for reading in FEED if reading.t >= end + 3), default=None
        )
        expected.append(
            (end, closing_reading.seq, closing_reading.t, closing_reading.sensor)
            if closing_reading
            else (end, None, None, None)
        )
    assert row_counter(
        find_window_closers(create_readings_df(spark, FEED), tumbling(), 3, ["sensor"])
    ) == Counter(expected)


def test_sweep_delays_matches_replaying_each_delay(spark):
    window_counts = Counter((reading.sensor, reading.t // 10) for reading in FEED)
    expected = []
    for delay in (0, 3, 20, 1000):
        late_counts = Counter(
            (reading.sensor, reading.t // 10) for reading in get_late_readings(delay)
        )
        expected.append(
            (
                delay,
                len(FEED),
                late_counts.total(),
                len(late_counts),
                sum(
                    late_counts[window] == window_counts[window]
                    for window in late_counts
                ),
            )
        )
    assert row_counter(
        sweep_delays(create_readings_df(spark, FEED), [0, 3, 20, 1000])
    ) == Counter(expected)


def test_find_min_delays_matches_brute_force(spark):
    expected = []
    for percent in (0, 50, 90, 99, 100):
        delay = next(
            d
            for d in count()
            if 100 * (len(FEED) - len(get_late_readings(d))) >= percent * len(FEED)
        )
        expected.append((percent, delay, len(get_late_readings(delay))))
    assert row_counter(
        find_min_delays(create_readings_df(spark, FEED), [0, 50, 90, 99, 100])
    ) == Counter(expected)


def test_fit_delays_matches_brute_force_on_training_split(spark):
    feed = FEED + [
        model.Reading(2**62, "newcomer", 0, 1),
        model.Reading(2**62 + 1, "newcomer", 10**6, 1),
    ]
    training_split = set(feed[: (len(feed) + 1) // 2])
    expected = []
    for sensor in {reading.sensor for reading in feed}:
        sensor_readings = {reading for reading in feed if reading.sensor == sensor}
        train, test = sensor_readings & training_split, sensor_readings - training_split
        delay = (
            next(
                d
                for d in count()
                if 20 * len(train & set(get_late_readings(d, feed))) <= len(train)
            )
            if train
            else 3
        )
        late_counts = [len(test & set(get_late_readings(d, feed))) for d in (delay, 3)]
        expected.append((sensor, len(train), len(test), delay, *late_counts))
    assert row_counter(fit_delays(create_readings_df(spark, feed))) == Counter(expected)


def test_rejects_negative_delays_and_out_of_range_percentages(spark):
    readings_df = create_readings_df(spark, [])
    for invalid_call in (
        lambda: with_arrival_watermark(readings_df, -1),
        lambda: mark_late(readings_df, tumbling(), -1),
        lambda: sweep_delays(readings_df, [0, -1]),
        lambda: find_min_delays(readings_df, [101]),
    ):
        with pytest.raises(ValueError):
            invalid_call()
