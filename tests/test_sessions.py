from collections import Counter

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import create_readings_df
from tidemark.operators.sessions import (
    extend_sessions,
    label_sessions,
    number_sessions,
    session_window,
    sweep_gaps,
)

# Random readings, plus one session spanning many time slices and the minimum and maximum event times.
FEED = [
    *model.random_feed(2, 600),
    *(model.Reading(2**61 + i, "steady", 7 * i - 9000, 1) for i in range(2600)),
    model.Reading(2**62, "hot", 9 * 10**12, 1),
    model.Reading(2**62 + 1, "hot", -9 * 10**12, 1),
]


@pytest.mark.parametrize("gap", [1, 6, 7, 1800])
def test_sessions_match_reference_model(spark, gap):
    expected = model.sessions(FEED, gap, None)
    readings_df = create_readings_df(spark, FEED)
    assert row_counter(session_window(readings_df, gap, event_times=True)) == Counter(
        expected
    )
    assert row_counter(session_window(readings_df, gap)) == Counter(
        row[:-1] for row in expected
    )


def test_readings_exactly_one_gap_apart_share_a_session(spark):
    sessions_df = session_window(
        create_readings_df(spark, model.arrivals("k@0 k@7 k@15"))
    )
    assert row_counter(sessions_df, "window_start", "window_end") == Counter(
        [(0, 14), (15, 22)]
    )


def test_extend_sessions_merges_new_readings_into_existing_sessions(spark):
    new_readings = (
        FEED[::3][:150]
        + FEED[1500::700]
        + [model.Reading(2**62 + 2, "steady", 5000, 9)]
    )
    existing_readings = sorted(set(FEED) - set(new_readings))
    merged_df = extend_sessions(
        session_window(create_readings_df(spark, existing_readings)),
        create_readings_df(spark, new_readings),
    )
    assert row_counter(merged_df) == Counter(
        row[:-1] for row in model.sessions(existing_readings + new_readings, 7, None)
    )


def test_every_reading_is_labelled_with_its_session(spark):
    expected, session_counts = [], Counter()
    for start, end, readings in sorted(model.sessionize(FEED, 7, None)):
        session_counts[readings[0].sensor] += 1
        expected += [
            (*reading, session_counts[reading.sensor], start, end)
            for reading in readings
        ]
    assert row_counter(label_sessions(create_readings_df(spark, FEED))) == Counter(
        expected
    )


def test_number_sessions_reports_idle_time_between_sessions(spark):
    sessions_df = session_window(
        create_readings_df(spark, model.arrivals("k@-9000000000000 k@0 k@20 j@5"))
    )
    expected = [("k", 1, None), ("k", 2, 9 * 10**12 - 7), ("k", 3, 13), ("j", 1, None)]
    assert row_counter(
        number_sessions(sessions_df), "sensor", "session_no", "pause_sec"
    ) == Counter(expected)


@pytest.mark.parametrize("split", [False, True])
def test_sweep_gaps_matches_sessionizing_per_gap(spark, monkeypatch, split):
    monkeypatch.setattr("tidemark.operators.sessions.hot_keys", lambda *_: split)
    expected = []
    for gap in (1, 6, 7, 300):
        durations, event_counts = zip(
            *(
                (end - start, n)
                for _, start, end, n, *_ in model.sessions(FEED, gap, None)
            )
        )
        expected.append(
            (
                gap,
                len(event_counts),
                event_counts.count(1),
                max(durations),
                max(event_counts),
            )
        )
    assert row_counter(
        sweep_gaps(create_readings_df(spark, FEED), [300, 1, 6, 7])
    ) == Counter(expected)


def test_session_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="gap"):
        session_window(create_readings_df(spark, []), 0)
