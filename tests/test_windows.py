from collections import Counter

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import create_readings_df
from tidemark.operators.windows import (
    FixedWindows,
    rollup_windows,
    sliding,
    tumbling,
    summarize_windows,
)

FEED = [
    *model.random_feed(1, 400),
    model.Reading(2**62, "far", 9 * 10**12, 1),
    model.Reading(2**63 - 1, "far", -9 * 10**12, 2),
]


@pytest.mark.parametrize(
    ("size", "slide"),
    [
        (10, 10),
        (20, 10),
        (1, 1),
        (25, 10),
        (9, 6),
        (60, 60),
        (120, 8),
        (60, 3),
        (61, 3),
    ],
)
def test_window_summaries_match_reference_model(spark, size, slide):
    expected, _ = model.fixed_windows(FEED, size, slide, None)
    readings_df = create_readings_df(spark, FEED)
    windows = FixedWindows(size, slide)
    assert row_counter(
        summarize_windows(readings_df, windows, event_times=True)
    ) == Counter(expected)
    assert row_counter(summarize_windows(readings_df, windows)) == Counter(
        row[:-1] for row in expected
    )


def test_reading_is_assigned_to_two_sliding_windows_including_pre_epoch(spark):
    summaries_df = summarize_windows(
        create_readings_df(spark, model.arrivals("k@1")), sliding()
    )
    assert row_counter(summaries_df, "window_start", "window_end") == Counter(
        [(-10, 10), (0, 20)]
    )


def test_windows_are_half_open_and_keep_duplicate_event_times(spark):
    summaries_df = summarize_windows(
        create_readings_df(spark, model.arrivals("k@10 k@9 k@0 k@9")),
        tumbling(),
        event_times=True,
    )
    assert row_counter(summaries_df, "window_start", "event_times") == Counter(
        [(0, "0, 9, 9"), (10, "10")]
    )


def test_rollup_matches_direct_aggregation_per_window_size(spark):
    expected = [
        (size, *row[:-1])
        for size in (5, 20, 60)
        for row in model.fixed_windows(FEED, size, size, None)[0]
    ]
    assert row_counter(
        rollup_windows(create_readings_df(spark, FEED), [5, 20, 60])
    ) == Counter(expected)


@pytest.mark.parametrize("sizes", [[], [10, 25], [60, 10], [0, 10]])
def test_rollup_rejects_invalid_window_sizes(spark, sizes):
    with pytest.raises(ValueError):
        rollup_windows(create_readings_df(spark, []), sizes)


@pytest.mark.parametrize(
    ("size", "slide"), [(0, 0), (10, 0), (5, 10), (1.5, 1), (True, 1)]
)
def test_fixed_windows_reject_invalid_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        FixedWindows(size, slide)
