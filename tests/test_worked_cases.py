"""Tests that compare report output with hand-calculated results."""

from collections import Counter

import pytest

from tests import model
from tests.compare import row_counter
from tests.frames import write_feeds
from tidemark.jobs.catalog import all_jobs

# seq         0   1   2    3    4    5    6    7    8
# watermark   -  -2   1   10   10   42   42   42   42    with a delay of 3
# late                    yes       yes  yes
SCRIPT = "a@1 b@4 b@13 a@9 c@45 a@15 c@22 a@41 a@47"
VALUES = [5, 2, 3, -1, 7, 6, 7, 4, 6]

CASES = {
    # Event 2 closes [0, 10) before event 3 arrives. Event 4 closes [10, 20) and [20, 30) before events 5 and 6.
    "watermark_culprits": [("b", 1, 1, 1), ("c", 1, 2, 1)],
    "window_firing_points": [
        (0, 2, 13, 2, 1),
        (10, 4, 45, 1, 1),
        (20, 4, 45, 0, 1),
        (40, None, None, 2, 0),
    ],
    # Event 2 opens a third sensor window and evicts two from state. Event 4 opens a second and evicts one.
    "window_state_profile": [(2, 3, 2), (4, 2, 1)],
    "watermark_stalls": [
        (-2, 1, 1, 1, 0),
        (1, 2, 2, 1, 0),
        (10, 3, 4, 2, 1),
        (42, 5, 8, 4, 2),
    ],
    # Sensor a sums to 10 in the windows starting at 0, 30 and 40; c always sums to 7. Ties go to the earliest window.
    "sliding_peaks": [
        ("a", 0, 20, 3, 10, 6),
        ("b", 0, 20, 2, 5, 3),
        ("c", 10, 30, 1, 7, 7),
    ],
    "result_preview": [
        (1, "a", 0, 10, 2, 4, 5, 7),
        (2, "b", 0, 10, 1, 2, 2, 7),
        (3, "a", 10, 20, 1, 6, 6, 7),
        (4, "b", 10, 20, 1, 3, 3, 7),
        (5, "c", 20, 30, 1, 7, 7, 7),
        (6, "a", 40, 50, 2, 10, 6, 7),
        (7, "c", 40, 50, 1, 7, 7, 7),
    ],
    # Event 3 is not late: its session window [9, 16) is still open at watermark 10.
    "session_late_readings": [(5, "a", 15, 6, 42), (6, "c", 22, 7, 42)],
    # Event 3 is still included in the sliding window [0, 20); events 5 and 6 are too late for all their windows.
    "replay_window_jobs": [
        *[
            ("tumbling", "a", 2, 3, 15, 2, 5),
            ("tumbling", "b", 2, 2, 5, 0, 0),
            ("tumbling", "c", 1, 1, 7, 1, 7),
        ],
        *[
            ("sliding", "a", 4, 7, 29, 1, 6),
            ("sliding", "b", 3, 4, 10, 0, 0),
            ("sliding", "c", 2, 2, 14, 1, 7),
        ],
        *[
            ("session", "a", 3, 4, 14, 1, 6),
            ("session", "b", 2, 2, 5, 0, 0),
            ("session", "c", 1, 1, 7, 1, 7),
        ],
    ],
    "invalid_token_counts": [("x", 3, 0, 2), ("1.5", 1, 0, 0), ("X", 1, 2, 2)],
    "approx_frequent_words": [("to", 2), ("be", 2), ("or", 1)],
}


@pytest.mark.parametrize("job", CASES)
def test_report_matches_expected_rows(spark, tmp_path, job):
    data_dir = write_feeds(
        tmp_path,
        readings=[
            reading._replace(val=val)
            for reading, val in zip(model.arrivals(SCRIPT), VALUES)
        ],
        number_lines=enumerate(["x 1.5, x", "-3", "X,x 7"]),
        text_lines=enumerate(["To be or", None, "to be"]),
    )
    assert row_counter(all_jobs()[job](spark, data_dir)) == Counter(CASES[job])
