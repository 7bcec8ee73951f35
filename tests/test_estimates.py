from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests import model
from tests.frames import write_feeds
from tidemark.jobs.lateness.tuning import approx_lag_quantiles
from tidemark.jobs.windows.batch import approx_active_sensors


def test_approx_active_sensors_are_within_five_percent(spark, tmp_path):
    sensor_counts = {-60: 1, 0: 3, 60: 700, 120: 40_000}
    rows = [
        (f"s{i}" if i else "", start + i % 60, 1)
        for start, n in sensor_counts.items()
        for i in range(n)
    ] * 2
    data_dir = write_feeds(
        tmp_path, readings=[(seq, *row) for seq, row in enumerate(rows)]
    )
    estimates = approx_active_sensors(spark, data_dir).collect()
    assert {row.window_start: row.n for row in estimates} == {
        start: 2 * n for start, n in sensor_counts.items()
    }
    assert all(
        row.n_sensors == pytest.approx(sensor_counts[row.window_start], rel=0.05)
        for row in estimates
    )


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, tmp_path):
    feed = [*model.random_feed(8, 30_000), model.Reading(2**62, "single", 0, 1)]
    lags = defaultdict(list)
    for reading, max_event_time in model.watermarks(feed, 0):
        lags[reading.sensor].append(
            0 if max_event_time is None else max(max_event_time - reading.t, 0)
        )
    rows = approx_lag_quantiles(spark, write_feeds(tmp_path, readings=feed)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (sensor, len(sensor_lags), max(sensor_lags))
        for sensor, sensor_lags in lags.items()
    )
    for row in rows:
        sorted_lags = sorted(lags[row.sensor])
        tolerance = 0.005 * row.n + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(sorted_lags, estimate) + 1
            max_rank = bisect_right(sorted_lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )
