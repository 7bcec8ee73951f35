from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests import model
from tests.compare import row_counter
from tests.frames import create_df
from tidemark.functions.render import two_decimals
from tidemark.functions.time import floor_to_interval, epoch_seconds, utc_day


def test_two_decimals_formats_averages_exactly(spark):
    known_cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (-1, 1000): "-0.00",
        (1999, 200): "10.00",
        (1234567, 1): "1234567.00",
    }
    cases = [(total, n) for total in range(-60, 60) for n in (1, 3, 7, 8, 40, 200)] + [
        (2**62 + 1, 2**32 + 1)
    ]
    expected = {**{case: model.format_average(*case) for case in cases}, **known_cases}
    formatted_df = create_df(spark, expected, "total BIGINT, n BIGINT").select(
        "total", "n", two_decimals("total", "n")
    )
    assert {(total, n): text for total, n, text in formatted_df.collect()} == expected


def test_flooring_handles_pre_epoch_timestamps(spark):
    times = [-9 * 10**12 + 1, -86401, -86400, -11, -10, -1, 0, 9, 86399, 9 * 10**12 - 1]
    floored_df = create_df(spark, zip(times), "t BIGINT").select(
        "t", floor_to_interval("t", 10), F.unix_date(utc_day("t"))
    )
    assert row_counter(floored_df) == Counter(
        (t, t // 10 * 10, t // 86400) for t in times
    )


def test_timestamp_ntz_is_read_as_utc_in_any_session_time_zone(spark):
    new_york_dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 999999)
    expected = {
        new_york_dst_gap_ts: 1710037800,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -1,
        None: None,
    }
    seconds_df = create_df(spark, zip(expected), "ts TIMESTAMP_NTZ").select(
        "ts", epoch_seconds("ts")
    )
    assert row_counter(seconds_df) == Counter(expected.items())
