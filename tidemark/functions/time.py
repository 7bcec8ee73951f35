"""Event-time expressions. Event time is always BIGINT epoch seconds, so results are time zone independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Times further from the epoch than this do not fit in a timestamp and are treated as clock errors.
MAX_EVENT_SECONDS = 9_000_000_000_000
DAY_SECONDS = 86_400


def is_valid_event_time(seconds_col: str) -> Column:
    """Check whether the event time is within the range supported for windowing."""
    return F.expr(
        f"`{seconds_col}` BETWEEN -{MAX_EVENT_SECONDS} AND {MAX_EVENT_SECONDS}"
    )


def floor_to_interval(seconds_expr: str, step: int) -> Column:
    """Round the SQL expression `seconds_expr` down to a multiple of `step`, including for pre-epoch times."""
    return F.expr(f"({seconds_expr}) - pmod({seconds_expr}, {step})")


def covering_interval_starts(start_expr: str, end_expr: str, step: int) -> Column:
    """Return the start of each aligned `step`-second interval that overlaps the given inclusive range."""
    return F.sequence(
        floor_to_interval(start_expr, step),
        floor_to_interval(end_expr, step),
        F.expr(f"{step}L"),
    )


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch seconds, interpreting it as UTC and rounding down."""
    since_epoch = f"`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"bigint(floor(cast({since_epoch} AS DECIMAL(19, 6))))")


def epoch_day(seconds_expr: str) -> Column:
    """Convert the SQL expression `seconds_expr` to UTC days since the epoch, rounding down."""
    return F.expr(
        f"(({seconds_expr}) - pmod({seconds_expr}, {DAY_SECONDS})) div {DAY_SECONDS}"
    )


def utc_day(seconds_expr: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(seconds_expr).cast("int"))
