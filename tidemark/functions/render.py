"""Column expressions that format result rows as lines of text."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Templates for the exported lines. Downstream consumers depend on the exact format.
WORD_COUNT_TEMPLATE = "{word} -> {n}"
PARTITION_ASSIGNMENT_TEMPLATE = "{token}: rebalance -> subtask {rebalance_partition}, keyBy -> subtask {key_partition}"
WINDOW = "WINDOW [{window_start}s, {window_end}s) key={sensor} count={n} sum={total} max={max_value}"
WINDOW_WITH_EVENT_TIMES_TEMPLATE = WINDOW + " events=[{event_times}]"
LATE_READING_TEMPLATE = "LATE event key={sensor} time={t}s value={val} (side output)"
RUNNING_AVERAGE_TEMPLATE = (
    "{account}: value={val} -> count={n} sum={total} avg={average}"
)
INVALID_TOKEN_TEMPLATE = "INVALID (side output): '{token}' is not a number"
NEGATIVE_NUMBER_TEMPLATE = "NEGATIVE (side output): {num}"
VALID_NUMBER_TEMPLATE = "VALID (main output): {num}"


def render_template(template: str, **overrides: Column) -> Column:
    """Replace each `{name}` placeholder with the column of that name, or with its override."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                overrides[name] if name in overrides else F.expr(f"string(`{name}`)")
            )
    return F.concat(*parts)


def two_decimals(total: str, count: str) -> Column:
    """Format `total / count` to two decimal places, or return null if `count` is 0.

    Uses exact integer arithmetic and rounds half away from zero.
    """
    count = f"nullif({count}, 0)"
    hundredths = f"((200 * (abs({total}) % {count}) + {count}) div (2 * {count}))"
    return F.expr(
        f"concat(if({total} < 0, '-', ''), string(abs({total}) div {count} + {hundredths} div 100),"
        f" '.', lpad(string({hundredths} % 100), 2, '0'))"
    )


def format_word_count() -> Column:
    return render_template(WORD_COUNT_TEMPLATE)


def format_partition_assignment() -> Column:
    return render_template(PARTITION_ASSIGNMENT_TEMPLATE)


def format_window(event_times: bool = True) -> Column:
    return render_template(WINDOW_WITH_EVENT_TIMES_TEMPLATE if event_times else WINDOW)


def format_late_reading() -> Column:
    return render_template(LATE_READING_TEMPLATE)


def format_late_data(event_times: bool = True) -> Column:
    return F.when(F.col("route") == "late", format_late_reading()).otherwise(
        format_window(event_times)
    )


def format_running_average() -> Column:
    return render_template(RUNNING_AVERAGE_TEMPLATE, average=two_decimals("total", "n"))


def format_routed_number() -> Column:
    route = F.col("route")
    return (
        F.when(route == "invalid", render_template(INVALID_TOKEN_TEMPLATE))
        .when(route == "negative", render_template(NEGATIVE_NUMBER_TEMPLATE))
        .otherwise(render_template(VALID_NUMBER_TEMPLATE))
    )
