"""A pure-Python reference model that processes one event at a time, plus test feed generators."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from typing import NamedTuple


class Reading(NamedTuple):
    seq: int
    sensor: str
    t: int
    val: int


def is_space(character: str) -> bool:
    return character in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f" or unicodedata.category(
        character
    ).startswith("Z")


def strip(text: str) -> str:
    return text.strip("".join(filter(is_space, text)))


def parse_integer(text: str, bits: int) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def lines(text: str) -> list[str]:
    return [line for line in re.split(r"\r\n|\n|\r", text) if strip(line)]


def tokens(line: str) -> list[str]:
    return [token for token in re.split(r"[\t-\r ,]", line) if strip(token)]


def words(line: str) -> list[str]:
    return re.findall(r"[a-z0-9_]+", line.lower())


def parse_reading(seq: int, line: str | None) -> Reading | None:
    fields = [strip(field) for field in (line or "").split(",")]
    if len(fields) != 3:
        return None
    t = parse_integer(fields[1], 64)
    val = parse_integer(fields[2], 32)
    return (
        None
        if t is None or val is None or abs(t) > 9 * 10**12
        else Reading(seq, fields[0], t, val)
    )


def parse_pair(line: str | None) -> tuple[str, int] | None:
    account, value, *_ = [strip(field) for field in f"{line or ''},".split(",")]
    return (
        (account, int(value))
        if account and parse_integer(value, 32) is not None
        else None
    )


def watermarks(feed: list[Reading], delay: int | None):
    """Yield each reading with the watermark at its arrival. The watermark is always None if `delay` is None."""
    max_event_time = None
    for reading in sorted(feed):
        yield reading, (
            None if max_event_time is None or delay is None else max_event_time - delay
        )
        max_event_time = (
            reading.t if max_event_time is None else max(max_event_time, reading.t)
        )


def summary(start: int, end: int, readings: list[Reading]) -> tuple:
    values = [reading.val for reading in readings]
    times = ", ".join(map(str, sorted(reading.t for reading in readings)))
    return readings[0].sensor, start, end, len(values), sum(values), max(values), times


def fixed_windows(
    feed: list[Reading], size: int, slide: int, delay: int | None
) -> tuple[list[tuple], list[Reading]]:
    """Return the window summaries and the late readings, listed once per window they missed."""
    readings_by_window = defaultdict(list)
    late_readings = []
    for reading, watermark in watermarks(feed, delay):
        for start in range(reading.t // slide * slide, reading.t - size, -slide):
            if watermark is not None and start + size <= watermark:
                late_readings.append(reading)
            else:
                readings_by_window[reading.sensor, start].append(reading)
    return [
        summary(start, start + size, group)
        for (_, start), group in readings_by_window.items()
    ], late_readings


def sessions(feed: list[Reading], gap: int, delay: int | None) -> list[tuple]:
    return [summary(*session) for session in sessionize(feed, gap, delay)]


def sessionize(
    feed: list[Reading], gap: int, delay: int | None
) -> list[tuple[int, int, list[Reading]]]:
    closed_sessions = []
    open_sessions = defaultdict(list)
    for reading, watermark in watermarks(feed, delay):
        start = reading.t
        end = reading.t + gap
        readings = [reading]
        disjoint_sessions = []
        for other in open_sessions[reading.sensor]:
            if watermark is not None and other[1] <= watermark:
                closed_sessions.append(other)
            elif other[0] <= reading.t + gap and reading.t <= other[1]:
                other[2].extend(readings)
                start = min(start, other[0])
                end = max(end, other[1])
                readings = other[2]
            else:
                disjoint_sessions.append(other)
        is_open = watermark is None or end > watermark
        open_sessions[reading.sensor] = (
            disjoint_sessions + [(start, end, readings)] * is_open
        )
    return closed_sessions + [
        session for group in open_sessions.values() for session in group
    ]


def running_sums(
    pairs: list[tuple[int, str, int]], state: dict | None = None
) -> list[tuple]:
    state, rows = dict(state or {}), []
    for seq, account, val in sorted(pairs):
        n, total = state.get(account, (0, 0))
        state[account] = n + 1, total + val
        rows.append((seq, account, val, *state[account]))
    return rows


def format_average(total: int, n: int) -> str:
    return str((Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))


def window_line(row: tuple) -> str:
    return "WINDOW [{1}s, {2}s) key={0} count={3} sum={4} max={5} events=[{6}]".format(
        *row
    )


def scenario_lines(scenario: str, text: str, is_batch: bool, delay: int) -> list[str]:
    """Return the expected output lines for any scenario except 'partitioning', whose numbers are unspecified."""
    input_lines = lines(text)
    if scenario == "wordcount":
        counts = Counter(word for line in input_lines for word in words(line))
        return [
            f"{word} -> {k}"
            for word, n in counts.items()
            for k in range(n if is_batch else 1, n + 1)
        ]
    if scenario == "side-outputs":
        return [
            _format_routed_line(token) for line in input_lines for token in tokens(line)
        ]
    if scenario == "keyed-state":
        pairs = [
            (seq, *parse_pair(line))
            for seq, line in enumerate(input_lines)
            if parse_pair(line)
        ]
        return [
            f"{account}: value={val} -> count={n} sum={total} avg={format_average(total, n)}"
            for _, account, val, n, total in running_sums(pairs)
        ]
    feed = list(
        filter(None, (parse_reading(seq, line) for seq, line in enumerate(input_lines)))
    )
    if scenario == "session":
        return list(map(window_line, sessions(feed, 7, None if is_batch else delay)))
    rows, late_readings = fixed_windows(
        feed, 20 if scenario == "sliding" else 10, 10, None if is_batch else delay
    )
    side_output = [
        f"LATE event key={reading.sensor} time={reading.t}s value={reading.val} (side output)"
        for reading in late_readings
    ]
    return list(map(window_line, rows)) + (
        side_output if scenario == "late-data" else []
    )


def ordered_lines(scenario: str, text: str, is_batch: bool, delay: int) -> list[str]:
    """Return the expected output lines in display order. For 'partitioning', return only the tokens."""
    if scenario == "partitioning":
        return tokens(text)
    if scenario == "wordcount" and not is_batch:
        counters = defaultdict(lambda: count(1))
        return [f"{word} -> {next(counters[word])}" for word in words(text)]

    def sort_key(line: str) -> tuple:
        if window_match := re.match(r"WINDOW \[.*s, (.*)s\) key=(.*) count=", line):
            return 0, int(window_match[1]), window_match[2]
        return 1, line.split()[0] if scenario == "wordcount" else ""

    return sorted(scenario_lines(scenario, text, is_batch, delay), key=sort_key)


def _format_routed_line(token: str) -> str:
    number = parse_integer(token, 64)
    if number is None:
        return f"INVALID (side output): '{token}' is not a number"
    return (
        f"NEGATIVE (side output): {number}"
        if number < 0
        else f"VALID (main output): {number}"
    )


def arrivals(spec: str) -> list[Reading]:
    """Parse 'sensor@time sensor@time ...' into readings in arrival order, each with value 1."""
    events = [event.split("@") for event in spec.split()]
    return [Reading(seq, sensor, int(t), 1) for seq, (sensor, t) in enumerate(events)]


def random_feed(seed: int, length: int, start: int = -60) -> list[Reading]:
    """Generate out-of-order readings with duplicate times, clock jumps, extreme values and `seq` gaps of all sizes."""
    rng = random.Random(seed)
    feed, seq, now = [], -(2**46), start
    for _ in range(length):
        seq += rng.choice([1, 1, 1, 2, 2**19, 2**21, 2**41])
        now += rng.choice([0, 0, 1, 1, 1, 2, 3, 9])
        t = (
            now
            + rng.choices(
                [0, -rng.randint(1, 12), -rng.randint(1, 45), 14], [50, 30, 19, 1]
            )[0]
        )
        val = rng.choice([rng.randint(-9, 9)] * 8 + [2**31 - 1, -(2**31)])
        feed.append(
            Reading(seq, rng.choice(["hot", "hot", "hot", "Hot", "", "süd 🌀"]), t, val)
        )
    return feed
