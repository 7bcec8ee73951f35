"""Argument validation that runs before any Spark job starts."""

from __future__ import annotations


def require_at_least(name: str, value: int, minimum: int) -> int:
    """Return `value` if it is an integer of at least `minimum`; otherwise raise ValueError."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, got {value!r}"
        )
    return value


def require_delay(delay: int) -> int:
    """Validate that the watermark delay, in seconds, is a non-negative integer."""
    return require_at_least("delay", delay, 0)


def require_partitions(partitions: int) -> int:
    """Check a partition count."""
    return require_at_least("partition count", partitions, 1)
