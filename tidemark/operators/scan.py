"""Running aggregates as a distributed prefix scan, so no key or feed has to fit in one task.

A plain window function sends all rows of a key to one task. Here rows are partitioned into
blocks by the high bits of the ordering column. Each block is reduced to one row of totals, a
running aggregate over those totals gives each block its prefix aggregate, and a window within
each block produces the result. The totals are partitioned recursively, so no group holds more
than 65,536 positions regardless of their distribution, and nothing is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.unions import union_all

Aggregates = Mapping[str, Callable[[str], Column]]

# Event times, and differences between them, lie within a range of this many bits.
TIME_BITS = 46

GROUP_HASH = "_group_hash"
_BLOCK_BITS = 16
_BLOCK = "_block"
_MEMBER = "_member"


def running(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Aggregates,
    *,
    include_current: bool = True,
    seeds: DataFrame | None = None,
    split: Column | bool = True,
    position_bits: int = 64,
) -> DataFrame:
    """Replace columns with their running aggregates per key.

    Args:
        keys: The columns to partition by; empty for a global running aggregate.
        order: A non-null integer position column, followed by any tie-breaker columns.
        aggregates: Maps each column to replace to `F.sum`, `F.max` or `F.min`.
        include_current: Whether the aggregate includes the current row or only preceding rows.
        seeds: Initial aggregate values per key.
        split: Which keys to split into blocks: all, none, or those matching a predicate on the
            key columns such as `hot_keys`. Leaving small keys unsplit avoids shuffling their totals.
        position_bits: Bit width of the position range. Every 16 bits add a level of blocks.
            Underestimating it makes the top-level groups larger but never changes the result.
    """
    if split is False:
        return _with_running_aggregates(
            frame, [seeds], keys, order, aggregates, include_current
        )

    is_split = F.lit(split)
    # Flipping the sign bit preserves the order and lets the top level reduce to the single block 0.
    block = F.expr(
        f"shiftrightunsigned(bigint(`{order[0]}`) ^ shiftleft(1L, 63), {_BLOCK_BITS})"
    )
    df = frame.withColumn(_BLOCK, F.when(is_split, block))
    split_seeds = (
        None if seeds is None else seeds.filter(is_split).withColumn(_BLOCK, F.lit(0))
    )
    prefixes = _block_prefix_aggregates(
        df.filter(is_split), split_seeds, keys, aggregates, position_bits - _BLOCK_BITS
    )
    return _with_running_aggregates(
        df, [seeds, prefixes], [*keys, _BLOCK], order, aggregates, include_current
    ).drop(_BLOCK)


def with_group_hash(frame: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `GROUP_HASH`, for use as the leading sort key wherever rows are sorted by group.

    Spark sorts by an 8-byte prefix of the first column and compares whole rows only on ties.
    Keys such as 'probe-000123' all share that prefix, but their hashes do not.
    """
    return frame.withColumn(GROUP_HASH, F.xxhash64(F.lit(0), *group_cols))


def _block_prefix_aggregates(
    df: DataFrame,
    seeds: DataFrame | None,
    keys: Sequence[str],
    aggregates: Aggregates,
    block_number_bits: int,
) -> DataFrame:
    """Return the aggregates of everything preceding each block of `df`."""
    bits_left = block_number_bits - _BLOCK_BITS
    totals = (
        df.groupBy(*keys, F.col(_BLOCK).alias(_MEMBER))
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .withColumn(
            _BLOCK, F.shiftrightunsigned(_MEMBER, _BLOCK_BITS if bits_left > 0 else 63)
        )
    )
    parent_prefixes = (
        _block_prefix_aggregates(totals, seeds, keys, aggregates, bits_left)
        if bits_left > 0
        else seeds
    )
    prefixes = _with_running_aggregates(
        totals,
        [parent_prefixes],
        [*keys, _BLOCK],
        [_MEMBER],
        aggregates,
        include_current=False,
    )
    return prefixes.drop(_BLOCK).withColumnRenamed(_MEMBER, _BLOCK)


def _with_running_aggregates(
    df: DataFrame,
    seed_dfs: Sequence[DataFrame | None],
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Aggregates,
    include_current: bool,
) -> DataFrame:
    """Compute running aggregates within each group. Seed rows have a null position, so they sort first."""
    seeded = union_all([df, *(seed_df for seed_df in seed_dfs if seed_df is not None)])
    window_spec = Window.partitionBy(GROUP_HASH, *group_cols).orderBy(*order)
    running_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    return (
        with_group_hash(seeded, group_cols)
        .withColumns(
            {
                name: aggregate(name).over(running_spec)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.isnotnull(order[0]))
        .drop(GROUP_HASH)
    )
