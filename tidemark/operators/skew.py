"""Hot key detection and skew-resistant joins. These affect the query plan, never the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize_and_measure, shuffle_partitions

BROADCAST_BYTES = 128 * 1024 * 1024
MIN_HOT_KEY_ROWS = 8192

_ROWS_PER_PROBE = 256


def hot_keys(
    df: DataFrame, keys: Sequence[str], position_col: str = "seq"
) -> Column | bool:
    """Return a predicate matching keys with more rows than the per-task average, or False if none are hot.

    There cannot be more hot keys than tasks. Counts are estimated from a 1-in-256 sample, selected
    by hashing `position_col` so that Spark applies the filter at the scan, before any parsing.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sample = df.filter(
        f"xxhash64(`{position_col}`) & {_ROWS_PER_PROBE - 1} = 0"
    ).selectExpr(f"{key_hash} AS key_hash")
    top_counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    threshold = max(
        top_counts.pop(None, 0) / num_partitions, MIN_HOT_KEY_ROWS / _ROWS_PER_PROBE
    )
    hot_hashes = [
        f"{hash_value}L"
        for hash_value, count in top_counts.items()
        if count > threshold
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else False


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to a lookup table with few rows per key, salting any hot keys.

    A hot key's rows are distributed across all tasks by a hash of `seq`, and its lookup rows
    are replicated for every salt value.
    """
    is_hot = hot_keys(df, on)
    if is_hot is False:
        return df.join(lookup_df, list(on), how)
    num_salts = 4 * shuffle_partitions(df.sparkSession)
    salt = F.when(is_hot, F.expr(f"pmod(hash(seq), {num_salts})")).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", all_salts), [*on, "_salt"], how
    )
    return joined.drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    lookup_df, metrics = materialize_and_measure(
        lookup_df, bytes=total_bytes_sql(lookup_df)
    )
    if metrics["bytes"] <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(on))
    return salted_join(df, lookup_df, on)


def total_bytes_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the in-memory size of `df` in bytes."""
    return f"coalesce(sum(16L + {' + '.join(_value_bytes_sql(name, data_type) for name, data_type in df.dtypes)}), 0)"


def _value_bytes_sql(column: str, data_type: str) -> str:
    """Return SQL estimating a value's size in bytes. A nested number takes 8 bytes, and at least 3 as text."""
    if data_type in ("string", "binary"):
        return f"8 + coalesce(octet_length(`{column}`), 0)"
    return (
        f"24 + 3 * coalesce(octet_length(string(`{column}`)), 0)"
        if "<" in data_type
        else "8"
    )
