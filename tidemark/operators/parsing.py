"""Parse raw text into lines, tokens, words, readings and key-value pairs. Supports batch and streaming.

Columns other than the parsed one pass through, so a line keeps its `seq`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    is_blank,
    extract_lines,
    strip,
    to_integer,
    extract_tokens,
    extract_words,
)
from tidemark.functions.time import is_valid_event_time

_FIELDS = "_fields"
# Split limit: one more than a reading's field count. The last element holds the rest of the line.
_MAX_FIELDS = 4


def split_lines(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per non-blank `line` of each text, with `line_no` numbering those lines from 1."""
    lines = _explode_with_position(
        df, text_col, extract_lines(text_col), "line_no", "line"
    )
    return lines.withColumn("line_no", F.expr("line_no + 1"))


def split_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per `token` of each line, with its zero-based position `pos`."""
    return _explode_with_position(lines, "line", extract_tokens("line"), "pos", "token")


def tokenize_words(lines: DataFrame) -> DataFrame:
    """Return one row per lower-cased `word` of each line, with its zero-based position `pos`."""
    return _explode_with_position(lines, "line", extract_words("line"), "pos", "word")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse `sensor,seconds,value` lines into `sensor`, `t` and `val`, dropping invalid lines."""
    return usable_readings(_parse_reading_fields(lines).filter("field_count = 3")).drop(
        "line", "field_count"
    )


def validate_reading_lines(lines: DataFrame) -> DataFrame:
    """Keep every line, adding either its parsed `sensor`, `t` and `val` or a rejection `reason`."""
    rejection_rules = {
        "field_count": F.expr("field_count != 3"),
        "bad_time": F.isnull("t") | ~is_valid_event_time("t"),
        "bad_value": F.isnull("val"),
    }
    return _with_rejection_reason(
        _parse_reading_fields(lines), rejection_rules, ["sensor", "t", "val"]
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null field or an invalid event time."""
    return readings.filter("sensor IS NOT NULL AND val IS NOT NULL").filter(
        is_valid_event_time("t")
    )


def parse_key_values(lines: DataFrame) -> DataFrame:
    """Parse `account,value` lines into `account` and `val`, ignoring extra fields."""
    return drop_incomplete_pairs(_parse_pair_fields(lines)).drop("line", "field_count")


def validate_pair_lines(lines: DataFrame) -> DataFrame:
    """Keep every line, adding either its parsed `account` and `val` or a rejection `reason`."""
    rejection_rules = {
        "field_count": F.expr("field_count < 2"),
        "no_account": F.expr("account = ''"),
        "bad_value": F.isnull("val"),
    }
    return _with_rejection_reason(
        _parse_pair_fields(lines), rejection_rules, ["account", "val"]
    )


def drop_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs without an account or a value."""
    return pairs.filter("account != '' AND val IS NOT NULL")


def assign_event_time(readings: DataFrame) -> DataFrame:
    """Add an `event_time` timestamp from the epoch seconds in `t`."""
    return readings.withColumn("event_time", F.timestamp_seconds("t"))


def _explode_with_position(
    df: DataFrame, source_col: str, values: Column, pos_col: str, value_col: str
) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name != source_col]
    return df.select(*passthrough_cols, F.posexplode(values).alias(pos_col, value_col))


def _parse_reading_fields(lines: DataFrame) -> DataFrame:
    return _with_fields(
        lines,
        field_count=F.size(_FIELDS),
        sensor=strip(_field(0)),
        t=_integer_field(1, "bigint"),
        val=_integer_field(2, "int"),
    )


def _parse_pair_fields(lines: DataFrame) -> DataFrame:
    return _with_fields(
        lines,
        field_count=F.size(_FIELDS),
        account=strip(_field(0)),
        val=_integer_field(1, "int"),
    )


def _with_rejection_reason(
    df: DataFrame, rejection_rules: dict[str, Column], parsed_cols: list[str]
) -> DataFrame:
    """Set `reason` to the first matching rejection rule, and null out `parsed_cols` on rejected lines."""
    reason = F.when(F.isnull("line") | is_blank("line"), "blank")
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    null_if_rejected = {
        name: F.expr(f"if(reason IS NULL, {name}, NULL)") for name in parsed_cols
    }
    return (
        df.withColumn("reason", reason)
        .withColumns(null_if_rejected)
        .drop("field_count")
    )


def _field(index: int) -> Column:
    return F.get(_FIELDS, index)


def _integer_field(index: int, data_type: str) -> Column:
    """Parse a field as an integer. Padding is rare, so the field is trimmed only as a fallback."""
    field = _field(index)
    return F.coalesce(to_integer(field, data_type), to_integer(strip(field), data_type))


def _with_fields(lines: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed from the line's comma-separated fields.

    The one-row `stack` blocks predicate pushdown, as Spark does not push filters through a generator.
    A plain projection would be inlined, splitting and trimming the line again for every condition.
    """
    fields = lines.withColumn(_FIELDS, F.split("line", ",", _MAX_FIELDS))
    return fields.select(
        *lines.columns, F.stack(F.lit(1), *columns.values()).alias(*columns)
    )
