import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import row_counter
from tests.frames import create_df
from tidemark.operators.scan import TIME_BITS, running

SCHEMA = "key STRING, seq BIGINT, total BIGINT, high BIGINT"
AGGREGATES = {"total": F.sum, "high": F.max}


def make_edge_case_rows():
    """Generate rows with null keys, null values and positions on both sides of each block boundary."""
    rng = random.Random(1)
    boundaries = [
        0,
        *(sign * 2**bits for bits in (16, 17, 32, 33, 48, 49, 62) for sign in (1, -1)),
    ]
    positions = [
        -(2**63),
        2**63 - 1,
        *(boundary + offset for boundary in boundaries for offset in range(-6, 6)),
    ]
    keys = ["a", "a", "b", None]
    values = [None, *range(-50, 50, 7)]
    return [
        (rng.choice(keys), seq, rng.choice(values), rng.choice(values))
        for seq in positions
    ]


def sequential_scan(rows, keyed, include_current, seeds=()):
    state = {key: (total, high) for key, total, high in seeds}
    result = []
    for key, seq, total, high in sorted(rows, key=lambda row: row[1]):
        previous_state = state.get(key if keyed else None, (None, None))
        sum_inputs, max_inputs = (
            [value for value in pair if value is not None]
            for pair in zip(previous_state, (total, high))
        )
        state[key if keyed else None] = updated_state = (
            sum(sum_inputs) if sum_inputs else None,
            max(max_inputs, default=None),
        )
        result.append(
            (key, seq, *(updated_state if include_current else previous_state))
        )
    return Counter(result)


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("bits", [64, TIME_BITS, 1])
def test_global_running_aggregates_match_sequential_scan(spark, bits, include_current):
    rows = make_edge_case_rows()
    input_df = create_df(spark, rows, SCHEMA)
    result_df = running(
        input_df,
        [],
        ["seq"],
        AGGREGATES,
        include_current=include_current,
        position_bits=bits,
    )
    assert row_counter(result_df) == sequential_scan(rows, False, include_current)


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("split", [True, False, "key <=> 'a'", "key = 'b'"])
def test_key_splitting_preserves_running_aggregates(spark, split, include_current):
    rows = make_edge_case_rows()
    seeds = [("a", 1000, 20), ("b", -1000, None), (None, 5, 5), ("absent", 1, 1)]
    result_df = running(
        create_df(spark, rows, SCHEMA),
        ["key"],
        ["seq"],
        AGGREGATES,
        include_current=include_current,
        seeds=create_df(spark, seeds, "key STRING, total BIGINT, high BIGINT"),
        split=F.expr(split) if isinstance(split, str) else split,
    )
    assert row_counter(result_df) == sequential_scan(rows, True, include_current, seeds)
