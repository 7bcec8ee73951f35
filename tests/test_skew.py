"""Tests that skew handling preserves results when a third of all rows share one key."""

import pytest
from pyspark.sql import functions as F
from tidemark.operators.sessions import label_sessions
from tidemark.operators.skew import hot_keys, lookup_join, salted_join

ROWS = 240_000


@pytest.fixture
def skewed(spark):
    account_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS account"
    return spark.range(ROWS).selectExpr(
        "id * 1000 AS seq", account_expr, "hash(id) AS val"
    )


def fingerprint(df):
    return df.select(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()


def test_hot_keys_detects_only_skewed_key(skewed):
    assert skewed.filter(hot_keys(skewed, ["account"])).select(
        "account"
    ).distinct().collect() == [("hot",)]
    assert hot_keys(skewed.filter("account != 'hot'"), ["account"]) is False


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), ('absent', 4) AS t(account, extra)"
    )
    assert fingerprint(salted_join(skewed, lookup_df, ["account"], how)) == fingerprint(
        skewed.join(lookup_df, "account", how)
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**7, True), (1000, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(skewed, limit, is_broadcast):
    lookup_df = skewed.groupBy("account").agg(F.min("seq").alias("first_seq"))
    joined_df = lookup_join(skewed, lookup_df, ["account"], max_broadcast_bytes=limit)
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan, "_salt" in plan) == (
        is_broadcast,
        not is_broadcast,
    )
    assert fingerprint(joined_df) == fingerprint(skewed.join(lookup_df, "account"))


def test_label_sessions_handles_hot_key_with_identical_event_times(skewed):
    readings_df = skewed.selectExpr(
        "seq", "account AS sensor", "if(account = 'hot', 5, seq) AS t", "val"
    )
    mismatch_condition = "window_start != t OR window_end != t + 7 OR (sensor = 'hot' AND session_no != 1)"
    assert tuple(
        label_sessions(readings_df)
        .selectExpr("count(*)", f"count_if({mismatch_condition})")
        .first()
    ) == (ROWS, 0)
