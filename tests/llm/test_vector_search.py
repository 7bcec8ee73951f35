import math
import random
from collections import Counter
from itertools import zip_longest

import numpy as np
import pytest

from tests.compare import row_counter
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tidemark.llm.jobs import nearest_vectors
from tidemark.llm.kd_tree import METRICS, NO_SCORE, KDTree
from tidemark.llm.vector_search import quantize, top_k


def create_vectors_df(spark, rows, element_type="BIGINT"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    )


def brute_force_knn(rows, queries, k, metric="inner_product"):
    def score(a, b):
        return sum(
            x * y if metric == "inner_product" else -((x - y) ** 2)
            for x, y in zip_longest(a, b, fillvalue=0)
        )

    neighbors = Counter()
    for query_id, query in queries:
        nearest = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        neighbors.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(nearest, 1)
        )
    return neighbors


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_matches_brute_force_across_shards_with_ties_and_skew(spark, metric):
    rng = random.Random(0)
    rows = [
        (n, [3, 3, 3] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(-50, 1500)
    ]
    neighbors_df = top_k(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows[::11]),
        7,
        metric=metric,
        shard_values=1000,
    )
    assert row_counter(neighbors_df) == brute_force_knn(rows, rows[::11], 7, metric)


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_and_min_scores_prune_most_points_in_low_dimensions(metric):
    points = np.random.default_rng(0).integers(-10_000, 10_000, (20_000, 3))
    ids = np.arange(20_000)
    tree = KDTree(ids, points, METRICS[metric], leaf_size=32)
    scores, _ = tree.search(-1 - ids[:500], points[:500], 5, np.full(500, NO_SCORE))
    assert (
        scores == -np.sort(-METRICS[metric].scores(points[:500], points))[:, :5]
    ).all()
    baseline_comparisons, tree.compared = tree.compared, 0
    assert (
        tree.search(-1 - ids[:500], points[:500], 5, scores[:, -1])[0] == scores
    ).all()
    assert tree.compared < baseline_comparisons < 0.1 * 500 * 20_000


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**30 + n, 2**30 - 3 * n, n % 2]) for n in range(12)]
    assert row_counter(
        top_k(create_vectors_df(spark, rows), create_vectors_df(spark, rows), 3)
    ) == brute_force_knn(rows, rows, 3)


def test_top_k_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [
        (1, [1.5, -0.1]),
        (2, []),
        (3, [2.0]),
        (4, [1.0] * 5000),
        (5, [1.5, -0.1]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
        (11, [4e9]),
        (None, [1.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *valid_rows[:2], *invalid_rows], "DOUBLE"
    ).withColumn("embedding", quantize("embedding", 2))
    expected = [
        (vec_id, [math.floor(2 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert row_counter(top_k(vectors_df, vectors_df)) == brute_force_knn(
        expected, expected, 10
    )


def test_empty_inputs(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert all(
        top_k(*inputs).isEmpty()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_nearest_vectors_job_matches_brute_force(spark, data_dir):
    embeddings = read_table_rows(spark, data_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    assert row_counter(nearest_vectors(spark, data_dir)) == brute_force_knn(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
