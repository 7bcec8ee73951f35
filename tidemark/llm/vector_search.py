"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so similar vectors do not
cause skew. Each block first searches one shard. A query's k-th best score from that shard is then
used as a lower bound to prune bounding boxes and points in all other shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.kd_tree import METRICS, NO_SCORE, KDTree
from tidemark.llm.staging import stage, stage_and_measure
from tidemark.session import add_library_to_worker_path, shuffle_partitions

_MIN_SHARD_ROWS = 256


def quantize(vector: str | Column, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if that does not fit in a 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    metric: str = "inner_product",
    shard_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` nearest neighbors per query as `query_id`, 1-based `rank`, vector id and `score`.

    Both inputs must have integer ids and integer vectors (see `quantize`), so scores and ties are
    exact. Ties are broken by the smaller id, and a query never matches its own id.

    Rows are dropped if the id, the vector or any component is null, or if their scores could overflow
    64 bits. Shorter vectors, including empty ones, are zero-padded. Identical rows are deduplicated.
    Different vectors with the same id are separate candidates, but share one ranking as queries.
    Other columns are ignored, and empty input gives empty output.

    Args:
        metric: `inner_product`, or `euclidean`, whose score is the negated squared distance.
        shard_values: Approximate maximum number of vector components per shard or query block.
    """
    require_at_least("k", k, 1)
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}, got {metric!r}")
    corpus, corpus_stats = _stage_valid_vectors(vectors, id_col, vector_col, metric)
    valid_queries, query_stats = _stage_valid_vectors(
        queries, id_col, vector_col, metric
    )
    n_tasks = min(
        shuffle_partitions(vectors.sparkSession),
        corpus_stats["rows"] // _MIN_SHARD_ROWS,
    )
    n_shards = max(math.ceil(corpus_stats["values"] / shard_values), n_tasks, 1)
    n_blocks = max(
        math.ceil((query_stats["values"] + 2 * k * query_stats["rows"]) / shard_values),
        1,
    )

    corpus = corpus.withColumns(
        {"shard": _hash_shard_id(n_shards), "block": _explode_shard_ids(n_blocks)}
    )
    valid_queries = valid_queries.withColumn("block", _hash_shard_id(n_blocks))
    initial_shard = F.col("block") % n_shards
    is_initial_shard = F.col("shard") == initial_shard
    unbounded_queries = valid_queries.withColumns(
        {"shard": initial_shard, "floor": F.lit(None).cast("long")}
    )
    initial_matches = stage(
        _search_shards(corpus.filter(is_initial_shard), unbounded_queries, k, metric)
    )
    lower_bounds = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    bounded_queries = valid_queries.join(lower_bounds, "id", "left").withColumn(
        "shard", _explode_shard_ids(n_shards)
    )
    other_matches = _search_shards(
        corpus.filter(~is_initial_shard),
        bounded_queries.filter(~is_initial_shard),
        k,
        metric,
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = (
        initial_matches.unionByName(other_matches)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _stage_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, metric: str
) -> tuple[DataFrame, dict[str, int]]:
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_vectors = (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<long>").alias("vector"),
        )
        .filter(F.isnotnull("id") & (squared_norm <= METRICS[metric].max_squared_norm))
        .distinct()
    )
    return stage_and_measure(
        valid_vectors,
        rows="count(*)",
        values="count(*) * greatest(max(size(vector)), 1)",
    )


def _hash_shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")


def _explode_shard_ids(n_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))


def _search_shards(
    corpus: DataFrame, queries: DataFrame, k: int, metric: str
) -> DataFrame:
    def search_shard(shard, block):
        query_ids = block["id"].to_numpy()
        scores = ids = np.empty((0, k), np.int64)
        if len(shard) and len(block):
            shard_matrix, query_matrix = _to_matrices(
                shard["vector"].combine_chunks(), block["vector"].combine_chunks()
            )
            tree = KDTree(shard["id"].to_numpy(), shard_matrix, METRICS[metric])
            scores, ids = tree.search(
                query_ids,
                query_matrix,
                k,
                block["floor"].fill_null(NO_SCORE).to_numpy(),
            )
        rows, cols = np.nonzero(scores != NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[rows],
                "id": ids[rows, cols],
                "score": scores[rows, cols],
            }
        )

    add_library_to_worker_path(corpus.sparkSession)
    cogrouped = corpus.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id BIGINT, id BIGINT, score BIGINT"
    )


def _to_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(length.max() for length in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return matrices
