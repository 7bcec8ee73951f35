"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact shingle set verification.

Documents with identical shingle sets are deduplicated first. Remaining documents that share an LSH
bucket are candidates. Candidate pairs are never materialized; they are compared in tiles of bounded
size, in two passes:

1. Compare each bucket member with the bucket's pivot. This connects a cluster of near duplicates in linear time.
2. In buckets that still contain multiple components, compare all members of different components.

Regardless of bucket size, a candidate is skipped only if it is already connected or provably has too
much unique text to match, as with pages that share boilerplate. Each tile compares sketches first,
fetches text only for members with a likely match, and emits only edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    is_group_start,
    list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    coalesce_text,
    align_batches_to_groups,
)
from tidemark.llm.components import connected_components
from tidemark.llm.minhash import SKETCH_BITS, MinHashConfig
from tidemark.llm.staging import GroupStats, stage, materialize_and_coalesce

_SIGNATURE_SCHEMA = (
    "node BIGINT, n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>, sketch BINARY"
)
# A tile compares its left members with its right members. In diagonal tiles, members are on both sides.
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    tile_size: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each document's integer id, `n_shingles`, `component_id` and `kept`.

    Clusters are the connected components of the near-duplicate graph. Each is identified by its
    smallest document id, and that document is kept. The similarity threshold is inclusive. Shingles
    are compared by their 64-bit hashes.

    Null, empty and blank texts have no shingles and never match. Texts are never truncated. A row
    with a null id is kept and has no component. Rows that share an id are treated as one document
    that can match through any of its texts, and each gets an output row. Other columns are ignored,
    and empty input produces empty output.

    Args:
        tile_size: Approximate number of documents on each side of a tile. Does not affect the result.
    """
    require_at_least("tile_size", tile_size, 1)
    texts = docs.select(
        F.col(id_col).cast("long").alias("node"), coalesce_text(text_col).alias("text")
    )
    signatures = stage(
        map_batches(
            texts,
            lambda batches: _compute_signatures(batches, config),
            _SIGNATURE_SCHEMA,
        )
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
    exact_duplicates = materialize_and_coalesce(
        _with_pivots(valid_signatures.select("node", "digest"), "digest")
    )
    by_shingle_set = valid_signatures.groupBy("digest", "bands", "sketch")
    unique_signatures = materialize_and_coalesce(
        by_shingle_set.agg(F.min("node").alias("node")).drop("digest")
    )
    band_buckets = unique_signatures.select(
        "node", F.posexplode("bands").alias("band", "bucket")
    )
    members = materialize_and_coalesce(_with_pivots(band_buckets, "bucket"))
    candidate_nodes = materialize_and_coalesce(
        members.select(F.explode(F.array("node", "pivot")).alias("node")).distinct()
    )
    candidate_signatures = materialize_and_coalesce(
        unique_signatures.join(candidate_nodes, "node", "left_semi")
    )
    candidate_texts = stage(texts.join(candidate_nodes, "node", "left_semi").distinct())

    def find_edges(tile_members: DataFrame) -> DataFrame:
        return _verify_candidates(
            tile_members.join(candidate_signatures, "node"), candidate_texts, config
        )

    edges = find_edges(_build_pivot_tiles(members, tile_size)).union(
        exact_duplicates.select("node", "pivot")
    )
    components = connected_components(edges)
    with_components = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    remaining = _assign_candidate_groups(
        with_components.select("bucket", "band", "node", "component"),
        candidate_texts,
        config,
        tile_size,
    )
    cross_component_edges = materialize_and_coalesce(
        find_edges(_remaining_tiles(remaining, tile_size))
    )
    if not cross_component_edges.isEmpty():
        components = connected_components(cross_component_edges.union(components))
    return (
        signatures.select("node", "n_shingles")
        .join(components, "node", "left")
        .select(
            F.col("node").alias(id_col),
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
            F.isnull("component").alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated by id and text, with all columns unchanged."""
    clusters = find_near_duplicates(docs, config, id_col=id_col, text_col=text_col)
    duplicate_ids = clusters.filter("NOT kept").select(F.col(id_col).alias("id"))
    keyed_docs = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("variant"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_docs.join(duplicate_ids, "id", "left_anti")
        .dropDuplicates(["id", "variant"])
        .select("row.*")
    )


def _compute_signatures(batches: Batches, config: MinHashConfig) -> Batches:
    for batch in slice_batches(batches, "text"):
        shingle_sets = config.shingle_sets(batch["text"].to_pylist())
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bands, sketches = config.signatures(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        signature_offsets = lengths_to_offsets(sizes > 0)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": list_array(signature_offsets * config.n_bands, bands.ravel()),
                "sketch": binary_array(
                    signature_offsets * SKETCH_BITS // 8, sketches.ravel()
                ),
            }
        )


def _with_pivots(rows: DataFrame, key: str) -> DataFrame:
    """Add each group's smallest node as `pivot` and its size as `n_rows`, and drop the pivot's own rows."""
    groups = (
        rows.groupBy(key)
        .agg(F.min("node").alias("pivot"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return GroupStats(groups, key).join(rows, "node").filter("node != pivot")


def _block(n_blocks: Column | str) -> Column:
    return F.pmod(F.hash("node"), n_blocks)


def _build_pivot_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign nodes to tiles that each compare a pivot with one block of its candidates from any bucket."""
    pivot_pairs = materialize_and_coalesce(members.select("pivot", "node").distinct())
    pivot_stats = GroupStats(
        pivot_pairs.groupBy("pivot").agg(F.count("*").alias("n_rows")), "pivot"
    )
    tile_id = F.xxhash64("pivot", _block(F.ceil(F.col("n_rows") / tile_size)))
    sides = F.expr(f"stack(2, pivot, {_LEFT}, node, {_RIGHT}) AS (node, side)")
    tile_members = (
        pivot_stats.join(pivot_pairs, "node")
        .select(tile_id.alias("tile"), "pivot", "node")
        .select("tile", sides)
    )
    return tile_members.distinct().withColumns(
        {"component": F.col("node"), "band": F.lit(0)}
    )


def _find_mixed_buckets(members: DataFrame, group_col: str) -> DataFrame:
    """Return buckets with more than one value of `group_col`, with their `n_rows` and `largest` group."""
    return (
        members.groupBy("bucket", F.col(group_col).alias("party"))
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(F.struct("count", "party")).alias("largest"),
        )
        .filter("largest.count < n_rows")
    )


def _assign_candidate_groups(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, tile_size: int
) -> DataFrame:
    """Keep the members that can still gain an edge in their bucket, and assign each to a group (`party`).

    Members of the same group need not be compared. Each component is a group, and outliers form the
    null group. An outlier has so much unique text that, among documents in large buckets, only a
    smaller one could match it. It is pruned if its bucket has no document that small, unless the
    bucket contains a member that its size bound does not cover.
    """
    members = materialize_and_coalesce(members)
    mixed_buckets = GroupStats(
        _find_mixed_buckets(members, "component").drop("largest"), "bucket"
    )
    members = materialize_and_coalesce(mixed_buckets.join(members, "node"))
    large_bucket_nodes = (
        members.filter(F.col("n_rows") > tile_size).select("node").distinct()
    )
    size_bounds = _compute_size_bounds(texts.join(large_bucket_nodes, "node"), config)
    is_outlier = F.expr("coalesce(max_partner < size, false)")
    members = materialize_and_coalesce(
        members.drop("n_rows").join(size_bounds, "node", "left")
    )
    # A member without size bounds may match any outlier, even one with a negative `max_partner`.
    min_size = F.min(F.when(~is_outlier, F.coalesce("size", F.lit(-np.inf)))).alias(
        "smallest"
    )
    return materialize_and_coalesce(
        GroupStats(
            members.groupBy("bucket").agg(min_size, F.count("*").alias("n_rows")),
            "bucket",
        )
        .join(members, "node")
        .filter(~is_outlier | F.expr("max_partner >= smallest"))
        .select(
            "bucket",
            "band",
            "node",
            "component",
            F.when(~is_outlier, F.col("component")).alias("party"),
        )
    )


def _compute_size_bounds(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each node's shingle set `size` and `max_partner`, an upper bound on the size of a match in `texts`.

    The bound holds because shingles unique to one text cannot be part of any intersection.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            shingle_sets = config.shingle_sets(batch["text"].to_pylist())
            shingles = list_array(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    # Ids with multiple texts get no bound. A sentinel shingle hashed from the id gives all other ids a row.
    single_text_nodes = texts.withColumn(
        "n", F.count("*").over(Window.partitionBy("node"))
    ).filter("n = 1")
    return (
        map_batches(
            single_text_nodes, extract_shingles, "node BIGINT, shingles ARRAY<BIGINT>"
        )
        .selectExpr(
            "node",
            "size(shingles) AS size",
            "explode(array_append(shingles, xxhash64(node))) AS shingle",
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
        .filter("n = 1")
        .groupBy("node", "size")
        .agg(
            F.expr(
                f"(size + 1 - count(*)) * (1 + 1 / {config.threshold}D) - size + 0.001 AS max_partner"
            )
        )
    )


def _remaining_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign members to tiles that cover every pair in a bucket, except pairs within its largest group.

    Members outside that group fill the first `n_outer` blocks and are also compared with all later blocks.
    """
    mixed_buckets = (
        _find_mixed_buckets(members, "party")
        .withColumn("n_outer", F.ceil(F.expr("n_rows - largest.count") / tile_size))
        .withColumn("n_inner", F.ceil(F.col("largest.count") / tile_size))
    )
    in_largest_group = F.expr("party <=> largest.party")
    block = F.when(in_largest_group, F.col("n_outer") + _block("n_inner")).otherwise(
        _block("n_outer")
    )
    n_paired_blocks = F.col("n_outer") + F.when(in_largest_group, 0).otherwise(
        F.col("n_inner")
    )
    return (
        GroupStats(mixed_buckets, "bucket")
        .join(members, "node")
        .withColumns(
            {
                "block": block,
                "opposite": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)),
            }
        )
        .selectExpr(
            "xxhash64(bucket, least(block, opposite), greatest(block, opposite)) AS tile",
            "node",
            f"CASE WHEN block < opposite THEN {_LEFT} WHEN block > opposite THEN {_RIGHT} ELSE {_BOTH} END AS side",
            "component",
            "band",
        )
    )


def _verify_candidates(
    tile_members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between the components of tile members verified as near duplicates."""

    def filter_by_sketch(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, config):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_pairs(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(slice_batches(batches, "text"), "tile"):
            text_chunks = (
                chunk["text"].to_pylist() for chunk in slice_batches([batch], "text")
            )
            shingle_sets = [
                shingles
                for chunk in text_chunks
                for shingles in config.shingle_sets(chunk)
            ]
            component_ids, labels = np.unique(
                batch["component"].to_numpy(), return_inverse=True
            )
            edges = []
            for left_indices, right_indices in _iter_candidate_pairs(batch, config):
                for left, right in zip(left_indices.tolist(), right_indices.tolist()):
                    if labels[left] != labels[right] and config.holds(
                        shingle_sets[left], shingle_sets[right]
                    ):
                        edges.append((labels[left], labels[right]))
                        labels[labels == labels[right]] = labels[left]
            yield pa.record_batch(
                list(component_ids[np.array(edges, np.int64).reshape(-1, 2).T]),
                ["a", "b"],
            )

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile")

    candidates = materialize_and_coalesce(
        map_batches(
            partition_by_tile(tile_members),
            filter_by_sketch,
            tile_members.schema.toDDL(),
        )
    )
    if candidates.isEmpty():
        return candidates.selectExpr("node AS a", "node AS b")
    return map_batches(
        partition_by_tile(texts.join(candidates, "node")),
        verify_pairs,
        "a BIGINT, b BIGINT",
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, config: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile, yield the row indices of cross-component pairs with similar sketches, most similar first.

    Pairs that also collide in an earlier band are skipped, since that band's tile handles them.
    """
    sides, components, band_indices = (
        batch[name].to_numpy() for name in ("side", "component", "band")
    )
    sketches = flatten_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    for rows in np.split(
        np.arange(len(batch)),
        np.flatnonzero(is_group_start(batch["tile"].to_numpy()))[1:],
    ):
        left = rows[sides[rows] != _RIGHT]
        right = rows[sides[rows] != _LEFT]
        estimates = config.estimates(sketches[left], sketches[right])
        similar_pairs = np.nonzero(estimates >= config.min_estimate)
        order = np.argsort(-estimates[similar_pairs])
        left = left[similar_pairs[0][order]]
        right = right[similar_pairs[1][order]]
        needs_comparison = (components[left] != components[right]) & (
            (sides[left] != _BOTH) | (left < right)
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        earlier_bands = slice(band_indices[rows[0]])
        is_first_collision = (
            bands[left, earlier_bands] != bands[right, earlier_bands]
        ).all(axis=1)
        yield left[is_first_collision], right[is_first_collision]
