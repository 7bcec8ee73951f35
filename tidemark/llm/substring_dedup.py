"""Exact substring deduplication across a corpus, using a sharded suffix array.

Finding duplicates only requires that suffixes with the same `min_bytes` prefix sort next to each other.
Suffixes are therefore sharded by an anchor within that prefix (see `minimizers`). Each task builds the
suffix array of its shard with the difference cover algorithm (see `suffix_array`) and compares adjacent
prefixes. Suffixes whose anchor is unique in the corpus cannot have a match and are never shuffled.

Hashes only determine a suffix's shard. Duplicates are detected by comparing bytes.

A passage shared by many documents produces a hot anchor, which is salted across multiple shards. Each
shard deduplicates its windows locally, and a second pass compares the earliest occurrences across shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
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
    concat_ranges,
    align_batches_to_groups,
)
from tidemark.llm.minimizers import MAX_WINDOW_BYTES, find_anchor_runs
from tidemark.llm.staging import GroupStats, stage, staged_for_now
from tidemark.llm.suffix_array import shares_prefix_with_previous, build_suffix_array

_DOCUMENT_KEY = ["doc", "variant"]
_SEGMENT_SCHEMA = (
    "shard BIGINT, is_dealt BOOLEAN, doc BIGINT, variant INT, start INT, bytes BINARY"
)
_MATCH_SCHEMA = "doc BIGINT, variant INT, start INT, end INT, contender BINARY"
_RESULT_SCHEMA = (
    "n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    max_shard_places: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur earlier in the corpus.

    A byte is removed if it lies in a `min_bytes` window that also starts earlier, either in a document
    with a smaller id or in the same document. Windows are matched against the original input, may overlap,
    and never span documents. Offsets are in UTF-8 bytes, so `kept` may begin or end mid-character.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Duplicate rows
    are treated as one document, and each receives its result. Different texts with the same id are
    ordered by their hash. Other columns are ignored, and empty input produces empty output.

    Args:
        max_shard_places: Anchors with more occurrences than this are salted. Does not affect the result.

    Returns:
        One row per document with its integer id, `n_bytes`, the `removed` spans (`start`, `end`) and the `kept` bytes.
    """
    if require_at_least("min_bytes", min_bytes, 1) > MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at most {MAX_WINDOW_BYTES}")
    require_at_least("max_shard_places", max_shard_places, 1)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("bytes"),
    ).withColumns(
        {"doc": F.coalesce("id", F.lit(2**63 - 1)), "variant": F.hash("bytes")}
    )

    shared_anchors = _find_shared_anchors(texts, min_bytes, max_shard_places)
    segments = map_batches(
        texts.drop("id").join(shared_anchors, "doc"),
        lambda batches: _extract_segments(batches, min_bytes),
        _SEGMENT_SCHEMA,
    )
    shards = segments.repartition("shard").sortWithinPartitions("shard")
    matches = stage(
        map_batches(
            shards, lambda batches: _search_shards(batches, min_bytes), _MATCH_SCHEMA
        )
    )
    duplicates = matches.where("contender IS NULL").unionByName(
        _find_cross_shard_duplicates(matches.where("contender IS NOT NULL"))
    )
    spans = stage(
        duplicates.groupBy(*_DOCUMENT_KEY).agg(
            F.expr("collect_set(shiftleft(bigint(start), 32) | end) AS spans")
        )
    )
    texts_with_spans = texts.join(spans, _DOCUMENT_KEY, "left").select(
        "id", "bytes", "spans"
    )
    return map_batches(
        texts_with_spans, _remove_spans, f"id BIGINT, {_RESULT_SCHEMA}"
    ).withColumnRenamed("id", id_col)


def _find_shared_anchors(
    texts: DataFrame, window_size: int, max_shard_places: int
) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus, with their number of `shards`."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "bytes", 1 << 20):
            runs = find_anchor_runs(batch["bytes"], window_size)
            offsets = np.searchsorted(runs.owners, np.arange(len(batch) + 1))
            list_columns = [
                list_array(offsets, runs.anchors),
                list_array(offsets, runs.n_places.astype(np.int16)),
            ]
            yield pa.record_batch([batch["doc"], *list_columns], ["doc", "anchor", "n"])

    doc_anchors = map_batches(
        texts.select("doc", "bytes"),
        extract_anchors,
        "doc BIGINT, anchor ARRAY<LONG>, n ARRAY<SHORT>",
    )
    with staged_for_now(doc_anchors) as anchors:
        occurrences = anchors.select(
            "doc", "n", F.posexplode("anchor").alias("run", "anchor")
        )
        counts = (
            occurrences.groupBy("anchor")
            .agg(F.expr("sum(n[run]) AS n_rows"))
            .where("n_rows > 1")
        )
        shared_anchors = GroupStats(counts, "anchor").join(
            occurrences.select("doc", "anchor"), "doc"
        )
        n_shards = F.ceil(F.col("n_rows") / max_shard_places).alias("shards")
        return stage(
            shared_anchors.groupBy("doc").agg(
                F.collect_set(F.struct("anchor", n_shards)).alias("shared")
            )
        )


def _extract_segments(batches: Batches, window_size: int) -> Batches:
    """Extract the text covered by each run of windows with a shared anchor, and assign it a shard key."""
    for batch in slice_batches(batches, "bytes", 1 << 20):
        runs, (data, offsets) = find_anchor_runs(
            batch["bytes"], window_size
        ), flatten_bytes(batch["bytes"])
        shared_anchors = batch["shared"].flatten()
        anchors, first_idx = np.unique(
            shared_anchors.field("anchor").to_numpy(), return_index=True
        )
        n_shards = np.append(shared_anchors.field("shards").to_numpy()[first_idx], 0)[
            pd.Index(anchors).get_indexer(runs.anchors)
        ]
        shared_idx = np.flatnonzero(n_shards)
        row_idx = runs.owners[shared_idx]
        starts = runs.starts[shared_idx]
        lengths = runs.n_windows[shared_idx] + window_size - 1
        doc_ids = batch["doc"].to_numpy()[row_idx]
        salts = (pd.util.hash_array(doc_ids + (starts << 32)) >> 1).view(
            np.int64
        ) % n_shards[shared_idx]
        yield pa.record_batch(
            {
                "shard": runs.anchors[shared_idx] + salts,
                "is_dealt": n_shards[shared_idx] > 1,
                "doc": doc_ids,
                "variant": batch["variant"].take(row_idx),
                "start": starts.astype(np.int32),
                "bytes": binary_array(
                    lengths_to_offsets(lengths),
                    data[concat_ranges(offsets[row_idx] + starts, lengths)],
                ),
            }
        )


def _search_shards(batches: Batches, window_size: int) -> Batches:
    """Yield duplicate spans, plus the candidate windows (`contender`) of salted anchors for cross-shard comparison."""
    for batch in align_batches_to_groups(slice_batches(batches, "bytes"), "shard"):
        segments = batch.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
        )
        doc_ids, variants, starts = (
            segments[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
        )
        # Identical segments have identical suffixes, so the suffix array only covers distinct segments.
        dict_encoded = segments["bytes"].dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary)
        dict_idx = dict_encoded.indices.to_numpy()
        n_windows = np.diff(offsets)[dict_idx] - window_size + 1
        segment_idx = np.repeat(np.arange(len(segments)), n_windows)
        positions = concat_ranges(offsets[dict_idx], n_windows)
        class_ids = _assign_window_classes(data, offsets, window_size)[positions]

        position_keys = (
            (np.cumsum(is_group_start(doc_ids, variants)) << 32 | starts)[segment_idx]
            + positions
            - offsets[dict_idx][segment_idx]
        )
        earliest = np.full(len(data) + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, class_ids, position_keys)
        is_duplicate = position_keys > earliest[class_ids]

        duplicate_idx = np.flatnonzero(is_duplicate)
        is_span_start = is_group_start(
            position_keys[duplicate_idx] - np.arange(len(duplicate_idx))
        )
        first_idx = duplicate_idx[is_span_start]
        last_idx = duplicate_idx[np.roll(is_span_start, -1)]
        candidate_idx = np.flatnonzero(
            ~is_duplicate
            & segments["is_dealt"].to_numpy(zero_copy_only=False)[segment_idx]
        )
        windows = data[positions[candidate_idx, None] + np.arange(window_size)]
        candidates = binary_array(
            window_size * np.arange(len(candidate_idx) + 1), windows.ravel()
        )
        first_idx = np.append(first_idx, candidate_idx)
        last_idx = np.append(last_idx, candidate_idx)
        yield pa.record_batch(
            {
                "doc": doc_ids[segment_idx[first_idx]],
                "variant": variants[segment_idx[first_idx]],
                "start": position_keys[first_idx].astype(np.int32),
                "end": (position_keys[last_idx] + window_size).astype(np.int32),
                "contender": pa.concat_arrays(
                    [
                        pa.nulls(len(first_idx) - len(candidate_idx), pa.binary()),
                        candidates,
                    ]
                ),
            }
        )


def _assign_window_classes(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Assign a class id to each window that fits within its segment. Ids are equal if and only if the windows are."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = (
        True
    )
    suffixes = build_suffix_array(data)
    suffixes = suffixes.compress(is_window_start[suffixes])
    class_ids = np.zeros(len(data), np.int64)
    class_ids[suffixes] = np.cumsum(
        ~shares_prefix_with_previous(data, suffixes, window_size)
    )
    return class_ids


def _find_cross_shard_duplicates(candidates: DataFrame) -> DataFrame:
    """Return the candidate windows that duplicate an earlier candidate."""
    position = F.struct(*_DOCUMENT_KEY, "start")
    earliest = candidates.groupBy("contender").agg(
        F.min(position).alias("earliest"), F.count("*").alias("n_rows")
    )
    matches = GroupStats(earliest.where("n_rows > 1"), "contender").join(
        candidates, position
    )
    return matches.where(position > F.col("earliest")).select(candidates.columns)


def _remove_spans(batches: Batches) -> Batches:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for batch in slice_batches(batches, "bytes", 1 << 20):
        data, offsets = flatten_bytes(batch["bytes"])
        packed_spans = batch["spans"].flatten().to_numpy()
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        packed_spans = np.sort(
            packed_spans + (offsets[row_idx] << 32 | offsets[row_idx])
        )
        starts = packed_spans >> 32
        running_max_end = np.maximum.accumulate(packed_spans & 0xFFFFFFFF)
        is_span_start = is_group_start(row_idx) | (starts > np.roll(running_max_end, 1))
        starts = starts[is_span_start]
        ends = running_max_end[np.roll(is_span_start, -1)]
        row_idx = row_idx[is_span_start]

        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        run_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": np.diff(offsets),
                "removed": list_array(span_offsets, removed_spans),
                "kept": binary_array(
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    kept_bytes,
                ),
            }
        )
