"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are tokenized both verbatim and as templates (see `templates`). Token windows are
joined on their hash, and the matches of one item at one document offset form an alignment. An
alignment is a leak if it is long enough, has enough literal (non-slot) words, and fills its slots
consistently: values repeated in the item also repeat in the document, and distinct names stay distinct.

A size-capped Bloom filter drops almost all corpus windows before the join. A benchmark that
saturates the filter makes the join larger but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.batches import (
    Batches,
    list_array,
    map_batches,
    slice_batches,
    coalesce_text,
)
from tidemark.llm.characters import mix64, hash_windows
from tidemark.llm.staging import row_key, stage, stage_and_measure
from tidemark.llm.templates import KIND_BITS, NAME, Tokens, build_token_views
from tidemark.operators.skew import BROADCAST_BYTES, lookup_join, total_bytes_sql

_WINDOW_SCHEMA = "window BIGINT, templated BOOLEAN, place BIGINT, fillings ARRAY<BIGINT>, n_tokens BIGINT"
# The Bloom filter has 2**16 to 2**22 blocks of 64 bits, which is at most 32 MB.
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 16, 22
_PROBE_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for classifying an alignment as a benchmark leak.

    Attributes:
        window: Number of consecutive tokens that must match. Shorter items must match in full.
        min_tokens, min_share: An alignment must cover this many tokens, or this fraction of its item.
        min_words: Minimum literal words per alignment. Excludes trivial matches such as "yes" or a list of numbers.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_words: int = 4

    def __post_init__(self) -> None:
        require_at_least(
            "window", self.window, require_at_least("min_words", self.min_words, 1)
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `contaminated`, `n_items`, and its longest leak, if any.

    The leak is described by `item_id`, `matched_tokens`, and `reparameterised` (true if slot values
    differ from the item's). Ties are broken by smallest item id. `benchmark` needs `item_id` and `text`.

    Null and empty texts never match, and long texts are not truncated. Each row is evaluated on its
    own text, even if ids are null or duplicated. Duplicate items count once. Other columns are
    ignored. Empty `docs` returns no rows, and an empty `benchmark` marks every document as clean.
    """
    longest_leak = F.min(
        F.struct((-F.col("matched_tokens")).alias("rank"), "item_id", "reparameterised")
    )
    leaks_by_doc = _find_leaks(docs, benchmark, rule, id_col, text_col).groupBy("key")
    summary = leaks_by_doc.agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
        longest_leak.alias("leak"),
    )
    return (
        docs.select(row_key(id_col, text_col).alias("key"))
        .join(summary, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.isnotnull("leak").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "leak.item_id",
            (-F.col("leak.rank")).alias("matched_tokens"),
            "leak.reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    leaked_keys = (
        _find_leaks(docs, benchmark, rule, id_col, text_col).select("key").distinct()
    )
    leaked_keys, metrics = stage_and_measure(
        leaked_keys, bytes=total_bytes_sql(leaked_keys)
    )
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    # Leaks are usually rare even in a large corpus, so broadcast their keys to avoid shuffling it.
    keys_to_drop = (
        F.broadcast(leaked_keys) if metrics["bytes"] <= BROADCAST_BYTES else leaked_keys
    )
    return keyed_docs.join(keys_to_drop, "key", "left_anti").select("row.*")


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the alignments that qualify as leaks, each with its document's `key`."""
    items, metrics = stage_and_measure(
        _extract_windows(
            benchmark,
            "item_id",
            "text",
            lambda tokens: _select_benchmark_windows(tokens, rule),
        ).distinct(),
        n="count(*)",
        widths="collect_set(size(fillings))",
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, metrics["n"])
    )
    widths = list(metrics["widths"])
    candidates = stage(
        _extract_windows(
            docs,
            id_col,
            text_col,
            lambda tokens: _select_candidate_windows(tokens, widths, bloom.value),
        )
    )
    items = items.toDF(
        "item", "window", "templated", "item_place", "item_fillings", "item_tokens"
    )
    return (
        _match_windows(candidates, items)
        .withColumn(
            "covered", F.expr("sequence(item_place, item_place + size(fillings) - 1)")
        )
        .withColumn(
            "words", F.expr("filter(covered, (_, step) -> item_fillings[step] = 0)")
        )
        .groupBy("key", "item", "templated", "item_tokens", "shift")
        .agg(
            F.expr("size(array_distinct(flatten(collect_set(covered))))").alias(
                "matched_tokens"
            ),
            F.expr("size(array_distinct(flatten(collect_set(words))))").alias(
                "matched_words"
            ),
            F.expr(
                "array_distinct(flatten(collect_set(arrays_zip(item_fillings, fillings))))"
            ).alias("slots"),
        )
        .withColumn(
            "names",
            F.expr(f"filter(slots, slot -> slot.fillings & {KIND_BITS} = {NAME})"),
        )
        .filter(
            F.col("matched_tokens")
            >= F.least(F.lit(rule.min_tokens), F.col("item_tokens") * rule.min_share)
        )
        .filter(F.col("matched_words") >= rule.min_words)
        .filter("size(array_distinct(slots.item_fillings)) = size(slots)")
        .filter("size(array_distinct(names.fillings)) = size(names)")
        .selectExpr(
            "key",
            "item.id AS item_id",
            "matched_tokens",
            "slots.item_fillings != slots.fillings AS reparameterised",
        )
    )


def _match_windows(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Join document and item windows and add their offset as `shift`, for alignments with a literal word.

    Slot-only windows would match every list of numbers with every other, so they are joined
    only at offsets where a window with a literal word has already aligned the item.
    """
    has_word = F.array_contains("fillings", 0)
    item_has_word = F.array_contains("item_fillings", 0)
    seed_matches = lookup_join(
        candidates.filter(has_word).withColumn("seq", F.xxhash64("key")),
        items.filter(item_has_word),
        ["window", "templated"],
    ).withColumn("shift", F.expr("place - item_place"))
    alignments = (
        seed_matches.filter("templated")
        .select("key", "seq", "item", "shift")
        .distinct()
    )
    slot_only_matches = (
        lookup_join(alignments, items.filter(~item_has_word), ["item"])
        .withColumn("place", F.expr("item_place + shift"))
        .join(candidates.filter(~has_word), ["key", "place", "window", "templated"])
    )
    return seed_matches.unionByName(slot_only_matches)


def _extract_windows(
    df: DataFrame, id_col: str, text_col: str, select_windows
) -> DataFrame:
    """Return one row per selected window. `select_windows(tokens)` yields (width, start indices, hashes)."""

    def to_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for templated, tokens in zip(
                (False, True), build_token_views(batch["text"].to_pylist())
            ):
                offsets = np.searchsorted(tokens.owners, np.arange(len(batch) + 1))
                for width, starts, hashes in select_windows(tokens):
                    text_indices = tokens.owners[starts]
                    slot_values = tokens.fillings[starts[:, None] + np.arange(width)]
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(text_indices),
                            "window": hashes.view(np.int64),
                            "templated": np.full(len(starts), templated),
                            "place": starts - offsets[text_indices],
                            "fillings": list_array(
                                width * np.arange(len(starts) + 1),
                                slot_values.ravel().view(np.int64),
                            ),
                            "n_tokens": np.diff(offsets)[text_indices],
                        }
                    )

    keyed = df.select(
        row_key(id_col, text_col).alias("key"), coalesce_text(text_col).alias("text")
    )
    return map_batches(
        keyed,
        lambda batches: filter(len, to_windows(batches)),
        f"key {keyed.dtypes[0][1]}, {_WINDOW_SCHEMA}",
    )


def _select_benchmark_windows(tokens: Tokens, rule: ContaminationRule):
    """Yield all benchmark windows, skipping items with fewer than `rule.min_words` literal words."""
    item_widths = np.minimum(np.bincount(tokens.owners), rule.window)[tokens.owners]
    eligible = (
        np.bincount(tokens.owners, tokens.fillings == 0)[tokens.owners]
        >= rule.min_words
    )
    for width in np.unique(item_widths).tolist():
        hashes = hash_windows(tokens.symbols, width)
        starts = _drop_cross_text_windows(
            tokens,
            np.flatnonzero((eligible & (item_widths == width))[: len(hashes)]),
            width,
        )
        yield width, starts, mix64(hashes[starts])


def _select_candidate_windows(tokens: Tokens, widths: Sequence[int], bloom: np.ndarray):
    """Yield the windows that pass the Bloom filter, skipping texts where none of them has a literal word."""
    for width in widths:
        hashes = mix64(hash_windows(tokens.symbols, width))
        blocks = bloom[(hashes >> (65 - len(bloom).bit_length())).view(np.int64)]
        starts = np.flatnonzero(blocks != 0)
        for shift in _PROBE_SHIFTS:
            starts = starts[blocks[starts] >> (hashes[starts] >> shift & 63) & 1 == 1]
        starts = _drop_cross_text_windows(tokens, starts, width)
        has_word = (tokens.fillings[starts[:, None] + np.arange(width)] == 0).any(
            axis=1
        )
        starts = starts[np.isin(tokens.owners[starts], tokens.owners[starts[has_word]])]
        yield width, starts, hashes[starts]


def _drop_cross_text_windows(
    tokens: Tokens, starts: np.ndarray, width: int
) -> np.ndarray:
    return starts[tokens.owners[starts] == tokens.owners[starts + width - 1]]


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter. A hash's high bits select the block, and its low bits set three bits in it."""
    index_bits = min(
        max(n_windows.bit_length() + 1, _MIN_FILTER_BITS), _MAX_FILTER_BITS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    blocks = (
        windows.groupBy(F.shiftrightunsigned("window", 64 - index_bits))
        .agg(F.expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    bloom = np.zeros(1 << index_bits, np.int64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom.view(np.uint64)
