"""Content-defined chunking with minimizers, so identical byte windows get the same anchor at any offset.

A window's anchor (its minimizer) is the smallest hash among its k-grams. Adjacent windows usually
share an anchor, so a run of them can be shuffled as a single chunk of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import sliding_uint64, flatten_bytes, is_group_start

_POSITION_BITS = 16
_BLOCK_WINDOWS = 1 << 14
MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _BLOCK_WINDOWS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: text index, byte offset, window count, anchor and anchor position count."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    n_places: np.ndarray


def find_anchor_runs(texts: pa.Array, width: int) -> AnchorRuns:
    """Group each text's `width`-byte windows into runs by anchor, with every window in exactly one run.

    Duplicate windows have the same anchor at different positions, so if an anchor occurs at only
    one position in the whole corpus, its windows are unique.
    """
    data, offsets = flatten_bytes(texts)
    n_windows = len(data) - width + 1
    if n_windows < 1:
        return AnchorRuns(*np.empty((5, 0), np.int64))
    words = sliding_uint64(data)
    change_points = []
    minima = []
    for start in range(0, n_windows, _BLOCK_WINDOWS):
        block_minima = _window_minima(
            words[start : start + _BLOCK_WINDOWS + width - 1], width
        )
        block_changes = np.flatnonzero(is_group_start(block_minima))
        change_points.append(start + block_changes)
        minima.append(block_minima[block_changes] >> _POSITION_BITS)
    change_points = np.concatenate(change_points)
    minima = np.concatenate(minima).view(np.int64)

    # Also split at each text's start and after its last window, then drop windows that cross a text boundary.
    boundaries = np.sort(
        np.clip(
            np.concatenate([change_points, offsets, offsets - width + 1]), 0, n_windows
        )
    )
    boundaries = boundaries[is_group_start(boundaries)]
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[rows + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    rows = rows[in_bounds]
    anchors = minima[np.searchsorted(change_points, starts, side="right") - 1]

    is_start = is_group_start(anchors, rows, starts // _BLOCK_WINDOWS)
    starts = starts[is_start]
    rows = rows[is_start]
    n_positions = np.diff(np.flatnonzero(is_start), append=len(is_start))
    return AnchorRuns(
        rows,
        starts - offsets[rows],
        ends[np.roll(is_start, -1)] - starts,
        anchors[is_start],
        n_positions,
    )


def _window_minima(words: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum packed (hash, position) over its k-grams, where k is about a third of `width`."""
    k = 1 << max((width // 3).bit_length() - 1, 0)
    hashes = (words << np.uint64(8 * max(8 - k, 0))) * _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    covered = min(k, 8)
    while covered < k:
        hashes = (
            hashes[:-covered] * (_HASH_MULTIPLIER + np.uint64(covered))
            + hashes[covered:]
        )
        covered *= 2
    hashes = hashes[: len(words) - k + 1] * _HASH_MULTIPLIER
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, kgrams_per_window = 1, width - k + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima
