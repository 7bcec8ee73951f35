"""Vectorized tokenization and hashing of a batch of texts stored as one code point array."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np

from tidemark.llm.batches import lengths_to_offsets

SPACE = 0
LOWER = 1
UPPER = 2
DIGIT = 4
IDEOGRAPH = 8
SYMBOL = 16
LETTER = LOWER | UPPER

# Unicode blocks: kana and ideographs, which are written without spaces, and combining accents.
_UNSPACED_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
_COMBINING_MARK_RANGE = (0x0300, 0x036F)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class CodePointBatch:
    """Concatenated code points of newline-terminated texts. Text `i` starts at offset `bounds[i]`."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.codes = to_code_points("\n".join([*texts, ""]))
        self.bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )

    def classes(self) -> np.ndarray:
        return _build_class_table().take(self.codes)

    def folded(self) -> np.ndarray:
        """Return the case-folded code points, preserving length and offsets."""
        return _build_fold_table().take(self.codes)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self.bounds) - 1),
            np.diff(np.searchsorted(positions, self.bounds)),
        )


class SpanHasher:
    """Computes a position-independent 64-bit hash of any span in constant time, using prefix sums."""

    def __init__(self, codes: np.ndarray) -> None:
        powers, self._inverses = _get_powers(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
            + (ends - starts).view("u8")
        )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_runs(
    classes: np.ndarray, alone: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of the same non-zero class. The last class must be zero.

    Positions set in the `alone` mask always start a new run.
    """
    is_start = np.ones(len(classes), bool)
    np.not_equal(classes[1:], classes[:-1], out=is_start[1:])
    if alone is not None:
        is_start |= alone
    boundaries = np.flatnonzero(is_start)
    nonzero_runs = np.flatnonzero(classes[boundaries] != 0)
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Hash each word, matching the output of `SpanHasher` on case-folded text."""
    batch = CodePointBatch(words)
    return SpanHasher(batch.folded())(batch.bounds[:-1], batch.bounds[1:] - 1)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= np.uint64(_HASH_BASE)
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _get_powers(count: int) -> tuple[np.ndarray, ...]:
    cached_powers = _default_powers()
    return cached_powers if count <= len(cached_powers[0]) else _compute_powers(count)


@cache
def _default_powers() -> tuple[np.ndarray, ...]:
    return _compute_powers(1 << 19)


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )


@cache
def _build_class_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.full(len(all_chars), SYMBOL, np.uint8)
    table[np.strings.isalpha(all_chars)] = LOWER
    table[np.strings.isupper(all_chars)] = UPPER
    table[np.strings.isdecimal(all_chars)] = DIGIT
    table[np.strings.isspace(all_chars)] = SPACE
    table[_COMBINING_MARK_RANGE[0] : _COMBINING_MARK_RANGE[1] + 1] = LOWER
    for first, last in _UNSPACED_SCRIPTS:
        table[first : last + 1] = IDEOGRAPH
    return table


@cache
def _build_fold_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_build_class_table() == UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    table[ord("ς")] = ord("σ")
    return table
