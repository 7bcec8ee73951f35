"""Shingling, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples that two sets share
cancel in the XOR of their sketches, so its population count reflects only the differing samples.
The estimate is therefore most precise for highly similar sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tidemark.arguments import require_at_least
from tidemark.llm.batches import is_group_start, lengths_to_offsets
from tidemark.llm.characters import (
    CodePointBatch,
    SpanHasher,
    find_runs,
    mix64,
    hash_windows,
)

SKETCH_BITS = 1024
_MIN_SAMPLES, _MAX_SAMPLES = 256, 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between two texts' sets of `shingle_words`-word shingles.
        band_rows: Number of MinHash samples per band.
        miss_rate: Maximum false negative rate for a pair exactly at the threshold, applied separately
            to LSH banding and to the sketch filter. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        require_at_least("shingle_words", self.shingle_words, 1)
        require_at_least("band_rows", self.band_rows, 1)
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        if self.n_samples > _MAX_SAMPLES:
            raise ValueError(
                f"this threshold would take {self.n_samples} samples; choose fewer band_rows"
            )

    @cached_property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def n_samples(self) -> int:
        return max(self.n_bands * self.band_rows, _MIN_SAMPLES)

    @cached_property
    def min_estimate(self) -> float:
        """Minimum estimated similarity to keep a pair. The mismatch count is binomial; each mismatch flips two bits."""
        pmf = np.ones(1)
        for _ in range(self.n_samples):
            pmf = np.convolve(pmf, [self.threshold, 1 - self.threshold])
        max_mismatches = np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate)
        return float(self._from_odd_bits(2 * max_mismatches + 1))

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        Words are split on ASCII whitespace, and only A to Z are lowercased.
        """
        batch = CodePointBatch(texts)
        codes = batch.codes
        starts, ends = find_runs((codes != 32) & (codes - 9 > 4))
        word_hashes = SpanHasher(codes | (codes - 65 < 26) * np.uint8(32))(starts, ends)
        window_hashes = mix64(hash_windows(word_hashes, self.shingle_words))
        width = self.shingle_words
        offsets = np.searchsorted(starts, batch.bounds).tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= width:
                shingles = np.sort(window_hashes[start : end - width + 1])
                sets.append(shingles[is_group_start(shingles)])
            else:
                sets.append(
                    mix64(hash_windows(word_hashes[start:end], max(end - start, 1)))
                )
        return sets

    def signatures(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return band keys and odd sketches (packed as 64-bit words), one row per set. Sets must be non-empty."""
        samples = self._samples(sets)
        bands = samples[:, : self.n_bands * self.band_rows].reshape(
            len(sets), self.n_bands, self.band_rows
        )
        bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
            len(sets)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(sets)).astype(
                np.uint8
            )
            & 1
        )
        return bands.sum(axis=2).view(np.int64), np.packbits(parity).view(
            np.uint64
        ).reshape(-1, SKETCH_BITS // 64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarities between the `left` and `right` sketches."""
        return self._from_odd_bits(
            np.bitwise_count(left[:, None] ^ right).sum(axis=2, dtype=np.int32)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two non-empty sets meet the Jaccard threshold, using exact arithmetic."""
        n_common = int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
        return (
            n_common * self._ratio.denominator
            >= (len(left) + len(right) - n_common) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _from_odd_bits(self, popcount):
        with np.errstate(divide="ignore"):
            return 1 + SKETCH_BITS / (4 * self.n_samples) * np.log(
                np.maximum(1 - 2 * popcount / SKETCH_BITS, 0)
            )

    def _samples(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each permutation, hashed together with the permutation id."""
        elements = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
        starts = lengths_to_offsets(
            np.array([len(shingles) for shingles in sets], np.int64)
        )[:-1]
        permutation_ids = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        minima = np.empty((self.n_samples, len(sets)), np.uint32)
        permuted = np.empty_like(elements)
        for row, (multiplier, increment) in zip(
            minima, mix64(permutation_ids).view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(elements, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        return mix64(np.ascontiguousarray(minima.T) | permutation_ids << 32)
