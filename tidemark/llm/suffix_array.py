"""Vectorized suffix array construction using the DC3 difference cover algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from tidemark.llm.batches import sliding_uint64, is_group_start


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(data.astype(np.int64) + 1, 257)


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return whether each suffix shares its first `prefix_length` bytes with the previous one.

    Every suffix must be at least `prefix_length` bytes long.
    """
    words = sliding_uint64(data) << np.uint64(8 * max(8 - prefix_length, 0))
    match_idx = np.arange(1, len(suffixes))
    # Adjacent sorted suffixes tend to share leading bytes, so comparing from the end finds mismatches sooner.
    for offset in [*range(prefix_length - 8, 0, -8), 0]:
        match_idx = match_idx[
            words[suffixes[match_idx] + offset]
            == words[suffixes[match_idx - 1] + offset]
        ]
    is_match = np.zeros(len(suffixes), bool)
    is_match[match_idx] = True
    return is_match


def _sort_suffixes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Build the suffix array of `symbols`, whose values range from 1 to `base - 1`.

    Suffixes are grouped into mod-0, mod-1 and mod-2 by their start position modulo 3.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    # Pad the mod-1 group to the size of the mod-0 group. The padding, if any, is the empty suffix and sorts first.
    n0 = (n + 2) // 3
    n2 = n // 3
    n_padding = int(n % 3 == 1)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    pairs, n_pairs = text[:-1] * base + text[1:], base * base
    if n_pairs * max(base, n + 1) >= 1 << 63:
        pairs, n_pairs = np.unique(pairs, return_inverse=True)[1], n + 3

    def slice_mod3(values: np.ndarray, residue: int, offset: int = 0) -> np.ndarray:
        return values[residue + offset :: 3][: n2 if residue == 2 else n0]

    # Sort the sample (mod-1 and mod-2 suffixes) by leading triple. Break ties by recursing on the triples' ranks.
    triples = np.concatenate(
        [
            slice_mod3(pairs, residue) * base + slice_mod3(text, residue, 2)
            for residue in (1, 2)
        ]
    )
    sample = _argsort(triples, n_pairs * base)
    triple_ranks = np.cumsum(is_group_start(triples[sample]))
    if triple_ranks[-1] < len(sample):
        triples[sample] = triple_ranks
        sample = _sort_suffixes(triples, int(triple_ranks[-1]) + 1)
    ranks = np.empty_like(sample)
    rank_base = len(sample) + 1
    ranks[sample] = np.arange(1, rank_base)
    rank1 = np.append(ranks[:n0], 0)
    rank2 = np.append(ranks[n0:], 0)[:n0]

    # Merge in the mod-0 suffixes. After one or two symbols, any comparison reduces to comparing sample ranks.
    keys0_vs1 = slice_mod3(text, 0) * rank_base + rank1[:n0]
    sorted0 = _argsort(keys0_vs1, base * rank_base)
    sample = sample[n_padding:]
    is_mod1 = sample < n0
    keys1 = (slice_mod3(text, 1) * rank_base + rank2)[sample.compress(is_mod1)]
    keys2 = (slice_mod3(pairs, 2) * rank_base + rank1[1 : n2 + 1])[
        sample.compress(~is_mod1) - n0
    ]
    keys0_vs2 = slice_mod3(pairs, 0) * rank_base + rank2
    merged_positions = (
        np.arange(n0)
        + np.searchsorted(keys1, keys0_vs1[sorted0])
        + np.searchsorted(keys2, keys0_vs2[sorted0])
    )

    suffixes = np.full(n, -1)
    suffixes[merged_positions] = 3 * sorted0
    suffixes[np.flatnonzero(suffixes < 0)] = 3 * sample + 1 + ~is_mod1 * (1 - 3 * n0)
    return suffixes


def _argsort(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the indices that sort `keys`.

    `np.sort` is several times faster than `np.argsort`, so each index is packed into its key's low bits if it fits.
    """
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 1 << 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
