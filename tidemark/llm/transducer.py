"""Deterministic finite-state transducers that emit counts, vectorized over chunks of text.

Each text is split into fixed-length chunks regardless of content. A chunk's state map gives the
exit state and total emitted count for each possible entry state. Map composition is associative,
so a pointer-jumping scan combines n chunks in log n steps.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence

import numpy as np

from tidemark.llm.batches import lengths_to_offsets
from tidemark.llm.characters import to_code_points

TransitionFunction = Callable[[Hashable, str], tuple[Hashable, int]]

# Use a prime so that chunks of periodic text start at every offset within the period.
CHUNK_LENGTH = 127

_CODE_BITS = 21
_FREE = -1


class _prefix_compose:
    """A transducer defined by `transition_fn(state, character) -> (state, count)`.

    A space must reset the state to `start`. Transitions are compiled lazily into a lookup table,
    since only a small part of a large state machine is ever reached.
    """

    def __init__(self, start: Hashable, transition_fn: TransitionFunction) -> None:
        self._step = transition_fn
        self._states, self._numbers = [start], {start: 0}
        self._table = _TransitionTable()

    @property
    def n_transitions(self) -> int:
        return self._table.size

    def totals(
        self, texts: Sequence[str], chunk_length: int = CHUNK_LENGTH
    ) -> np.ndarray:
        """Return the total emitted count for each text."""
        n_chunks = [len(text) // chunk_length + 1 for text in texts]
        padded = "".join(
            text.ljust(n * chunk_length) for text, n in zip(texts, n_chunks)
        )
        columns = np.ascontiguousarray(
            to_code_points(padded).reshape(-1, chunk_length).T
        )
        offsets = lengths_to_offsets(np.array(n_chunks, np.int64))
        has_next = np.ones(offsets[-1], bool)
        has_next[offsets[1:] - 1] = False

        entries, exit_states, counts = self._state_maps(columns, has_next)
        chunks = entries >> 32
        successors = np.where(
            has_next[chunks],
            np.searchsorted(entries, (chunks + 1) << 32 | exit_states),
            len(entries),
        )
        return _compose(successors, counts)[
            np.searchsorted(entries, offsets[:-1] << 32)
        ]

    def _state_maps(
        self, columns: np.ndarray, has_next: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted `chunk << 32 | state` entries with their exit states and counts.

        Each chunk is run from the start state, then from every possible exit state of the previous
        chunk, until no new entries are found.
        """
        length, n_chunks = columns.shape
        states, cum_counts = np.zeros((2, length + 1, n_chunks), np.int32)
        for pos, column in enumerate(columns):
            states[pos + 1], count = self._advance(states[pos], column)
            cum_counts[pos + 1] = cum_counts[pos] + count

        chunks = np.arange(n_chunks)
        entries, exit_states, counts = [chunks << 32], [states[-1]], [cum_counts[-1]]
        while True:
            next_entries = ((chunks + 1) << 32 | exit_states[-1])[has_next[chunks]]
            new_entries = np.setdiff1d(next_entries, np.concatenate(entries))
            if not len(new_entries):
                order = np.argsort(np.concatenate(entries))
                return tuple(
                    np.concatenate(arrays)[order]
                    for arrays in (entries, exit_states, counts)
                )
            chunks = new_entries >> 32
            new_exit_states, count = self._rerun(
                columns, chunks, new_entries & 0xFFFFFFFF, states, cum_counts
            )
            entries, exit_states, counts = (
                [*entries, new_entries],
                [*exit_states, new_exit_states],
                [*counts, count],
            )

    def _rerun(
        self, columns, chunks, states, base_states, base_cum_counts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerun chunks from other entry states, reusing the first run's results once the states converge."""
        exit_states = base_states[-1, chunks]
        counts = np.zeros(len(chunks), np.int64)
        active = np.arange(len(chunks))
        for pos, column in enumerate(columns, 1):
            states, count = self._advance(states, column[chunks])
            converged = states == base_states[pos, chunks]
            counts[active] += count + converged * (
                base_cum_counts[-1, chunks] - base_cum_counts[pos, chunks]
            )
            active = active[~converged]
            chunks = chunks[~converged]
            states = states[~converged]
            if not len(active):
                break
        exit_states[active] = states
        return exit_states, counts

    def _advance(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << _CODE_BITS | code_points
        packed, missing = self._table.get(keys)
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [self._compile(key) for key in new_keys.tolist()], np.int64
            )
            self._table.add(new_keys, compiled)
            packed[missing] = compiled[inverse]
        return packed & 0xFFFFFFFF, packed >> 32

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_BITS)
        state, count = self._step(self._states[state_id], chr(code_point))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return count << 32 | state_id


def _compose(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts along each successor chain by pointer jumping, doubling the chunks covered at each step."""
    sentinel = len(successors)
    successors = np.append(successors, sentinel)
    counts = np.append(counts, 0).astype(np.int64)
    while (successors != sentinel).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts


class _TransitionTable:
    """An open-addressing hash table of non-negative integers with vectorized lookups and inserts."""

    def __init__(self) -> None:
        self._clear(16)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for `keys` and the indices of any missing keys."""
        slots, missing = self._find(keys)
        return self._values[slots], missing

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be unique and not already in the table."""
        if 3 * (self.size + len(keys)) > len(self._keys):
            occupied = self._keys != _FREE
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._clear((3 * len(keys)).bit_length())
        self.size += len(keys)
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _clear(self, bits: int) -> None:
        self._bits, self.size = bits, 0
        self._keys, self._values = np.full(1 << bits, _FREE, np.int64), np.zeros(
            1 << bits, np.int64
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)
        initial_misses = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _FREE)]
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
        return slots, initial_misses[self._keys[slots[initial_misses]] == _FREE]
