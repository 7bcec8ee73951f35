"""A linear-chain conditional random field with forward-backward training and batched Viterbi decoding.

Label 0 means "outside". Every sequence is implicitly padded with an outside token at both ends.
Sequences are concatenated in flat arrays and processed together one timestep at a time, longest first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.batches import is_group_start, lengths_to_offsets
from tidemark.llm.descent import minimize


@dataclass(frozen=True)
class Crf:
    """CRF parameters: `weights` indexed by (feature, label) and `transitions` by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute per-label emission scores from each token's row of feature ids."""
        return sum(self.weights[column] for column in features.T)

    def decode(
        self, emissions: np.ndarray, rows: np.ndarray, sequence_ids: np.ndarray
    ) -> np.ndarray:
        """Return the most likely labels. Token `i` has scores `emissions[rows[i]]` and is in `sequence_ids[i]`.

        If "outside" beats every other label by a margin that no transitions can offset, it must be on
        the best path. Such tokens split a long text into short segments that are decoded independently.
        """
        gain_in = self.transitions - self.transitions[:, :1]
        gain_out = self.transitions - self.transitions[:1]
        margin = emissions[:, :1] - emissions[:, 1:]
        ambiguous = np.flatnonzero(
            (margin <= (gain_in.max(axis=0) + gain_out.max(axis=1))[1:]).any(axis=1)[
                rows
            ]
        )
        segment_starts = np.flatnonzero(
            is_group_start(
                ambiguous - np.arange(len(ambiguous)), sequence_ids[ambiguous]
            )
        )
        labels = np.zeros(len(rows), np.int64)
        labels[ambiguous] = self.viterbi(
            emissions[rows[ambiguous]], np.diff(segment_starts, append=len(ambiguous))
        )
        return labels

    def viterbi(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences of the given lengths."""
        timesteps = _indices_by_timestep(lengths)
        scores = emissions.copy()
        for t, tokens in enumerate(timesteps):
            incoming = (
                (scores[tokens - 1, :, None] + self.transitions).max(axis=1)
                if t
                else self.transitions[0]
            )
            scores[tokens] += incoming
        labels = np.zeros(len(emissions), np.int64)
        next_labels = np.zeros(len(lengths), np.int64)
        for tokens in reversed(timesteps):
            outgoing = self.transitions.T[next_labels[: len(tokens)]]
            labels[tokens] = next_labels[: len(tokens)] = (
                scores[tokens] + outgoing
            ).argmax(axis=1)
        return labels


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_labels: int,
    l2_penalty: float = 0.05,
    steps: int = 80,
) -> Crf:
    """Fit a CRF by maximizing the log-likelihood minus `l2_penalty` times half the squared parameter norm."""
    active_features, features = np.unique(features, return_inverse=True)
    contexts, rows = np.unique(features, axis=0, return_inverse=True)
    timesteps = _indices_by_timestep(lengths)
    ends = np.cumsum(lengths)
    padded_labels = np.insert(labels, np.append(0, ends), 0)
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

    def unpack(params: np.ndarray) -> Crf:
        return Crf(*np.split(params.reshape(-1, n_labels), [len(active_features)]))

    def gradient(params: np.ndarray) -> np.ndarray:
        model = unpack(params)
        marginals, counts = _forward_backward(
            model.emissions(contexts)[rows], model.transitions, timesteps, ends - 1
        )
        marginals[np.arange(len(labels)), labels] -= 1
        context_grad = _sum_by_group(rows, marginals, len(contexts))
        feature_grad = sum(
            _sum_by_group(column, context_grad, len(active_features))
            for column in contexts.T
        )
        return np.append(feature_grad, counts - observed_counts) + l2_penalty * params

    fitted = unpack(
        minimize(
            gradient,
            np.zeros((len(active_features) + n_labels) * n_labels),
            steps,
            rate=0.3,
        )
    )
    weights = np.zeros((n_features, n_labels), np.float32)
    weights[active_features] = fitted.weights
    return Crf(weights, fitted.transitions.astype(np.float32))


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep. Each timestep's sequences are a prefix of the previous one's."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:batch_size] + t for t, batch_size in enumerate(batch_sizes)]


def _forward_backward(
    emissions, transitions, timesteps, last_tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-token label marginals and the expected transition counts."""
    emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    trans = np.exp(transitions)
    alpha = np.empty_like(emit)
    beta = np.tile(trans[:, 0], (len(emit), 1))
    for t, tokens in enumerate(timesteps):
        alpha[tokens] = _normalize_rows(
            emit[tokens] * (alpha[tokens - 1] @ trans if t else trans[0])
        )
    counts = np.zeros_like(trans)
    for tokens in reversed(timesteps[1:]):
        message = emit[tokens] * beta[tokens]
        prev_beta = message @ trans.T
        counts += trans * (
            alpha[tokens - 1].T
            @ (message / (alpha[tokens - 1] * prev_beta).sum(axis=1, keepdims=True))
        )
        beta[tokens - 1] = _normalize_rows(prev_beta)
    marginals = _normalize_rows(alpha * beta)
    counts[0] += marginals[timesteps[0]].sum(axis=0)
    counts[:, 0] += marginals[last_tokens].sum(axis=0)
    return marginals, counts


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    n_cols = rows.shape[1]
    flat_indices = group_ids[:, None] * n_cols + np.arange(n_cols)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * n_cols).reshape(
        n_groups, n_cols
    )
