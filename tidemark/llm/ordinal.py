"""Cumulative-link ordinal regression on sparse binary features.

Each example has a single score `s`, the sum of its feature weights, shared across all grades:
`P(grade > k) = sigmoid(s - thresholds[k])`, with ascending thresholds.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.descent import minimize

_MIN_THRESHOLD_GAP = 1e-3


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return `P(grade > k)` for each score and each threshold index `k`."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    example_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with non-negative weights L2-regularized towards `prior`.

    Features are in sparse coordinate (COO) format: example `example_indices[i]` has feature
    `feature_indices[i]`. Grades are zero-based, and each must occur at least once.
    """
    n_weights, n_thresholds = len(prior), grades.max()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:n_weights]
        cutpoints = np.concatenate([[-np.inf], np.cumsum(params[n_weights:]), [np.inf]])
        scores = np.bincount(example_indices, weights[feature_indices], len(grades))
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        # A grade's probability is sigmoid(s - lower) * sigmoid(upper - s) * (1 - exp(lower - upper)).
        prob_below = _sigmoid(lower - scores)
        prob_above = _sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        weight_grad = np.bincount(
            feature_indices, (prob_above - prob_below)[example_indices], n_weights
        ) + penalty * (weights - prior)
        threshold_grad = (
            np.bincount(grades, prob_below + gap_term)[1:]
            - np.bincount(grades, prob_above + gap_term)[:-1]
        )
        return np.append(weight_grad, np.cumsum(threshold_grad[::-1])[::-1])

    # Parameterize the thresholds as the first value followed by positive gaps to keep them ordered.
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    initial_params = np.append(
        prior, np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP)]
    )
    fitted_params = minimize(
        compute_gradient, initial_params, steps, rate=0.2, lowest=lower_bounds
    )
    return fitted_params[:n_weights], np.cumsum(fitted_params[n_weights:])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
