"""A linear-chain conditional random field with states bad (0) and good (1), vectorized across sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tierscope.llm.arrow_texts import expand_ranges, lengths_to_offsets

# Prevents float64 overflow and underflow in products of potentials.
_MAX_LOG_POTENTIAL = 60.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores a label sequence as ``features @ weights + bias`` per good line, plus transition scores."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good, given its full sequence. Sequences are concatenated."""
        return forward_backward(
            features @ self.weights + self.bias, self.transitions, lengths
        )[0]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1e-3
) -> LinearChainCRF:
    """Fit a CRF by maximizing conditional log-likelihood per line minus ``penalty`` times half the squared L2 norm."""
    n_lines, n_features = features.shape
    if not n_lines:
        return LinearChainCRF(np.zeros(n_features), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(n_lines)])
    successors = np.flatnonzero(_places(lengths))
    observed_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design @ parameters[:-4]
        transitions = parameters[-4:]
        marginals, expected_counts, log_z = forward_backward(
            scores, transitions.reshape(2, 2), lengths
        )
        loss = (
            log_z
            - _clip_log_potentials(scores) @ labels
            - _clip_log_potentials(transitions) @ observed_counts
        )
        gradient = np.append(
            (marginals - labels) @ design, expected_counts.ravel() - observed_counts
        )
        return (
            loss / n_lines + penalty * parameters @ parameters / 2,
            gradient / n_lines + penalty * parameters,
        )

    fitted = _minimize(loss_and_gradient, np.zeros(n_features + 5))
    weights = fitted[:n_features] / scale
    return LinearChainCRF(
        weights, float(fitted[n_features] - mean @ weights), fitted[-4:].reshape(2, 2)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's good-state marginal, the expected transition counts and the log partition function.

    ``scores`` holds each line's log potential for good relative to bad. Sequences must be non-empty.
    """
    positions = _places(lengths)
    n_remaining = np.repeat(lengths, lengths) - 1 - positions
    emissions = np.stack([np.ones(len(scores)), np.exp(_clip_log_potentials(scores))])
    potentials = (
        np.where(
            positions > 0, np.exp(_clip_log_potentials(transitions))[:, :, None], 1.0
        )
        * emissions
    )

    products, log_scales = _prefix_products(potentials, positions)
    forward = products[0]
    products, _ = _prefix_products(
        potentials.transpose(1, 0, 2)[:, :, ::-1], n_remaining[::-1]
    )
    backward = np.where(
        n_remaining > 0, np.roll(products.sum(axis=0)[:, ::-1], -1, axis=1), 1.0
    )

    beliefs = forward * backward
    pair_beliefs = (np.roll(forward, 1, axis=1)[:, None] * potentials * backward)[
        :, :, positions > 0
    ]
    last_indices = lengths_to_offsets(lengths)[1:] - 1
    log_z = np.sum(
        log_scales[last_indices] + np.log(forward[:, last_indices].sum(axis=0))
    )
    return (
        beliefs[1] / beliefs.sum(axis=0),
        (pair_beliefs / pair_beliefs.sum(axis=(0, 1))).sum(axis=2),
        float(log_z),
    )


def _prefix_products(
    matrices: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled prefix products of each sequence's 2 x 2 matrices and their log scale factors.

    Each pass of the scan doubles the stride, so a sequence of a million lines takes 20 passes.
    """
    products = matrices.copy()
    log_scales = np.zeros(len(positions))
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        sums = combined.sum(axis=(0, 1))
        products[:, :, active] = combined / sums
        log_scales[active] += log_scales[active - stride] + np.log(sums)
        stride *= 2
    return products, log_scales


def _places(lengths: np.ndarray) -> np.ndarray:
    return expand_ranges(np.zeros_like(lengths), lengths)


def _clip_log_potentials(log_potentials: np.ndarray) -> np.ndarray:
    return np.clip(log_potentials, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int = 80,
) -> np.ndarray:
    """Minimize a smooth, low-dimensional convex function using BFGS with backtracking line search."""
    identity = inverse_hessian = np.eye(len(point))
    loss, gradient = objective(point)
    for _ in range(max_iterations):
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[
            0
        ] > loss + 1e-4 * step @ gradient and np.abs(step).max() > 1e-9:
            step /= 2
        gradient_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if np.abs(gradient).max() < 1e-4 or (curvature := step @ gradient_delta) <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            projection @ inverse_hessian @ projection.T
            + np.outer(step, step) / curvature
        )
    return point
