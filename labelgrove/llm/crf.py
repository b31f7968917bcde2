"""A binary linear-chain conditional random field over multiple sequences concatenated into one array."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores ``features @ weights`` for label 1 and transition scores ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``, given the sequence ``lengths``."""
        forward, backward = _forward_backward(
            features @ self.weights, self.transitions, lengths
        )
        return _sigmoid(forward + backward)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Minimise the per-item negative log likelihood plus ``penalty / 2`` times the parameters' squared L2 norm."""

        def unpack(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(parameters).loss_and_gradient(
                features, labels, lengths
            )
            l2_gradient = penalty * parameters
            return (
                loss / len(labels) + l2_gradient @ parameters / 2,
                gradient / len(labels) + l2_gradient,
            )

        return unpack(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 4)))

    def loss_and_gradient(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient, ordered as the weights and then the four transitions."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, self.transitions, lengths)
        last_idx = np.cumsum(lengths)[lengths > 0] - 1
        prev_idx = np.setdiff1d(np.arange(len(labels)), last_idx, assume_unique=True)

        # The forward messages are log odds, so the partition function is the product of their normalisers.
        log_normalisers = np.logaddexp(
            self.transitions[0, 0], forward[prev_idx] + self.transitions[1, 0]
        )
        log_partition = log_normalisers.sum() + np.logaddexp(0, forward[last_idx]).sum()
        observed = np.bincount(2 * labels[prev_idx] + labels[prev_idx + 1], minlength=4)
        loss = log_partition - emissions @ labels - observed @ self.transitions.ravel()

        messages = np.column_stack(
            [forward[prev_idx], (emissions + backward)[prev_idx + 1]]
        )
        pair_scores = messages @ [[0, 0, 1, 1], [0, 1, 0, 1]] + self.transitions.ravel()
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
        expected = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(axis=0)
        return loss, np.concatenate(
            [(_sigmoid(forward + backward) - labels) @ features, expected - observed]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages as log odds. Only the forward one includes the item's own emission."""

    def pass_message(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(scores[0, 1], log_odds + scores[1, 1]) - np.logaddexp(
            scores[0, 0], log_odds + scores[1, 0]
        )

    ends = np.cumsum(lengths)
    forward = emissions.copy()
    backward = np.zeros(len(emissions))
    for idx in _iter_chain_steps(ends - lengths, lengths, 1):
        forward[idx] += pass_message(forward[idx - 1], transitions)
    for idx in _iter_chain_steps(ends - 1, lengths, -1):
        backward[idx] = pass_message(
            emissions[idx + 1] + backward[idx + 1], transitions.T
        )
    return forward, backward


def _iter_chain_steps(
    starts: np.ndarray, lengths: np.ndarray, direction: int
) -> Iterator[np.ndarray]:
    """Yield the indices at offset 1, 2, ... from ``starts`` for all sequences at once, omitting exhausted ones."""
    starts = starts[np.argsort(-lengths)]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))
    for offset in range(1, lengths.max(initial=0)):
        yield starts[: n_active[offset]] + direction * offset


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    Stops when the predicted decrease in loss is at most ``_TOLERANCE``.
    """
    loss, gradient = objective(point)
    history = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (predicted_decrease := -gradient @ direction) > _TOLERANCE:
            new_loss, new_gradient = objective(point + direction)
            if new_loss <= loss - 1e-4 * predicted_decrease:
                break
            direction = direction / 2
        else:
            return point
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, new_gradient - gradient),
        ]
        point = point + direction
        loss = new_loss
        gradient = new_gradient
