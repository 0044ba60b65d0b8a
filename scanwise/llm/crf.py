"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores a label sequence as the sum of its emission and transition scores.

    The emission score is the dot product of ``weights`` and an item's features for label 1, and zero for label 0.
    ``transitions`` holds the scores for the adjacent label pairs 00, 01, 10 and 11.
    """

    weights: tuple[float, ...]
    transitions: tuple[float, float, float, float]

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely label sequence as booleans, using Viterbi decoding. Ties resolve to label 1."""
        scores = (features @ self.weights).tolist()
        if not scores:
            return np.zeros(0, bool)
        trans_00, trans_01, trans_10, trans_11 = self.transitions
        best_0, best_1 = 0.0, scores[0]
        backpointers = []
        for score in scores[1:]:
            into_0 = (best_0 + trans_00, best_1 + trans_10)
            into_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((into_0[1] >= into_0[0], into_1[1] >= into_1[0]))
            best_0, best_1 = max(into_0), max(into_1) + score
        labels = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return np.array(labels[::-1])

    def fit(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float = 1.0
    ) -> ChainCrf:
        """Return the maximum a posteriori (MAP) model under a Gaussian prior centred on this model.

        ``features`` has shape (sequences, items, features) and ``labels`` has shape (sequences, items).
        """
        prior = np.array([*self.weights, *self.transitions], float)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [features[labels == 1].sum(axis=0), transition_counts]
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = _forward_backward(parameters, features)
            deviation = parameters - prior
            loss = (
                log_partition
                - parameters @ observed
                + prior_strength * deviation @ deviation / 2
            )
            return loss, expected - observed + prior_strength * deviation

        fitted_params = _minimize_bfgs(loss_and_gradient, prior).tolist()
        return ChainCrf(tuple(fitted_params[:-4]), tuple(fitted_params[-4:]))


def _forward_backward(
    parameters: np.ndarray, features: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run forward-backward to get the log partition function and expected feature counts, summed over sequences."""
    scores = features @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
    alpha = emissions.copy()
    beta = np.zeros_like(emissions)
    for step in range(1, features.shape[1]):
        prefix = alpha[:, step - 1]
        suffix = emissions[:, -step] + beta[:, -step]
        alpha[:, step] += np.logaddexp(
            prefix[:, :1] + transitions[0], prefix[:, 1:] + transitions[1]
        )
        beta[:, -step - 1] = np.logaddexp(
            suffix[:, :1] + transitions[:, 0], suffix[:, 1:] + transitions[:, 1]
        )
    log_partition = np.logaddexp(alpha[:, -1, 0], alpha[:, -1, 1])
    alpha -= log_partition[:, None, None]
    marginals = np.exp(alpha[..., 1] + beta[..., 1])
    pair_counts = np.exp(
        alpha[:, :-1, :, None] + transitions + (emissions + beta)[:, 1:, None, :]
    ).sum(axis=(0, 1))
    return log_partition.sum(), np.concatenate(
        [np.tensordot(marginals, features, 2), pair_counts.ravel()]
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Minimize a strictly convex function with BFGS, to a relative ``tolerance`` on the objective value."""
    identity = np.eye(len(point))
    inverse_hessian = identity
    value, gradient = objective(point)
    while True:
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= tolerance * max(1.0, abs(value)):
            return point + step
        grad_diff = trial[1] - gradient
        update_matrix = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ grad_diff)
        point, (value, gradient) = point + step, trial
