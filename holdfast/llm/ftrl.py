"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``.

    A weight is exactly zero until its coordinate's accumulated gradient exceeds ``l1``.
    """

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 10

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return the weights and the unpenalized bias.

        Each example lists its distinct feature indices. Feature ``i`` always has ``values[i]``.
        """
        bias_index = len(values)
        examples = [np.append(features, bias_index) for features in examples]
        values = np.append(values, 1)
        l1 = np.append(np.full(bias_index, self.l1), 0)
        z = np.zeros(bias_index + 1)
        grad_sq_sums = np.zeros(bias_index + 1)
        # Start the bias at the prior log odds of the classes and learn only a correction.
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))

        def compute_weights(indices: np.ndarray) -> np.ndarray:
            soft_thresholded = np.maximum(np.abs(z[indices]) - l1[indices], 0)
            denominator = (
                self.beta + np.sqrt(grad_sq_sums[indices])
            ) / self.alpha + self.l2
            return np.copysign(soft_thresholded, -z[indices]) / denominator

        for _ in range(self.epochs):
            for indices, label in zip(examples, labels):
                weights = compute_weights(indices)
                old_sums = grad_sq_sums[indices]
                gradient = (
                    logistic(prior + weights @ values[indices]) - label
                ) * values[indices]
                new_sums = old_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
                )
                grad_sq_sums[indices] = new_sums
        weights = compute_weights(np.arange(bias_index + 1))
        return weights[:bias_index], float(prior + weights[bias_index])
