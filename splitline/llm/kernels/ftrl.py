"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from splitline.llm.kernels.ngrams import SparseRows
from splitline.llm.kernels.texts import parent_indices

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic net regularization (`l1` and `l2`).

    The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    batch_size: int = 32
    n_batches: int = 600

    def fit(
        self, examples: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
    ) -> np.ndarray:
        """Fit one row of weights per class. A weight is exactly zero if its FTRL accumulator has `|z| <= l1`."""
        seen_features, remapped_features = np.unique(
            examples.features, return_inverse=True
        )
        examples = examples._replace(features=remapped_features)
        z, grad_sq_sums = np.zeros((2, n_classes, len(seen_features)))
        rng = np.random.default_rng(0)
        for _ in range(self.n_batches):
            batch_indices = rng.choice(
                len(labels), min(self.batch_size, len(labels)), replace=False
            )
            batch = examples.take(batch_indices)
            is_active = np.bincount(batch.features, minlength=len(seen_features)) > 0
            active_features = np.flatnonzero(is_active)
            batch = batch._replace(features=(np.cumsum(is_active) - 1)[batch.features])

            old_sq_sums = grad_sq_sums[:, active_features]
            weights = self._weights(z[:, active_features], old_sq_sums)
            errors = (
                softmax(batch.times(weights)) - np.eye(n_classes)[labels[batch_indices]]
            )
            row_indices = parent_indices(batch.offsets)
            gradients = np.stack(
                [
                    np.bincount(batch.features, error[row_indices] * batch.values)
                    for error in errors.T
                ]
            )
            grad_sq_sums[:, active_features] = new_sq_sums = old_sq_sums + gradients**2
            z[:, active_features] += (
                gradients
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self.alpha * weights
            )

        weights = np.zeros((n_classes, n_features), np.float32)
        weights[:, seen_features] = self._weights(z, grad_sq_sums)
        return weights

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits (Guo et al., 2017).

    Platt-style label smoothing keeps a perfectly classified holdout set from driving the temperature to zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))
