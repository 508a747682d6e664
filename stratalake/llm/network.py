"""A small two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

STEPS = 3000
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.0001
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized, arcsinh-transformed inputs, one ReLU hidden layer and one logit."""

    centre: np.ndarray
    spread: np.ndarray
    emphasis: np.ndarray | float
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_units: int,
        emphasis: np.ndarray | float = 1.0,
    ) -> MLPClassifier:
        """Minimize log loss with Adam and a fixed seed. With no rows, the model always predicts 0.5.

        ``emphasis`` weights each feature. A feature with a lower weight needs more evidence before
        the model relies on it.
        """
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        w1 = rng.normal(0, np.sqrt(1 / n_features), (n_features, hidden_units))
        weights = (w1, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1))
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), emphasis, weights)

        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, emphasis, weights)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = network._slopes(inputs[batch_indices], labels[batch_indices])
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the model with the temperature that minimizes log loss on the given held-out rows.

        As in Platt scaling, targets are smoothed away from 0 and 1, so a few easy rows cannot make
        the model overconfident.
        """
        if not len(labels):
            return self
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        logits = self._forward(inputs)[-1] / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(TEMPERATURES[losses.argmin()]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self._forward(inputs)[-1] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        scaled = np.arcsinh((inputs - self.centre) / self.spread) * self.emphasis
        hidden = np.maximum(scaled @ w1 + b1, 0)
        return scaled, hidden, hidden @ w2 + b2

    def _slopes(self, inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        w1, _, w2, _ = self.weights
        scaled, hidden, logits = self._forward(inputs)
        errors = (_sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, w2) * (hidden > 0)
        return (
            scaled.T @ hidden_errors + WEIGHT_DECAY * w1,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * w2,
            errors.sum(keepdims=True),
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
