"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1_500
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-3

# Every Nth example is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class MultilayerPerceptron:
    """A binary classifier with standardized inputs, a ReLU ``hidden`` layer and a single sigmoid ``output``.

    The last row of each layer's weights is its bias.
    """

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MultilayerPerceptron:
        """Train with Adam on already shuffled examples. With no examples, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden = rng.normal(0, n_features**-0.5, (n_features + 1, HIDDEN_UNITS))
        output = np.zeros(HIDDEN_UNITS + 1)
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), hidden, output)
        network = cls(
            features.mean(axis=0), features.std(axis=0) + 1e-3, hidden, output
        )
        is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
        network._descend(features[~is_holdout], labels[~is_holdout], rng)
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[1] @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the standardized inputs and hidden activations, each with a trailing bias column of ones."""
        ones = np.ones((len(features), 1))
        inputs = np.hstack([(features - self.centre) / self.spread, ones])
        return inputs, np.hstack([np.maximum(inputs @ self.hidden, 0), ones])

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        layers = (self.hidden, self.output)
        first_moments, second_moments = (
            [np.zeros_like(layer) for layer in layers] for _ in range(2)
        )
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            inputs, activations = self._layers(features[batch_indices])
            errors = (
                _sigmoid(activations @ self.output) - labels[batch_indices]
            ) / BATCH_SIZE
            gradients = (
                inputs.T @ (np.outer(errors, self.output) * (activations > 0))[:, :-1],
                activations.T @ errors,
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / (TRAINING_STEPS + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for layer, gradient, first_moment, second_moment in zip(
                layers, gradients, first_moments, second_moments
            ):
                gradient += WEIGHT_DECAY * layer
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class has no examples.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly classified sample.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        (np.logaddexp(0, logits / candidate) - targets * logits / candidate).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
