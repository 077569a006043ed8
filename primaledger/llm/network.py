"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32
TRAINING_STEPS = 1_500
WEIGHT_DECAY = 2e-3
# Every Nth row of each class is held out from training to calibrate the temperature.
CALIBRATION_FOLD = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Network(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and an output logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(
            self.inputs(features) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, rounded to hide floating-point noise from matmul summation order."""
        return _sigmoid(self.logits(features) / self.temperature).round(9)


def _compute_gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    errors = (
        _sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        network.inputs(features).T @ hidden_errors,
        hidden_errors.sum(axis=0),
        errors @ hidden,
        errors.sum(),
    ]


def _train_with_adam(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise cross-entropy with mini-batch Adam and a decaying learning rate, updating ``network`` in place."""
    params = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=128)
        learning_rate = (
            0.01
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            network, features[batch_indices], labels[batch_indices]
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            gradient = gradient + WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy. Platt's label smoothing limits overfitting on small samples."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if not (positives and negatives):
        return 1.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    augmentations: Sequence[np.ndarray] = (),
    feature_weights: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train and calibrate a network on shuffled rows. If either class is missing, it predicts the smoothed prior.

    ``augmentations`` are alternative feature matrices for the same rows, used for training but not calibration.
    Each feature is scaled to the standard deviation given by ``feature_weights``.
    """
    n_features = features.shape[1]
    prior_logit = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
    if len(np.unique(labels)) < 2:
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            prior_logit,
        )

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATION_FOLD - 1 :: CALIBRATION_FOLD]
        ] = True
    train_features = np.vstack(
        [matrix[~is_holdout] for matrix in (features, *augmentations)], dtype=np.float64
    )
    rng = np.random.default_rng(seed)
    network = Network(
        train_features.mean(axis=0),
        (train_features.std(axis=0) + 1e-3) / feature_weights,
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        prior_logit,
    )
    _train_with_adam(
        network,
        train_features,
        np.tile(labels[~is_holdout], 1 + len(augmentations)),
        rng,
    )
    return network._replace(
        temperature=calibrate_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )
